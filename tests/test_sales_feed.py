"""The sales job on a small hand-made sheet, its reruns, and the flagship report against SQL."""

import datetime as dt
import os

import duckdb
from pyspark.sql import functions as F

from torquebay.plans import derived, feeds, oracle, reports

HEADER = ["Make", "Model", "Logo", "janv-19", "Feb-19", "mars-19", "août-19", "juil-99"]
ROWS = [
    ["Acme", "Bolt", "a.png", "10", "20", "", "7", "1"],
    ["Acme", "Bolt", "b.png", "10", "25", "x", "7", "1"],
    ["Zeta", None, "z.png", "1", "2", "3", "4", "5"],
    ["Zeta", "Nova", "z.png", "0", "N/A", "2.6", "9", None],
]


def sheet(spark, path="raw/sales/year=2026/month=01/day=01/car_sales_20260101_r00.csv"):
    width = len(HEADER)
    cols = ", ".join(f"c{i:03d} string" for i in range(1, width + 1))
    data = [(path, True, *HEADER)] + [(path, False, *r) for r in ROWS]
    return spark.createDataFrame(data, f"file_path string, is_header boolean, {cols}")


def staged_table(spark, folder):
    rows = [(dt.date(2019, 2, 1), "Acme", "Bolt", 25, 2019, 2)]
    path = os.path.join(folder, "staged")
    spark.createDataFrame(rows, "sale_date date, vehicle_make string, vehicle_model string, units_sold int, "
                                "year int, month int").write.mode("overwrite").parquet(path)
    return path


def test_cleaned_rows(spark):
    rows = sorted(tuple(r) for r in derived.sales_batch(sheet(spark)).select(
        "sale_date", "vehicle_make", "vehicle_model", "units_sold").collect())
    assert rows == [
        (dt.date(1999, 7, 1), "Acme", "Bolt", 1.0),
        (dt.date(2019, 1, 1), "Acme", "Bolt", 10.0),
        (dt.date(2019, 1, 1), "Zeta", "Nova", 0.0),
        (dt.date(2019, 2, 1), "Acme", "Bolt", 20.0),
        (dt.date(2019, 2, 1), "Acme", "Bolt", 25.0),
        (dt.date(2019, 3, 1), "Zeta", "Nova", 2.6),
    ]


def test_flagship_matches_sql(spark, small_folder):
    got = sorted(tuple(r) for r in reports.units_by_make_year_report(spark, small_folder).collect())
    con = duckdb.connect()
    for name in ("sales_sheet", "sales_staged", "vehicle_dim"):
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{small_folder}/{name}.parquet'")
    want = sorted(tuple(r) for r in con.sql(oracle.statement("units_by_make_year")).fetchall())
    assert got == want


def test_sales_facts_do_not_depend_on_partitioning(spark, small_folder):
    from torquebay.plans.inputs import read_input
    sheet_df = read_input(spark, small_folder, "sales_sheet")
    staged = read_input(spark, small_folder, "sales_staged")
    a = sorted(tuple(r) for r in derived.sales_facts(sheet_df, staged).collect())
    b = sorted(tuple(r) for r in derived.sales_facts(sheet_df.repartition(7),
                                                     staged.repartition(5, F.col("year"))).collect())
    assert a == b


def test_batch_shuffles_sheet_lines_instead_of_month_cells(spark):
    above_cells = derived.sales_batch(sheet(spark))._jdf.queryExecution().executedPlan().toString().split("Generate")[0]
    assert "Aggregate" in above_cells and "Exchange" not in above_cells


def test_cells_are_cleaned_once_for_the_batch_and_its_duplicates(spark, tmp_path, monkeypatch):
    kept, materialize = {}, feeds.materialize
    monkeypatch.setattr(feeds, "materialize", lambda df, label: kept.setdefault(label, materialize(df, label)))
    run = feeds.Run(spark, str(tmp_path), dt.datetime(2026, 1, 2))
    cleaned = feeds.sales_transform(run, sheet(spark))
    assert run.report["sales.duplicates_removed"] == kept["sales-rows"].count() - cleaned.count() == 2
