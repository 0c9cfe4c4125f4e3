"""Positions, components, keys and cleaning rules on small hand-made rows."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from torquebay.operators import audit, quality
from torquebay.operators.components import connected_components
from torquebay.operators.keys import assign_ids
from torquebay.plans import reports, steps
from torquebay.sources import recall_json as rj
from torquebay.sources.sheet import read_sheet_csv, unpivot_cells


def test_components_of_long_chain_and_star(spark):
    chain = [(i, i + 1) for i in range(10, 210)]
    star = [(500, i) for i in range(501, 540)]
    edges = spark.createDataFrame([*chain, *star, (7, 7), (None, 3)], "a long, b long")
    got = {r["vertex"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {7: 7} | dict.fromkeys(range(10, 211), 10) | dict.fromkeys(range(500, 540), 500)


def test_chain_of_campaigns_is_one_family(spark):
    rows = [(f"r{i:03d}", "Make", f"model {i + j}") for i in range(200) for j in (0, 1)]
    got = reports.campaign_families(spark.createDataFrame(rows, "recall_id string, make string, model string"))
    assert {(r["family_id"], r["family_size"]) for r in got.collect()} == {("r000", 200)}


@pytest.mark.parametrize("parts", [1, 7])
def test_ids_follow_natural_order_for_any_partitioning(spark, parts):
    rows = [("b", "x"), ("a", "z"), ("a", "B"), ("a", "b"), ("c", "")]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        got = assign_ids(spark.createDataFrame(rows, "make string, model string"), ["make", "model"], "id", 40).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [(r["make"], r["model"]) for r in sorted(got, key=lambda r: r["id"])] == sorted(rows)
    assert sorted(r["id"] for r in got) == [41, 42, 43, 44, 45]


def recall_file(name, content):
    return f"raw/recalls/{name}.json", dt.datetime(2026, 1, 1), content


def test_deep_objects_are_flattened(spark):
    record = {"f": {"g": 1}}
    for name in "edcba":
        record = {name: record}
    files = spark.createDataFrame([recall_file("x", json.dumps([record, {"a": "}{{"}]))],
                                  "file_path string, modified_at timestamp, content string")
    got = {r["field"]: r["v"] for r in rj.flatten_fields(files).select("field", F.to_json("value").alias("v")).collect()}
    assert got == {"a.b.c.d.e.f.g": "1", "a": '"}{{"'}


def test_manifest_counts_envelopes_only_and_names_json_lines(spark):
    files = spark.createDataFrame(
        [recall_file("array", "[{}, {}]"), recall_file("envelope", '{"Results": [{}, {}, {}]}'),
         recall_file("lines", '{"a": 1}\n{"a": 2}\n'), recall_file("cut", '{"a": ')],
        "file_path string, modified_at timestamp, content string")
    counts = {r["file_name"]: r["record_count"] for r in audit.recall_manifest(files).collect()}
    assert counts == {"array.json": 0, "envelope.json": 3, "lines.json": 0, "cut.json": 0}
    reasons = {r["file_path"][12:]: r["skip_reason"] for r in rj.parse_documents(files).collect()}
    assert reasons == {"array.json": None, "envelope.json": None, "lines.json": "several_documents",
                       "cut.json": "invalid"}


SHEET = "file_path string, is_header boolean, c001 string, c002 string, c003 string, c004 string"


def test_repeated_header_line_does_not_double_cells(spark):
    rows = [("f", True, "Make", "Model", "Logo", "Jan-20"), ("f", True, "Make", "Model", "Logo", "Jan-20"),
            ("f", False, "A", "B", None, "5")]
    assert unpivot_cells(spark.createDataFrame(rows, SHEET)).count() == 1


def test_wide_csv_keeps_every_field(spark, tmp_path):
    header = ["Make", "Model", "Logo", *(f"m{i}" for i in range(127))]
    (tmp_path / "s.csv").write_text(",".join(header) + "\n" + ",".join(['"a, ""b"""', *map(str, range(129))]) + "\n")
    rows = read_sheet_csv(spark, str(tmp_path)).orderBy("is_header").collect()
    assert len(rows[0]) == 132 and rows[0]["c001"] == 'a, "b"' and rows[0]["c130"] == "128" and rows[1]["c130"] == "m126"


def test_macro_gate_needs_a_date(spark):
    schema = "observations array<struct<date:string,value:string,note:string>>"
    failed = lambda rows: {r["rule"] for r in quality.validate_macro_raw(
        spark.createDataFrame(rows, schema)).collect() if not r["passed"]}
    assert failed([([("2026-01-01", None, None)],)]) == set()
    assert failed([([(None, "1", None)],)]) == {"fields_present"}


def test_loose_match_folds_case_fully(spark):
    records = spark.createDataFrame([("STRAßE", "x", "1")], "make string, model string, recall_id string")
    known = spark.createDataFrame([("Strasse", "X")], "make string, model string")
    assert reports.unmatched_vehicles(records, known).first()["loose_match"]


def test_month_cells_are_grouped_without_a_shuffle(spark, tmp_path):
    columns = "file_path string, is_header boolean, c001 string, c002 string, c003 string, c004 string, c005 string"
    spark.createDataFrame([("f", True, "Make", "Model", "Logo", "Jan-20", "Feb-20"), ("f", False, "A", "x", None, "1", "2"),
                           ("f", False, "A", "x", "l", "1", "3"), ("g", False, "A", "x", None, "1", "2")],
                          columns).write.parquet(f"{tmp_path}/sales_sheet.parquet")
    rows = steps.dedup_rows(spark, str(tmp_path))
    above_cells = rows._jdf.queryExecution().executedPlan().toString().split("Generate")[0]
    assert "Aggregate" in above_cells and "Exchange" not in above_cells
    assert sorted((r["sale_date"].month, r["units_sold"], r["n"]) for r in rows.collect()) == [(1, 1.0, 2), (2, 2.0, 1), (2, 3.0, 1)]
