"""Entry points of the daily jobs over a folder of landed input tables.

Each function takes ``(spark, folder)``, runs a job into a fresh run folder
below the session's shared work root, and returns the resulting table read
back from what was written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from torquebay.operators import cleaning, quality
from torquebay.plans import derived, feeds
from torquebay.plans.inputs import RECALL_FILES, SHEET, SNAPSHOTS, STAGED_SALES, VEHICLES, read_input, table_path, utc_now
from torquebay.plans.warehouse import Star
from torquebay.session import new_run_folder

STAR_TABLES = ["stg_sales", "stg_fred", "stg_nhtsa", "dim_date", "dim_vehicle", "dim_indicator",
               "fact_sales", "fact_macro", "fact_recalls"]
NATURAL_KEYS = {
    "stg_sales": ["sale_date", "vehicle_make", "vehicle_model"],
    "stg_fred": ["series_id", "observation_date"],
    "stg_nhtsa": ["year", "vehicle_make", "vehicle_model", "recall_id"],
    "dim_date": ["full_date"],
    "dim_vehicle": ["make", "model"],
    "dim_indicator": ["series_id"],
    "fact_sales": ["date_id", "vehicle_id"],
    "fact_macro": ["date_id", "indicator_id"],
    "fact_recalls": ["vehicle_id", "recall_id"],
}


def new_run(spark: SparkSession, label: str, run_ts: dt.datetime | None = None, root: str | None = None,
            stop_after: str | None = None) -> feeds.Run:
    return feeds.Run(spark, root or new_run_folder(spark, label), run_ts or utc_now(), stop_after=stop_after)


def star_for(run: feeds.Run, folder: str) -> Star:
    return Star(run.spark, run.path("warehouse"), vehicle_seeds=(table_path(folder, VEHICLES),))


# -- whole feeds ----------------------------------------------------------------


def sales_feed_to_star(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales job on the latest landed sheet; returns the sales facts with their keys and ids."""
    run = new_run(spark, "sales-feed")
    star = star_for(run, folder)
    feeds.sales_feed(run, read_input(spark, folder, SHEET), star, [table_path(folder, STAGED_SALES)])
    return star.sales_view().drop("fact_id")


def macro_feed_to_star(spark: SparkSession, folder: str) -> DataFrame:
    """Daily macro job over every landed snapshot; returns the macro facts with their ids."""
    run = new_run(spark, "macro-feed")
    star = star_for(run, folder)
    feeds.macro_feed(run, read_input(spark, folder, SNAPSHOTS), star)
    return star.macro_view().select("series_id", "observation_date", "value",
                                    F.year("observation_date").alias("year"),
                                    F.month("observation_date").alias("month"), "indicator_id", "date_id")


def recall_feed_to_star(spark: SparkSession, folder: str) -> DataFrame:
    """Daily recall job over every landed recall file; returns one row per recall fact."""
    run = new_run(spark, "recall-feed")
    star = star_for(run, folder)
    feeds.recall_feed(run, read_input(spark, folder, RECALL_FILES), star)
    return star.recall_view().select("make", "model", "recall_id", "year", "vehicle_id")


def run_daily(spark: SparkSession, folder: str, run: feeds.Run) -> dict:
    """Run the three feeds for one run time; a failed gate stops only its own feed.

    The warehouse loads run one after another (sales, macro, recalls) because
    the feeds share the date and vehicle dimensions.
    """
    star = star_for(run, folder)
    outcome = {}
    jobs = [
        ("sales", lambda: feeds.sales_feed(run, read_input(spark, folder, SHEET), star,
                                           [table_path(folder, STAGED_SALES)])),
        ("macro", lambda: feeds.macro_feed(run, read_input(spark, folder, SNAPSHOTS), star)),
        ("recalls", lambda: feeds.recall_feed(run, read_input(spark, folder, RECALL_FILES), star)),
    ]
    for name, job in jobs:
        try:
            job()
            outcome[name] = "ok"
        except quality.GateFailed as failure:
            outcome[name] = str(failure)
    run.report["outcome"] = outcome
    return outcome


def table_counts(spark: SparkSession, run: feeds.Run, folder: str, with_keys: bool = False) -> DataFrame:
    """Row count (and distinct natural-key count) of each staging and star table."""
    star = star_for(run, folder)
    tables = dict(star.tables())
    tables["stg_sales"] = run.table("stg_sales", [table_path(folder, STAGED_SALES)])
    tables["stg_fred"] = run.table("stg_fred")
    tables["stg_nhtsa"] = run.table("stg_nhtsa")
    frames = []
    for name in STAR_TABLES:
        df = tables[name].read()
        aggs = [F.count(F.lit(1)).alias("row_count")]
        if with_keys:
            aggs.append(F.count_distinct(F.struct(*NATURAL_KEYS[name])).alias("key_count"))
        frames.append(df.agg(*aggs).select(F.lit(name).alias("table_name"), "*"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("table_name", F.col("row_count").cast("long"),
                      *([F.col("key_count").cast("long")] if with_keys else []))


def daily_feeds_run(spark: SparkSession, folder: str) -> DataFrame:
    """One daily run of all three feeds; returns each staging and star table's row count."""
    run = new_run(spark, "daily")
    run_daily(spark, folder, run)
    return _collected(spark, table_counts(spark, run, folder))


def _collected(spark: SparkSession, small: DataFrame) -> DataFrame:
    """A small summary frame fixed at the current table state (later appends do not change it)."""
    rows = small.collect()
    return spark.createDataFrame(rows, small.schema)


def resume_after_stop(spark: SparkSession, folder: str, stop_after: str = "macro.dim_indicator") -> DataFrame:
    """Stop a run after ``stop_after``, rerun it with the same run time, then once more.

    Returns row and natural-key counts per table after the third run; they
    equal an uninterrupted run, and the reruns record zero new staging rows.
    """
    run_ts = utc_now()
    root = new_run_folder(spark, "resume")
    first = new_run(spark, "resume", run_ts, root, stop_after=stop_after)
    try:
        run_daily(spark, folder, first)
    except feeds.RunStopped:
        pass
    for _ in range(2):
        run_daily(spark, folder, new_run(spark, "resume", run_ts, root))
    return _collected(spark, table_counts(spark, new_run(spark, "resume", run_ts, root), folder, with_keys=True))


# -- single stages ----------------------------------------------------------------


def sales_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Latest sheet cleaned into long typed rows, written by year and month and read back."""
    run = new_run(spark, "sales-transform")
    feeds.sales_transform(run, read_input(spark, folder, SHEET))
    return (spark.read.schema("sale_date date, vehicle_make string, vehicle_model string, units_sold double, "
                              "year int, month int").parquet(run.path("cleaned", "sales"))
            .select(*cleaning.SALES_COLUMNS))


def macro_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Every snapshot cleaned into observation rows, written to the cleaned zone and read back."""
    run = new_run(spark, "macro-transform")
    feeds.macro_transform(run, read_input(spark, folder, SNAPSHOTS))
    return (spark.read.schema("series_id string, observation_date date, value double, year int, month int, "
                              "snapshot_date date").parquet(run.path("cleaned", "macro"))
            .select(*cleaning.MACRO_COLUMNS))


def recall_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Every readable recall file cleaned into flat records, written by year and ingestion date and read back.

    Files that do not hold exactly one document are listed in the run's audit folder.
    """
    run = new_run(spark, "recall-transform")
    feeds.recall_transform(run, read_input(spark, folder, RECALL_FILES), skip_unreadable=True)
    return (spark.read.schema("vehicle_make string, vehicle_model string, recall_id string, component string, "
                              "modelyear double, safety_rating double, safety_score double, source_year double, "
                              "year int, ingestion_date date").parquet(run.path("cleaned", "recalls"))
            .select(*cleaning.RECALL_OUTPUT))


def sales_staging_load(spark: SparkSession, folder: str) -> DataFrame:
    """sales_staged after appending the latest sheet's unseen (sale_date, make, model) rows."""
    run = new_run(spark, "sales-staging")
    staging = run.table("stg_sales", [table_path(folder, STAGED_SALES)])
    cleaned = derived.sales_batch(read_input(spark, folder, SHEET))
    feeds.stage_sales(run, feeds.checkpointed(cleaned), staging)
    return staging.read()


def macro_staging_load(spark: SparkSession, folder: str) -> DataFrame:
    """An empty macro staging table after loading every snapshot's first published values."""
    run = new_run(spark, "macro-staging")
    staging = run.table("stg_fred")
    feeds.stage_macro(run, feeds.checkpointed(derived.macro_observations(read_input(spark, folder, SNAPSHOTS))),
                      staging)
    return staging.read()


def recall_staging_load(spark: SparkSession, folder: str) -> DataFrame:
    """An empty recall staging table after loading every cleaned record (null-safe keys)."""
    run = new_run(spark, "recall-staging")
    staging = run.table("stg_nhtsa")
    records = derived.recall_records(read_input(spark, folder, RECALL_FILES), run.run_date)
    feeds.stage_recalls(run, feeds.checkpointed(records), staging)
    return staging.read()


def sales_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load sales_staged into an empty date dimension, vehicle_dim and empty facts."""
    run = new_run(spark, "sales-warehouse")
    star = star_for(run, folder)
    staging = run.table("stg_sales", [table_path(folder, STAGED_SALES)])
    feeds.load_sales_star(run, star, staging)
    return star.sales_view()


def macro_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the macro staging rows into empty date and indicator dimensions and facts."""
    run = new_run(spark, "macro-warehouse")
    star = Star(spark, run.path("warehouse"))
    staging = run.table("stg_fred")
    staging.append(derived.macro_staging(read_input(spark, folder, SNAPSHOTS)))
    feeds.load_macro_star(run, star, staging)
    return star.macro_view()


def recall_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the recall staging rows into vehicle_dim and empty recall facts."""
    run = new_run(spark, "recall-warehouse")
    star = star_for(run, folder)
    staging = run.table("stg_nhtsa")
    staging.append(derived.recall_staging(read_input(spark, folder, RECALL_FILES), run.run_date))
    feeds.load_recall_star(run, star, staging)
    return star.recall_view()

