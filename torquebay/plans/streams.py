"""Streaming staging loads over a folder of landed input tables.

Each entry point lands the earlier half of the input rows, runs the stream over
them, stops, lands the rest and restarts the same query from its checkpoint,
then returns the staging table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from torquebay.plans import jobs
from torquebay.plans.inputs import RECALL_FILES, SHEET, SNAPSHOTS, STAGED_SALES, read_input, table_path
from torquebay.streaming import loads


def _two_phase(df: DataFrame, moment: Column, source: str, run) -> None:
    """Land the rows up to the median ``moment``, call ``run()``, land the rest and call it again."""
    middle = df.agg(F.percentile_approx(moment, 0.5)).first()[0]
    early = F.coalesce(moment <= F.lit(middle), F.lit(True))
    for part in (early, ~early):
        df.where(part).write.mode("append").parquet(source)
        run()


def stream_recall_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recall files streamed by landing day into an empty recall staging table."""
    run = jobs.new_run(spark, "recall-stream")
    staging = run.table("stg_nhtsa")
    files = read_input(spark, folder, RECALL_FILES)
    source = run.path("landed", "recalls")
    _two_phase(files, F.col("modified_at"), source,
               lambda: loads.stream_recall_files(spark, source, staging, run.path("streams", "recalls"), run.run_date,
                                                 run.path("audit", "stream_recalls")))
    return staging.read()


def stream_macro_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Series snapshots streamed in fetch order into an empty macro staging table."""
    run = jobs.new_run(spark, "macro-stream")
    staging = run.table("stg_fred")
    snapshots = read_input(spark, folder, SNAPSHOTS)
    source = run.path("landed", "macro")
    _two_phase(snapshots, F.col("fetched_at"), source,
               lambda: loads.stream_macro_snapshots(spark, source, staging, run.path("streams", "macro"),
                                                    run.path("audit", "stream_macro")))
    return staging.read().select("series_id", "observation_date", "value", "year", "month")


def stream_sales_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Every sheet version streamed in path order into sales staging (seeded with the staged rows)."""
    run = jobs.new_run(spark, "sales-stream")
    staging = run.table("stg_sales", [table_path(folder, STAGED_SALES)])
    sheet = read_input(spark, folder, SHEET)
    source = run.path("landed", "sales")
    landed_on = F.to_timestamp(F.regexp_extract("file_path", r"(\d{8})[^/]*$", 1), "yyyyMMdd")
    _two_phase(sheet, landed_on, source,
               lambda: loads.stream_sales_sheets(spark, source, sheet.schema, staging, run.path("streams", "sales"),
                                                 run.path("quarantine", "sales"), run.path("audit", "stream_sales")))
    return staging.read()
