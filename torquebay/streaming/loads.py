"""Staging loads driven by Structured Streaming over landed files.

Landed inputs arrive as files in a folder.  A file stream source reads all new
ones in one micro-batch per run, and ``foreachBatch`` cleans them with the same
functions the daily jobs use, then appends only keys the staging table does not
hold.  The stream's checkpoint records which files were processed, so a
restarted query neither skips nor repeats a file; a batch that is replayed after
a failure appends nothing twice because its rows are anti-joined against staging
before the append.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from torquebay.operators import cleaning
from torquebay.operators.incremental import first_by_order, new_rows
from torquebay.session import materialize
from torquebay.sinks.tables import ParquetTable


def _run_stream(spark: SparkSession, source: str, schema, checkpoint: str, handle) -> None:
    """Take everything that has landed since the last run in one batch; order inside it is settled by the handler."""
    stream = spark.readStream.schema(schema).parquet(source)
    query = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def append_and_audit(rows: DataFrame, staging: ParquetTable, audit: str, batch_id: int) -> None:
    """Append a batch's new rows and record their number; a replayed batch replaces its record."""
    fresh = materialize(rows, "stream-batch")
    staging.append(fresh)
    fresh.agg(F.count("*").alias("rows_loaded")).write.mode("overwrite").parquet(f"{audit}/batch_id={batch_id}")


# -- recalls -------------------------------------------------------------------

RECALL_KEY = ["year", "vehicle_make", "vehicle_model", "recall_id"]


def recall_batch_loader(staging: ParquetTable, run_date: dt.date, audit: str):
    """foreachBatch handler: clean the batch's recall files and append unseen keys (nulls equal)."""
    def load(batch: DataFrame, batch_id: int) -> None:
        records = cleaning.clean_recall_records(batch, run_date)
        rows = cleaning.project_recalls(records).select("vehicle_make", "vehicle_model", "recall_id", "year",
                                                        "ingestion_date")
        rows = rows.dropDuplicates(RECALL_KEY)
        append_and_audit(new_rows(rows, staging.read(), RECALL_KEY, null_safe=True), staging, audit, batch_id)
    return load


def stream_recall_files(spark: SparkSession, source: str, staging: ParquetTable, checkpoint: str,
                        run_date: dt.date, audit: str) -> None:
    """Stream landed recall-file rows (file_path, modified_at, content) into recall staging."""
    schema = "file_path string, modified_at timestamp, content string"
    _run_stream(spark, source, schema, checkpoint, recall_batch_loader(staging, run_date, audit))


# -- macro -------------------------------------------------------------------


def macro_batch_loader(staging: ParquetTable, audit: str):
    """foreachBatch handler: first published value per key in the batch, appended when the key is unseen."""
    from torquebay.sources.series import scan_observations

    def load(batch: DataFrame, batch_id: int) -> None:
        observations = cleaning.clean_observations(scan_observations(batch), keep_position=True)
        first = cleaning.first_published(observations)
        append_and_audit(new_rows(first, staging.read(), ["series_id", "observation_date"]), staging, audit, batch_id)
    return load


def stream_macro_snapshots(spark: SparkSession, source: str, staging: ParquetTable, checkpoint: str,
                           audit: str) -> None:
    schema = ("file_path string, series_id string, snapshot_date date, fetched_at timestamp, "
              "observations array<struct<date:string,value:string,note:string>>")
    _run_stream(spark, source, schema, checkpoint, macro_batch_loader(staging, audit))


# -- sales -------------------------------------------------------------------


def sales_batch_loader(staging: ParquetTable, quarantine: str, audit: str):
    """foreachBatch handler: clean each sheet file on its own, set aside files failing the gates,
    and append each unseen key once, from the earliest file holding it (smallest units there)."""
    def load(batch: DataFrame, batch_id: int) -> None:
        fields = [c for c in batch.columns if c.startswith("c")]
        header = F.array(*[F.col(c) for c in fields])
        files = batch.groupBy("file_path").agg(
            F.count_if(~F.col("is_header")).alias("data_rows"),
            F.bool_or(F.col("is_header") & F.array_contains(header, "Make")).alias("has_make"),
            F.bool_or(F.col("is_header") & F.array_contains(header, "Model")).alias("has_model"))
        rows = cleaning.dedup_rows(cleaning.clean_sales_rows(batch, keep_file=True))
        negatives = rows.where(F.col("units_sold") < 0).select("file_path").distinct().withColumn("negative", F.lit(True))
        verdict = files.join(negatives, "file_path", "left").withColumn(
            "passed", (F.col("data_rows") > 0) & F.coalesce(F.col("has_make"), F.lit(False))
            & F.coalesce(F.col("has_model"), F.lit(False)) & F.col("negative").isNull()).checkpoint(eager=True)
        verdict.where(~F.col("passed")).write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        good = rows.join(verdict.where(F.col("passed")).select("file_path"), "file_path", "left_semi")
        typed = good.select("file_path", *cleaning.SALES_KEY,
                            cleaning.round_units(F.col("units_sold")).alias("units_sold"), "year", "month")
        first = first_by_order(typed, cleaning.SALES_KEY, ["file_path", "units_sold"]).drop("file_path")
        append_and_audit(new_rows(first, staging.read(), cleaning.SALES_KEY), staging, audit, batch_id)
    return load


def stream_sales_sheets(spark: SparkSession, source: str, schema, staging: ParquetTable, checkpoint: str,
                        quarantine: str, audit: str) -> None:
    _run_stream(spark, source, schema, checkpoint, sales_batch_loader(staging, quarantine, audit))
