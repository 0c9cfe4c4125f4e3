"""Audit tables: ingest logs, file manifests, last-ingestion state and load counts.

All are small append-only tables derived from the data with one aggregation;
nothing is kept in local state files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from torquebay.sources import recall_json as rj

SALES_SOURCE = "used_cars_csv"
RECALL_SOURCE = "recalls_api"


def file_name(path):
    return F.element_at(F.split(path, "/"), -1)


def series_ingest_log(snapshots: DataFrame) -> DataFrame:
    """One row per fetched series file: record count, min/max date text, status.

    ``record_count`` counts every element (invalid ones too); dates compare as
    text, ignoring null and empty ones.  An empty or null list is NO_NEW_DATA, and
    a row with an ``error`` (if there is such a column) is FAILED.
    """
    failed = F.col("error").isNotNull() if "error" in snapshots.columns else F.lit(False)
    obs = F.coalesce(F.col("observations"), F.array())
    dates = F.filter(F.transform(obs, lambda o: o["date"]), lambda d: d.isNotNull() & (d != ""))
    return snapshots.select(
        "series_id",
        F.col("fetched_at").alias("ingestion_timestamp_utc"),
        F.size(obs).cast("long").alias("record_count"),
        F.array_min(dates).alias("min_date"),
        F.array_max(dates).alias("max_date"),
        F.when(failed, F.lit("FAILED")).when(F.size(obs) == 0, F.lit("NO_NEW_DATA")).otherwise(F.lit("SUCCESS")).alias("status"),
    )


def sheet_manifest(sheet: DataFrame) -> DataFrame:
    """One row per sheet file: data rows counted (header excluded, duplicates counted)."""
    per_file = sheet.groupBy("file_path").agg(F.count_if(~F.col("is_header")).cast("long").alias("record_count"))
    return per_file.select(
        "file_path",
        F.lit(SALES_SOURCE).alias("source"),
        F.lit(None).cast("timestamp").alias("ingestion_timestamp_utc"),
        file_name(F.col("file_path")).alias("file_name"),
        F.lit(None).cast("long").alias("file_size_bytes"),
        "record_count",
    )


def recall_manifest(files: DataFrame, source: str = RECALL_SOURCE) -> DataFrame:
    """One row per recall file (sidecars excluded): time, name, UTF-8 size and envelope record count."""
    parsed = rj.parse_documents(files.where(~rj.is_sidecar(F.col("file_path"))))
    return parsed.select(
        "file_path",
        F.lit(source).alias("source"),
        F.col("modified_at").alias("ingestion_timestamp_utc"),
        file_name(F.col("file_path")).alias("file_name"),
        F.octet_length("content").cast("long").alias("file_size_bytes"),
        rj.results_count(F.col("doc"), F.col("kind")).cast("long").alias("record_count"),
    )


def last_ingestion(manifest: DataFrame) -> DataFrame:
    """Per source: the latest ingestion time and that file's record count (largest on ties)."""
    latest = manifest.groupBy("source").agg(
        F.max(F.struct("ingestion_timestamp_utc", "record_count")).alias("m"))
    return latest.select("source", F.col("m.ingestion_timestamp_utc").alias("last_ingestion_date"),
                         F.col("m.record_count").alias("record_count"))


def partition_load_counts(inserted: DataFrame, table_name: str, partitions: list[str]) -> DataFrame:
    """Rows inserted per partition (no row for zero) plus a total row with null partition values.

    Output: table_name, series_id, year, month, rows_loaded.
    """
    all_parts = ["series_id", "year", "month"]
    per_part = inserted.groupBy(*partitions).agg(F.count(F.lit(1)).alias("rows_loaded"))
    cols = [F.lit(table_name).alias("table_name")] + [
        (F.col(p) if p in partitions else F.lit(None)).cast("string" if p == "series_id" else "int").alias(p)
        for p in all_parts] + [F.col("rows_loaded").cast("long")]
    detail = per_part.select(*cols)
    total = inserted.agg(F.count(F.lit(1)).alias("rows_loaded")).select(
        F.lit(table_name).alias("table_name"), F.lit(None).cast("string").alias("series_id"),
        F.lit(None).cast("int").alias("year"), F.lit(None).cast("int").alias("month"),
        F.col("rows_loaded").cast("long"))
    return detail.unionByName(total)
