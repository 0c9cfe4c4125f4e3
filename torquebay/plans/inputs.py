"""Reading the landed input tables of a data folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from torquebay.session import prepare_session

SHEET = "sales_sheet"
STAGED_SALES = "sales_staged"
VEHICLES = "vehicle_dim"
SNAPSHOTS = "series_snapshots"
RECALL_FILES = "recall_files"
REQUESTS = "series_fetch_requests"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    prepare_session(spark)
    return spark.read.parquet(table_path(folder, name))


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
