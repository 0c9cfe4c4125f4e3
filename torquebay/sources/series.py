"""Macro series snapshots: one landed JSON document per series and fetch day.

In table form a snapshot row carries ``file_path, series_id, snapshot_date,
fetched_at, observations``, where ``observations`` is the document's list of
``{date, value, note}`` elements (text, untouched).  Landed files can be read
into the same shape with a fixed schema, so drifting extra fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OBSERVATION = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("note", T.StringType()),
])
DOCUMENT = T.StructType([T.StructField("observations", T.ArrayType(OBSERVATION))])


def scan_observations(snapshots: DataFrame) -> DataFrame:
    """One row per observation element with its 0-based position in the file's list.

    Empty and null lists add no rows.  Output: file_path, series_id,
    snapshot_date, pos, date, value, note.
    """
    return snapshots.select(
        "file_path", "series_id", "snapshot_date",
        F.posexplode("observations").alias("pos", "obs"),
    ).select("file_path", "series_id", "snapshot_date", F.col("pos").cast("int").alias("pos"),
             "obs.date", "obs.value", "obs.note")


def read_series_json(spark: SparkSession, root: str, name: str = "*.json") -> DataFrame:
    """Read landed ``series_id=<ID>/<YYYY-MM-DD>.json`` files into snapshot rows.

    Each file is one JSON document; the fixed schema reads only the
    observation fields.  Partition discovery gives ``series_id``; the file
    name gives ``snapshot_date`` and the file time ``fetched_at``.
    """
    docs = (spark.read.schema(T.StructType([*DOCUMENT, T.StructField("series_id", T.StringType())]))
            .option("multiLine", "true").option("basePath", root)
            .json(root.rstrip("/") + "/series_id=*/" + name))
    return docs.select(
        F.col("_metadata.file_path").alias("file_path"),
        "series_id",
        F.to_date(F.regexp_extract(F.col("_metadata.file_name"), r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)).alias("snapshot_date"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        "observations",
    )
