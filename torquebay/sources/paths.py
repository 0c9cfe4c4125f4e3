"""Partition values written into landed file paths (``name=value`` directories)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def partition_values(paths: DataFrame, path_col: str = "file_path") -> DataFrame:
    """One row per ``name=value`` directory part of each path, in path order.

    ``depth`` counts such parts from 1; the file name never counts and values
    stay text.  Output: file_path, depth, name, value.
    """
    dirs = F.slice(F.split(F.col(path_col), "/"), 1, F.greatest(F.size(F.split(F.col(path_col), "/")) - 1, F.lit(0)))
    parts = F.filter(dirs, lambda p: p.contains("="))
    return paths.select(F.col(path_col).alias("file_path"), F.posexplode(parts).alias("i", "part")).select(
        "file_path",
        (F.col("i") + 1).cast("int").alias("depth"),
        F.substring_index("part", "=", 1).alias("name"),
        F.expr("substr(part, instr(part, '=') + 1)").alias("value"),
    )
