"""Surrogate keys: integer ids after the current maximum, in natural-key order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from torquebay.operators.ordering import with_position


def current_max(df: DataFrame, id_col: str) -> int:
    """Largest existing id, 0 for an empty table (one scalar to the driver)."""
    value = df.agg(F.max(id_col).alias("m")).first()["m"]
    return int(value) if value is not None else 0


def assign_ids(rows: DataFrame, order: list[str], id_col: str, start: int | Column = 0) -> DataFrame:
    """Number ``rows`` ``start + 1, start + 2, ...`` in the binary order of ``order``.

    ``order`` must identify rows uniquely.  Rows are range-partitioned, so a
    key shared by many rows is spread over tasks, and the ids do not depend on
    the partitioning.
    """
    placed = with_position(rows, *order, name=id_col, start=1)
    return placed.withColumn(id_col, (F.col(id_col) + start).cast("long"))
