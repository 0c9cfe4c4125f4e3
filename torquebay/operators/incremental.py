"""Incremental loading: anti joins against what is already stored, first-row-wins inserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from torquebay.operators.joins import anti_join


def new_rows(batch: DataFrame, target: DataFrame, keys: list[str], null_safe: bool = False) -> DataFrame:
    """Batch rows whose key is not in ``target``; duplicates inside the batch all stay."""
    return anti_join(batch, target, keys, null_safe=null_safe)


def keys_in_partitions(target: DataFrame, batch: DataFrame, keys: list[str], partitions: list[str]) -> DataFrame:
    """Distinct keys of ``target`` restricted to the partition values the batch touches.

    With a partitioned target this prunes files.
    """
    touched = batch.select(*partitions).distinct()
    return target.join(touched, partitions, "left_semi").select(*keys).distinct()


def first_by_order(batch: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key (nulls form their own key): the smallest by ``order``, then by the other columns.

    Implemented as ``min(struct(order..., rest...))`` per key, a hash aggregate
    with map-side partial aggregation, so a hot key never lands whole in one task.
    """
    rest = [c for c in batch.columns if c not in keys and c not in order]
    picked = batch.groupBy(*keys).agg(F.min(F.struct(*order, *rest)).alias("__first"))
    return picked.select(*keys, *[F.col("__first." + c).alias(c) for c in order + rest]).select(*batch.columns)


def insert_if_absent(batch: DataFrame, target: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Rows to insert: per unseen key (null-safe), the batch row first by ``order``."""
    first = first_by_order(batch, keys, order)
    return anti_join(first, target, keys, null_safe=True)
