"""Anti joins that may treat nulls as equal."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def anti_join(batch: DataFrame, target: DataFrame, keys: list[str], null_safe: bool = False) -> DataFrame:
    """Rows of ``batch`` whose key is absent from ``target``; batch duplicates are kept."""
    if not null_safe:
        return batch.join(target.select(*keys), keys, "left_anti")
    right = target.select(*[F.col(k).alias("__t_" + k) for k in keys])
    cond = reduce(lambda a, b: a & b, [batch[k].eqNullSafe(right["__t_" + k]) for k in keys])
    return batch.join(right, cond, "left_anti")
