"""Searching all vectors of a table for a set of query vectors, shard by shard.

Vectors are dealt into shards and queries into blocks of bounded size; every
pair of a shard and a block is one independent unit of work that returns at
most k rows per query, and the best k over all shards are kept.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192
BLOCK_QUERIES = 1024


def is_finite(vector: Column) -> Column:
    """True for a vector that is not null or empty and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def usable_vectors(table: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows that can take part, with their number of components."""
    return (table.where(F.col(vec_id).isNotNull() & is_finite(F.col(vector)))
            .select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
            .withColumn("dims", F.size("vector")))


def dealt(rows: DataFrame, size: int, name: str) -> DataFrame:
    """Deal rows of equal ``dims`` evenly into groups of about ``size``; adds the group and their number."""
    number = rows.groupBy("dims").agg(F.ceil(F.count("*") / size).cast("int").alias(f"{name}s"))
    return rows.join(number, "dims").withColumn(name, F.pmod(F.xxhash64("vec_id"), f"{name}s").cast("int"))


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def search_shards(rows: DataFrame, queries: DataFrame, search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
                  score_type: str) -> DataFrame:
    """Run ``search(shard, block)`` for all shards of ``rows`` and all blocks of ``queries`` of equal dims.

    ``rows`` carry ``shard`` and ``shards``, ``queries`` carry ``block`` and
    ``blocks`` (see :func:`dealt`).  The search returns ``query_id, vec_id, score``.
    """
    blocks = queries.select("dims", "blocks").distinct()
    shards = rows.select("dims", "shards").distinct()
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = rows.join(F.broadcast(blocks), "dims").withColumn("block", every("blocks")).drop("blocks", "shards")
    right = queries.join(F.broadcast(shards), "dims").withColumn("shard", every("shards")).drop("blocks", "shards")
    keys = ["dims", "shard", "block"]
    return (left.groupBy(*keys).cogroup(right.groupBy(*keys))
            .applyInPandas(lambda shard, block: found(search, shard, block),
                           f"query_id long, vec_id long, score {score_type}"))


def found(search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], shard: pd.DataFrame,
          block: pd.DataFrame) -> pd.DataFrame:
    if shard.empty or block.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    return search(shard, block)


def best(matches: DataFrame, k: int, score: Column) -> DataFrame:
    """The first ``k`` matches of each query by ``score``, then by smaller ``vec_id``, ranked from 1."""
    order = Window.partitionBy("query_id").orderBy(score, "vec_id")
    return (matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def results(block_ids: list[int], vec_ids: list[np.ndarray], scores: list[np.ndarray]) -> pd.DataFrame:
    """One row per match from per-query arrays."""
    return pd.DataFrame({"query_id": np.repeat(np.array(block_ids, np.int64), list(map(len, vec_ids))),
                         "vec_id": np.concatenate(vec_ids), "score": np.concatenate(scores)})
