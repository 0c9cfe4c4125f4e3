"""Exact top-k search by inner product of integer vectors, with a ball tree per shard.

Branch and bound: a node's upper bound for a query q is q . centre + |q| radius.
Nodes are visited from the highest bound down and the search stops when no
bound reaches the current k-th score.  A first pass over one shard gives each
query a k-th score to start from, which all other shards share.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from torquebay.llm.vectors import (BLOCK_QUERIES, SHARD_ROWS, best, dealt, matrix, results, search_shards,
                                   usable_vectors)
from torquebay.session import materialize

LEAF_ROWS = 128
SCALE = 1024
LOWEST = -float(1 << 62)


class BallTree:
    """Nested balls over the rows of a matrix; ``order`` lists the rows so that each node is a slice."""

    def __init__(self, rows: np.ndarray) -> None:
        self.order = np.arange(len(rows))
        self.centres, self.radii, self.slices, self.children = [], [], [], []
        todo = [(0, len(rows), -1)]
        while todo:
            first, last, parent = todo.pop()
            own = self.order[first:last]
            centre = rows[own].mean(axis=0)
            far = np.linalg.norm(rows[own] - centre, axis=1)
            node = len(self.radii)
            self.centres.append(centre)
            self.radii.append(far.max())
            self.slices.append((first, last))
            self.children.append([])
            if parent >= 0:
                self.children[parent].append(node)
            if last - first > LEAF_ROWS and far.max() > 0:
                a = rows[own[far.argmax()]]
                b = rows[own[np.linalg.norm(rows[own] - a, axis=1).argmax()]]
                middle = (last - first) // 2
                self.order[first:last] = own[np.argpartition(rows[own] @ (b - a), middle)]
                todo += [(first, first + middle, node), (first + middle, last, node)]
        self.centres, self.radii = np.array(self.centres), np.array(self.radii)

    def upper_bounds(self, queries: np.ndarray) -> np.ndarray:
        """Per query and node, a value that no inner product inside the node exceeds."""
        reach = np.linalg.norm(queries, axis=1)[:, None] * self.radii
        middle = queries @ self.centres.T
        return middle + reach + 1e-9 * (np.abs(middle) + reach) + 1e-6


def search_tree(shard: pd.DataFrame, block: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best ``k`` rows of a shard for each query that can still matter above the query's ``floor``."""
    rows, queries = matrix(shard["vector"]), matrix(block["vector"])
    tree = BallTree(rows)
    rows, ids = rows[tree.order], shard["vec_id"].to_numpy()[tree.order]
    bounds = tree.upper_bounds(queries)
    out_ids, out_scores = [], []
    for query, own, floor, bound in zip(queries, block["vec_id"], block["floor"], bounds, strict=True):
        kept_ids, kept, kth = np.zeros(0, np.int64), np.zeros(0), floor
        queue = [(-bound[0], 0)]
        while queue and -queue[0][0] >= kth:
            _, node = heapq.heappop(queue)
            if tree.children[node]:
                for child in tree.children[node]:
                    if bound[child] >= kth:
                        heapq.heappush(queue, (-bound[child], child))
                continue
            first, last = tree.slices[node]
            scores = rows[first:last] @ query
            good = (scores >= kth) & (ids[first:last] != own)
            if good.any():
                kept_ids = np.concatenate([kept_ids, ids[first:last][good]])
                kept = np.concatenate([kept, scores[good]])
                top = np.lexsort((kept_ids, -kept))[:k]
                kept_ids, kept = kept_ids[top], kept[top]
                if len(kept) == k:
                    kth = max(kth, kept[-1])
        out_ids.append(kept_ids)
        out_scores.append(kept)
    found = results(block["vec_id"], out_ids, out_scores)
    found["score"] = found["score"].astype(np.int64)
    return found


def top_inner_products(table: DataFrame, is_query: Column, k: int = 10, vec_id: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest inner product for every row where ``is_query`` holds.

    Components x become floor(1024 x); scores are exact while they stay below
    2^53.  Returns ``query_id, rank, vec_id, score``; ties go to the smaller
    id and a row never matches its own id.

    Defined results: vectors that are null, empty or hold a null or non-finite
    component take no part; vectors are compared with those of as many
    components; a query with fewer than ``k`` candidates gets all of them.
    """
    scaled = F.transform("vector", lambda x: F.floor(x * SCALE).cast("double"))
    asked = usable_vectors(table.where(is_query), vec_id, vector).withColumn("vector", scaled)
    rows = dealt(usable_vectors(table, vec_id, vector).withColumn("vector", scaled), SHARD_ROWS, "shard")
    queries = dealt(asked, BLOCK_QUERIES, "block")
    search = lambda shard, block: search_tree(shard, block, k)
    pilot = materialize(search_shards(rows.where("shard = 0").withColumn("shards", F.lit(1)),
                                      queries.withColumn("floor", F.lit(LOWEST)), search, "long"), "pilot")
    floors = (pilot.groupBy(F.col("query_id").alias("vec_id"))
              .agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("floor")))
    informed = queries.join(floors, "vec_id", "left").withColumn("floor", F.coalesce("floor", F.lit(LOWEST)))
    return best(pilot.union(search_shards(rows.where("shard > 0"), informed, search, "long")), k, F.desc("score"))
