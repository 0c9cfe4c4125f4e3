"""Approximate nearest neighbours with a permutation index.

A vector is represented by the pivots nearest to it, in order, and posted in
the inverted file of each of them.  A query reads the files of its own nearest
pivots, ranks the vectors found by the footrule distance between the two
orders, and compares the best of them exactly.  Equal vectors are posted once,
so copies neither crowd out other vectors nor each other.

The pivots are a bounded sample (``PIVOTS`` vectors); every vector is indexed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from torquebay.llm.vectors import (BLOCK_QUERIES, SHARD_ROWS, best, dealt, matrix, results, search_shards,
                                   usable_vectors)

PIVOTS = 256
NEAREST_PIVOTS = 64
RERANKED_SHARE = 0.3


def nearest_pivots(rows: np.ndarray, pivots: np.ndarray, n: int) -> np.ndarray:
    """Per row its ``n`` nearest pivots, nearest first."""
    far = (pivots ** 2).sum(axis=1) - 2 * rows @ pivots.T
    return np.argsort(far, axis=1, kind="stable")[:, :n]


class PermutationIndex:
    """Inverted files of pivots over the rows of a matrix."""

    def __init__(self, rows: np.ndarray, pivots: np.ndarray, n: int = NEAREST_PIVOTS) -> None:
        self.rows, self.pivots, self.n = rows, pivots, min(n, len(pivots))
        near = nearest_pivots(rows, pivots, self.n)
        order = np.argsort(near, axis=None, kind="stable")
        self.posted, self.places = order // self.n, order % self.n
        self.files = np.searchsorted(near.ravel()[order], np.arange(len(pivots) + 1))

    def candidates(self, queries: np.ndarray, size: int) -> list[np.ndarray]:
        """Per query the ``size`` rows with the smallest footrule distance, and all that tie with the last of them.

        With absent pivots placed last, the footrule distance of two orders is
        a constant less twice the sum of n - max(place, place) over the pivots
        that both hold, so only the query's own files are read.
        """
        out = []
        for near in nearest_pivots(queries, self.pivots, self.n):
            shared = np.zeros(len(self.rows))
            for place, pivot in enumerate(near):
                file = slice(self.files[pivot], self.files[pivot + 1])
                shared[self.posted[file]] += self.n - np.maximum(self.places[file], place)
            last = len(shared) - min(size, len(shared))
            out.append(np.flatnonzero(shared >= np.partition(shared, last)[last]))
        return out


def search_index(shard: pd.DataFrame, block: pd.DataFrame, pivots: np.ndarray, k: int, share: float) -> pd.DataFrame:
    """The nearest ``k`` rows found in a shard for each query."""
    shard = shard.sort_values("vec_id", kind="stable")
    rows, queries, ids = matrix(shard["vector"]) + 0.0, matrix(block["vector"]), shard["vec_id"].to_numpy()
    size = max(4 * k, int(share * len(rows)))
    vector_of = pd.factorize(pd.Series([r.tobytes() for r in rows]))[0]
    different = rows[np.unique(vector_of, return_index=True)[1]]
    if len(pivots):
        candidates = PermutationIndex(different, pivots).candidates(queries, size)
    else:
        candidates = [np.arange(len(different))] * len(queries)
    out_ids, out_scores = [], []
    for query, own, chosen in zip(queries, block["vec_id"], candidates, strict=True):
        far = np.full(len(different), np.nan)
        far[chosen] = np.sqrt(((different[chosen] - query) ** 2).sum(axis=1))
        far = far[vector_of]
        near = np.flatnonzero(~np.isnan(far) & (ids != own))
        top = near[np.argsort(far[near], kind="stable")[:k]]  # rows are in the order of their ids
        out_ids.append(ids[top])
        out_scores.append(far[top])
    return results(block["vec_id"], out_ids, out_scores)


def nearest_neighbours(table: DataFrame, is_query: Column, k: int = 10, vec_id: str = "vec_id",
                       vector: str = "embedding", share: float = RERANKED_SHARE) -> DataFrame:
    """The ``k`` nearest rows found, by Euclidean distance, for every row where ``is_query`` holds.

    ``share`` of each shard's vectors is compared exactly; a higher share
    raises recall and cost, and 1 makes the search exact.  Returns ``query_id, rank, vec_id, score``; ties go
    to the smaller id and a row never matches its own id.

    Defined results: vectors that are null, empty, all zero or hold a null or
    non-finite component take no part; vectors are compared with those of as
    many components, exactly if no pivot has as many.  Rows with equal id and vector
    count once; other rows that share an id all take part.  An empty table gives an
    empty result.
    """
    usable = lambda t: (usable_vectors(t, vec_id, vector).where(F.exists("vector", lambda x: x != 0))
                        .dropDuplicates(["vec_id", "vector"]))
    rows = dealt(usable(table), SHARD_ROWS, "shard")
    queries = dealt(usable(table.where(is_query)), BLOCK_QUERIES, "block")
    sample = usable(table).orderBy(F.xxhash64(F.lit("pivot"), "vec_id"), "vec_id").limit(PIVOTS).collect()
    by_dims: dict[int, list[list[float]]] = {}
    for row in sample:
        by_dims.setdefault(row["dims"], []).append(row["vector"])
    pivots = {dims: np.unique(np.array(v), axis=0) for dims, v in by_dims.items()}
    search = lambda shard, block: search_index(
        shard, block, pivots.get(int(shard["dims"].iloc[0]), np.zeros((0, 0))), k, share)
    return best(search_shards(rows, queries, search, "double"), k, F.asc("score"))
