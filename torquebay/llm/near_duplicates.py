"""Near-duplicate join: documents whose sets of word n-grams have a Jaccard similarity of 0.8 or more.

1. Texts become sets of hashed n-grams of words.  Documents with equal sets are
   one class of copies, represented by its smallest id from here on.
2. MinHash bands index the representatives: a band is a hash of a few minima,
   and documents that share one are candidates.  The bands' lengths are fixed
   beforehand, so that a pair at the threshold shares one with the target
   probability.
3. Candidates form groups, found as connected components.  Groups are compared
   exactly, in blocks of bounded size, without emitting pairs: each block
   returns its documents' numbers of links and a spanning forest of the links.
4. Connected components of those forests are the near-duplicate classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from torquebay.llm.workers import kept
from torquebay.operators.components import connected_components
from torquebay.session import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TREES = 24
FULL_DEPTH = 8
TARGET_RECALL = 0.9999
BLOCK_ROWS = 1000
BLOCK_CHARS = 8_000_000
REMEMBERED_WORDS = 300_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def prefix_depths(threshold: float, trees: int = TREES, full: int = FULL_DEPTH,
                  recall: float = TARGET_RECALL) -> list[int]:
    """Prefix length per tree, shortened from ``full`` until the target recall is met at the threshold."""
    depths, at = [full] * trees, 0
    while 1 - np.prod([1 - threshold ** d for d in depths]) < recall and depths[at] > 1:
        depths[at] -= 1
        at = (at + 1) % trees
    return depths


class WordHashes(dict):
    """64-bit hash by word, computed on first use; emptied when it holds too many."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct n-grams of lower-cased words between white space.

    A text of fewer words has one n-gram of all its words; one without words has none.
    """
    hashes = np.array(list(map(kept("words", WordHashes).__getitem__, (text or "").lower().split())), dtype=np.uint64)
    n = min(words, len(hashes))
    if not n:
        return hashes
    count = len(hashes) - n + 1
    grams = hashes[:count].copy()
    for i in range(1, n):
        grams = grams * FACTOR + hashes[i:i + count]
    grams = np.sort(grams ^ (grams >> np.uint64(29)))
    return grams[np.concatenate([[True], grams[1:] != grams[:-1]])]


def forest_labels(sets: list[np.ndarray], depths: list[int], seed: int = 11) -> np.ndarray:
    """One label per set and tree: equal labels mean an equal prefix of minima."""
    rng = np.random.default_rng(seed)
    values = (np.concatenate(sets) * FACTOR >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    labels = np.empty((len(sets), len(depths)), np.uint64)
    hashed = np.empty_like(values)
    for tree, depth in enumerate(depths):
        label = np.full(len(sets), tree + 1, np.uint64)
        for _ in range(depth):
            np.multiply(values, np.uint32(rng.integers(1 << 31) * 2 + 1), out=hashed)
            np.bitwise_xor(hashed, np.uint32(rng.integers(1 << 32)), out=hashed)
            label = (label ^ np.minimum.reduceat(hashed, starts)) * FACTOR
            label ^= label >> np.uint64(31)
        labels[:, tree] = label
    return labels.view(np.int64)


def signature(text: Column, depths: list[int], words: int) -> Column:
    """Struct column ``set_id`` (128-bit digest of the n-gram set, null without words) and ``labels``."""

    @F.arrow_udf("struct<set_id:binary,labels:array<long>>")
    def sign(texts: pa.Array) -> pa.Array:
        ids, labels = [], []
        held: list[np.ndarray] = []

        def flush() -> None:
            if held:
                labels.extend(forest_labels(held, depths))
                held.clear()

        empty = np.zeros(0, np.int64)
        for text in texts:
            grams = shingle_set(text.as_py(), words)
            if len(grams):
                ids.append(xxhash.xxh3_128_digest(grams.tobytes()))
                held.append(grams)
                if sum(map(len, held[-64:])) > 20_000 or len(held) >= 64:
                    flush()
            else:
                flush()
                ids.append(None)
                labels.append(empty)
        flush()
        ends = np.cumsum([0, *map(len, labels)], dtype=np.int32)
        flat = np.concatenate(labels) if labels else empty
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.ListArray.from_arrays(ends, flat)],
                                          ["set_id", "labels"])

    return sign(text)


def intersections(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Number of common elements of every left and right set."""
    values, codes = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    split = sum(map(len, left))
    both = np.bincount(codes[:split], minlength=len(values)).astype(bool) & \
        np.bincount(codes[split:], minlength=len(values)).astype(bool)
    column = np.cumsum(both) - 1
    total = np.zeros((len(left), len(right)), np.float32)

    def cells(sets: list[np.ndarray], own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keep = both[own]
        rows = np.repeat(np.arange(len(sets)), list(map(len, sets)))[keep]
        columns = column[own][keep]
        order = np.argsort(columns, kind="stable")
        return rows[order], columns[order]

    (a_rows, a_columns), (b_rows, b_columns) = cells(left, codes[:split]), cells(right, codes[split:])
    width = 4096
    for first in range(0, int(both.sum()), width):
        parts = []
        for rows, columns, n in ((a_rows, a_columns, len(left)), (b_rows, b_columns, len(right))):
            lo, hi = np.searchsorted(columns, (first, first + width))
            part = np.zeros((n, min(width, int(both.sum()) - first)), np.float32)
            part[rows[lo:hi], columns[lo:hi] - first] = 1
            parts.append(part)
        total += parts[0] @ parts[1].T
    return total


def compare_block(block: pd.DataFrame, threshold: float, words: int) -> pd.DataFrame:
    """Links inside one block, or between the two blocks of a pair, without listing them."""
    sets = [shingle_set(t, words) for t in block["text"]]
    sizes = np.array(list(map(len, sets)), np.float32)
    side, copies = block["block"].to_numpy(), block["copies"].to_numpy()
    rows = np.flatnonzero(side == block["low"].iloc[0])
    columns = np.flatnonzero(side == block["high"].iloc[0])
    common = intersections([sets[i] for i in rows], [sets[i] for i in columns])
    linked = common >= threshold * (sizes[rows][:, None] + sizes[columns] - common) - 1e-4
    links, root = np.zeros(len(block), np.int64), np.arange(len(block))
    if block["low"].iloc[0] == block["high"].iloc[0]:
        np.fill_diagonal(linked, False)
        links[rows] = linked @ copies[rows]
    else:
        links[rows] = linked @ copies[columns]
        links[columns] = linked.T @ copies[rows]
    a, b = np.nonzero(linked)
    a, b = rows[a], columns[b]
    while len(a):
        before = root.copy()
        np.minimum.at(root, a, before[b])
        np.minimum.at(root, b, before[a])
        root = root[root]
        if (root == before).all():
            break
    ids = block["doc"].to_numpy()
    return pd.DataFrame({"doc": ids, "root": ids[root], "links": links})


def compare_blocks(members: DataFrame, threshold: float, words: int) -> DataFrame:
    """Apply :func:`compare_block` to every (component, low, high), many small ones per task."""
    keys = ["component", "low", "high"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            last = (held[keys] == held[keys].iloc[-1]).all(axis=1)
            found = [compare_block(g, threshold, words) for _, g in held[~last].groupby(keys, sort=False)]
            if found:
                yield pd.concat(found)
            held = held[last]
        if held is not None:
            yield compare_block(held, threshold, words)

    parts = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (members.repartition(parts, *keys).sortWithinPartitions(*keys)
            .mapInPandas(run, "doc long, root long, links long"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = THRESHOLD,
                    words: int = SHINGLE_WORDS) -> DataFrame:
    """Classes of near-duplicate documents and each document's number of links.

    Returns one row per input row: ``doc_id``, ``class_id`` (the smallest id
    reachable over links), ``copy_of`` (the smallest id with the same n-gram
    set) and ``n_links`` (documents at or above the threshold, copies included).

    Defined results: null and empty texts link to nothing; rows without an id
    get a null class and no links; ids are expected to be unique, and of rows
    that repeat an id with other texts one text is compared.
    """
    source = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
    depths = prefix_depths(threshold)
    signed = materialize(source.select("doc", signature(F.col("text"), depths, words).alias("s"))
                         .select("doc", "s.set_id", "s.labels"), "signatures")
    copies = materialize(signed.where("doc is not null and set_id is not null").groupBy("set_id")
                         .agg(F.min("doc").alias("rep"), F.count("*").alias("copies")), "copies")
    posts = (signed.join(copies.select("set_id", F.col("rep").alias("doc")), ["set_id", "doc"])
             .select("doc", F.explode("labels").alias("label")))
    buckets = (posts.groupBy("label").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
               .where("first <> last").drop("last"))
    candidates = posts.join(buckets, "label").select("doc", "first").distinct()
    groups = materialize(connected_components(candidates, "doc", "first"), "candidates")

    members = (source.join(groups.withColumnRenamed("vertex", "doc"), "doc").dropDuplicates(["doc"])
               .join(copies.select(F.col("rep").alias("doc"), "copies"), "doc"))
    members = materialize(members, "members")
    extent = members.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum(F.length("text")) / BLOCK_CHARS)).cast("int").alias("n"))
    block = F.pmod(F.xxhash64("doc"), F.col("n")).cast("int")
    paired = (members.join(extent, "component").withColumn("block", block)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
              .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    compared = materialize(compare_blocks(paired.drop("n", "other"), threshold, words), "links")
    classes = connected_components(compared, "doc", "root").withColumnRenamed("vertex", "rep")
    links = compared.groupBy(F.col("doc").alias("rep")).agg(F.sum("links").alias("links"))
    known = materialize(copies.join(classes, "rep", "left").join(links, "rep", "left"), "classes")
    return signed.drop("labels").join(known, "set_id", "left").select(
        F.col("doc").alias("doc_id"),
        F.when(F.col("doc").isNotNull(), F.coalesce("component", "rep", "doc")).alias("class_id"),
        F.when(F.col("doc").isNotNull(), F.coalesce("rep", "doc")).alias("copy_of"),
        F.when(F.col("doc").isNull(), F.lit(0))
        .otherwise(F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"))
