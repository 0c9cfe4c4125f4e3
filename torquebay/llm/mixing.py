"""Mixing of sources to target weights by systematic sampling.

Every source gets a target size in words.  Its documents are ordered by size,
the copies expected of each are summed up along that order, one random offset
is added, and a document is taken once for each integer the running sum
crosses.  Ordering by size keeps the words taken within about one large
document of the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from torquebay.operators.ordering import with_position
from torquebay.session import materialize

MAX_COPIES = 3
WEIGHT_CYCLE = (1, 2, 3)
OFFSET_STEPS = 1024  # offsets are multiples of 1/1024, exact beside large running sums


def word_count(text: Column) -> Column:
    """Number of runs of characters that are not ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_targets(sources: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``target``: all of the sources' sizes, shared by weight.

    Expects ``source_size`` and ``weight``.  No target exceeds ``max_copies``
    times its source's size; what is cut off is shared again among the others
    until no target is above.  Each round is one aggregate of two sums, and the
    set of cut sources only grows.
    """
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    limit = F.col("source_size") * F.lit(float(max_copies))
    per_weight, cut = 0.0, -1
    while True:
        full = limit <= F.col("weight") * F.lit(per_weight)
        row = sources.agg(F.count(F.when(full, 1)).alias("cut"), F.sum(F.when(full, limit)).alias("given"),
                          F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        if row["cut"] == cut or not row["weight"]:
            break
        cut, per_weight = row["cut"], (total - (row["given"] or 0.0)) / row["weight"]
    return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(per_weight)))


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", size: str = "size",
                cycle: tuple[int, ...] = WEIGHT_CYCLE, max_copies: int = MAX_COPIES, seed: int = 0) -> DataFrame:
    """Decide how often each document is taken.

    Returns one row per input row: ``doc_id, source, size, source_size, target,
    copies``.  Sources weigh ``cycle`` repeated over their code-point order, a
    null source last.  The decision depends on ids, sizes and ``seed`` alone, so
    reruns agree.

    Defined results: a null size counts as 0; a source without words gets the
    target 0; rows that repeat an id are separate rows; an empty table gives an
    empty table.
    """
    rows = materialize(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                                   F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size")), "sizes")
    placed = with_position(rows, F.col("source").asc_nulls_last(), "size", "doc_id")
    sources = materialize(placed.groupBy("source").agg(F.sum("size").alias("source_size"),
                                                       F.min("position").alias("first")), "sources")
    weights = F.element_at(F.array(*map(F.lit, cycle)), (F.col("rank") % len(cycle) + 1).cast("int"))
    ranked = with_position(sources, F.col("source").asc_nulls_last(), name="rank").withColumn("weight", weights)
    targets = materialize(share_targets(ranked, max_copies), "targets").withColumnRenamed("source", "__source")
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(OFFSET_STEPS)) / OFFSET_STEPS
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    crossed = lambda k: F.floor(k * expected + offset)
    at = F.col("position") - F.col("first")
    return placed.join(targets, F.col("source").eqNullSafe(F.col("__source"))).select(
        "doc_id", "source", "size", "source_size", "target",
        F.least(crossed(at + 1) - crossed(at), F.lit(max_copies)).cast("long").alias("copies"))


def repeat_rows(docs: DataFrame, copies: Column) -> DataFrame:
    """Each row as often as ``copies`` says; rows with 0 or null go."""
    numbers = F.when(copies > 0, F.sequence(F.lit(1), copies.cast("int"))).otherwise(F.array().cast("array<int>"))
    return docs.select("*", F.explode(numbers).alias("__copy")).drop("__copy")
