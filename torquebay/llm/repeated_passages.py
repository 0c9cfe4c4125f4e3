"""Removal of passages of at least 400 bytes that occur more than once.

A byte goes if a 400-byte string that covers it starts anywhere else too, in the
same document or in another.  Comparing every start with every other is not
possible, so each 400-byte window chooses an anchor, the smallest hash among its
first positions.  Equal windows choose the same anchor, and neighbouring windows
share theirs, so about one anchor in 130 bytes stands for all windows of a text.

Windows of one anchor form a stretch.  Stretches that are equal as a whole are
repeated in all their windows.  Those that share the text behind the anchor but not
everything, at the edges of copied passages, are compared in suffix order: the
texts behind their anchors and, reversed, those before them are sorted by
deep-shallow sorting, and neighbours in both orders tell which windows agree.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from torquebay.llm.suffix_order import common_prefix, sorted_strings
from torquebay.llm.workers import small_batches
from torquebay.session import materialize

LENGTH = 400
GRAM = 8
CHOICES = 257
SHARED = LENGTH - CHOICES + 1  # bytes from the anchor on that all its windows hold
CHUNK = 1 << 20
GROUP_ROWS = 20_000
PLACE_BITS = 24


def stretches(data: bytes) -> Iterator[tuple[int, int, int]]:
    """(first window, last window, anchor) of every stretch of windows that share an anchor."""
    for begin in range(0, len(data) - LENGTH + 1, CHUNK):
        part = data[begin:begin + CHUNK + LENGTH - 1]
        grams = np.empty(len(part), np.uint64)
        padded = part + bytes(GRAM)
        for i in range(GRAM):
            grams[i::GRAM] = np.frombuffer(padded, "<u8", (len(part) - i + GRAM - 1) // GRAM, i)
        grams *= np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(32)
        grams *= np.uint64(0xD6E8FEB86659FD93)
        # the hash above, the position below: the smallest value names the leftmost smallest hash
        grams = grams >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | np.arange(len(part), dtype=np.uint64)
        blocks = np.full(-(-len(part) // CHOICES) * CHOICES, np.iinfo(np.uint64).max)
        blocks[:len(part)] = grams
        blocks = blocks.reshape(-1, CHOICES)
        up_to = np.minimum.accumulate(blocks, axis=1).ravel()
        onward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        windows = len(part) - LENGTH + 1
        least = np.minimum(onward[:windows], up_to[CHOICES - 1:CHOICES - 1 + windows])
        anchor = (least & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        last = np.append(first[1:], windows) - 1
        yield from zip((first + begin).tolist(), (last + begin).tolist(), (anchor[first] + begin).tolist())


def find_stretches(docs: DataFrame) -> DataFrame:
    """Stretches of all texts: digests of the text behind the anchor and of the whole stretch, and where it lies."""
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            rows = []
            for a, b, text in zip(batch["row_a"].to_pylist(), batch["row_b"].to_pylist(), batch["text"]):
                data = (text.as_py() or "").encode()
                view = memoryview(data)
                rows += [(a, b, xxhash.xxh3_64_intdigest(view[anchor:anchor + SHARED]) - (1 << 63),
                          xxhash.xxh3_64_intdigest(view[first:last + LENGTH], 1) - (1 << 63),
                          first, last - first + 1, anchor - first) for first, last, anchor in stretches(data)]
            columns = zip(*rows) if rows else [[]] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 5 + [pa.int32()] * 2)],
                                             names=["row_a", "row_b", "anchored", "whole", "first", "windows", "anchor"])

    return docs.select("row_a", "row_b", "text").mapInArrow(
        find, "row_a long, row_b long, anchored long, whole long, first long, windows int, anchor int")


def runs_of(places: np.ndarray) -> list[tuple[int, int]]:
    """Ascending places as (first, last) of consecutive ones."""
    cuts = np.flatnonzero(np.diff(places) != 1)
    return list(zip(places[np.append(0, cuts + 1)].tolist(), places[np.append(cuts, len(places) - 1)].tolist()))


def shared_windows(pieces: list[bytes], anchors: np.ndarray) -> list[list[tuple[int, int]]]:
    """Per stretch the runs of its windows that another stretch holds too.

    Two windows are equal if their stretches agree for long enough behind the
    anchor and before it.  In sorted order stretches that agree for n bytes stand
    side by side, so a window belongs to one block of either order.
    """
    behind = [piece[at:] for piece, at in zip(pieces, anchors.tolist())]
    before = [piece[:at][::-1] for piece, at in zip(pieces, anchors.tolist())]
    orders = []
    for texts in (behind, before):
        order = np.array(sorted_strings(texts))
        agree = np.array([0] + [common_prefix(texts[i], texts[j]) for i, j in zip(order[:-1], order[1:])])
        orders.append((order, agree))
    windows = np.array(list(map(len, pieces))) - LENGTH + 1
    found_who, found_place = [], []
    for distance in range(int(anchors.max(initial=0)) + 1):  # from the start of the window to the anchor
        block = []
        for (order, agree), needed in zip(orders, (LENGTH - distance, distance)):
            number = np.empty(len(order), np.int64)
            number[order] = np.cumsum(agree < needed) if needed else 0
            block.append(number)
        place = anchors - distance
        held = np.flatnonzero((place >= 0) & (place < windows))
        _, same, times = np.unique(block[0][held] * len(pieces) + block[1][held], return_inverse=True, return_counts=True)
        held = held[times[same] > 1]
        found_who.append(held)
        found_place.append(place[held])
    who, place = np.concatenate(found_who), np.concatenate(found_place)
    order = np.lexsort((place, who))
    who, place = who[order], place[order]
    ends = np.searchsorted(who, np.arange(len(pieces) + 1))
    return [runs_of(place[i:j]) if i < j else [] for i, j in zip(ends, ends[1:])]


def compare_group(rows: pa.Table) -> pa.Table:
    found = shared_windows(rows["piece"].to_pylist(), rows["anchor"].to_numpy())
    return pa.table([rows["anchored"], rows["whole"], pa.array([[{"a": a, "b": b} for a, b in runs] for runs in found], RUNS)],
                    names=["anchored", "whole", "runs"])


RUNS = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32())]))


def hot_windows(pieces: DataFrame) -> DataFrame:
    """The same for anchors with more different stretches than one task compares, window by window.

    Windows are counted by digest, which needs no group to be whole in one task.
    """
    start = F.explode(F.sequence(F.lit(0), F.length("piece") - LENGTH))
    windows = pieces.select("anchored", "whole", "piece", start.alias("at"))
    window = F.substring("piece", F.col("at") + 1, F.lit(LENGTH))
    windows = materialize(windows.select("anchored", "whole", "at", F.xxhash64(window).alias("g"),
                                         F.xxhash64(F.lit(1), window).alias("h")), "hot-windows")
    repeated = materialize(windows.groupBy("g", "h").count().where("count > 1").select("g", "h"), "hot-repeated")
    return (windows.join(repeated, ["g", "h"]).groupBy("anchored", "whole")
            .agg(F.collect_list(F.struct(F.col("at").alias("a"), F.col("at").alias("b"))).alias("runs")))


def repeated_windows(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Per different stretch the runs of its windows that occur more than once."""
    place = F.struct("row_a", "row_b", "first", "windows", "anchor")
    different = materialize(found.groupBy("anchored", "whole").agg(F.count("*").alias("n"), F.min(place).alias("place")),
                            "stretches")
    rivals = different.groupBy("anchored").agg(F.count("*").alias("rivals")).where("rivals > 1")
    everything = F.array(F.struct(F.lit(0).alias("a"), (F.col("place.windows") - 1).alias("b")))
    copied = different.where("n > 1").select("anchored", "whole", everything.alias("runs"))
    open_ = different.join(rivals, "anchored").select("anchored", "whole", "rivals", "n", "place.*")
    pieces = materialize(open_.join(docs, ["row_a", "row_b"]).select(
        "anchored", "whole", "rivals", "n", "anchor",
        F.substring(F.col("text").cast("binary"), (F.col("first") + 1).cast("int"), F.col("windows") + LENGTH - 1).alias("piece")).dropDuplicates(["anchored", "whole"]), "pieces")
    groups = pieces.count() // GROUP_ROWS + 1
    compared = (pieces.where(F.col("rivals") <= GROUP_ROWS).withColumn("group", F.pmod(F.xxhash64("anchored"), F.lit(4 * groups)))
                .groupBy("group").applyInArrow(compare_group, "anchored long, whole long, runs array<struct<a:int,b:int>>"))
    hot = hot_windows(pieces.where(F.col("rivals") > GROUP_ROWS))
    only_once = different.where("n = 1").select("anchored", "whole")
    return copied.unionByName(compared.unionByName(hot).where(F.size("runs") > 0).join(only_once, ["anchored", "whole"]))


def drop_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte covered by a 400-byte string that starts anywhere else too.

    Returns the id column, ``n_bytes``, ``spans`` (removed stretches as
    ``a`` to before ``b``, in bytes) and ``kept`` (the remaining bytes, which need not be
    whole characters).  Strings are judged on the texts as given.

    Defined results: a null text is an empty one; texts shorter than 400 bytes stay
    whole; all rows count, also those that repeat or have no id, so a row that
    occurs twice loses everything.  Other columns take no part.  An empty table gives
    an empty result.
    """
    # two hashes of id and text name a row, also where ids repeat or are missing
    rows = docs.select(F.col(doc_id).alias("id"), F.coalesce(text, F.lit("")).alias("text")).select(
        "id", "text", F.xxhash64("id", "text").alias("row_a"), F.xxhash64(F.lit(1), "text", "id").alias("row_b"))
    found = materialize(find_stretches(rows), "anchors")
    repeated = materialize(repeated_windows(rows, found), "repeated-windows")
    hits = found.select("anchored", "whole", "row_a", "row_b", "first").join(repeated, ["anchored", "whole"])
    spans = (hits.select("row_a", "row_b", "first", F.inline("runs"))
             .groupBy("row_a", "row_b").agg(F.sort_array(F.collect_set(F.struct(
                 (F.col("first") + F.col("a")).alias("a"), (F.col("first") + F.col("b") + LENGTH).alias("b")))).alias("spans")))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            out = []
            for text, spans in zip(batch["text"], batch["spans"], strict=True):
                data, joined, kept, at = text.as_py().encode(), [], [], 0
                for span in spans.as_py() or ():
                    if joined and joined[-1]["b"] >= span["a"]:
                        joined[-1]["b"] = max(joined[-1]["b"], span["b"])
                    else:
                        joined.append(span)
                for span in joined:
                    kept.append(data[at:span["a"]])
                    at = span["b"]
                out.append((len(data), joined, b"".join([*kept, data[at:]])))
            sizes, joined, kept = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(sizes, pa.int64()),
                 pa.array(joined, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))), pa.array(kept, pa.binary())],
                names=[doc_id, "n_bytes", "spans", "kept"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return (rows.join(spans, ["row_a", "row_b"], "left").select("id", "text", "spans")
            .mapInArrow(cut, f"`{doc_id}` {kind}, n_bytes long, spans array<struct<a:bigint,b:bigint>>, kept binary"))
