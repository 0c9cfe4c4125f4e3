"""Spelling variants: words of a corpus that differ by one letter.

Each word is represented by how many of its letters fall into each of a few
letter groups.  One inserted, deleted or replaced letter raises at most one of
these counts by one and lowers at most one by one, so words one letter apart lie
close together in a trie whose levels branch by the successive counts.  A
depth-first search carries all words looked up at once, each with a budget of one
surplus and one deficit, and the words of the leaves it reaches are compared
letter by letter.

The first levels of the trie are spread over tasks: a word is stored at its own
node and looked up at every node within its budget.  As many levels are spread
as it takes for no node to hold more than ``NODE_WORDS`` words.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from torquebay.llm.workers import small_batches
from torquebay.session import materialize

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
GROUPS = 12
NODE_WORDS = 20_000
LEAF_WORDS = 32
COUNTED_WORDS = 200_000
PAIRS_AT_ONCE = 200_000
LETTERS_AT_ONCE = 1 << 20
NEAR_WORDS = pa.schema({"word": pa.string(), "n_near": pa.int64(), "form": pa.string(), "form_n": pa.int64()})
MIN_LENGTH = 5
MIN_COUNT = 3
CUT_EVERY = 97


def noisy_word(word: str, doc: bytes) -> str:
    """A run of letters with A-Z in lower case; one in 97, chosen by a hash of document and word, loses a letter."""
    letters = word.encode("latin-1").lower()
    lowered = letters.decode("latin-1")
    drawn = zlib.crc32(letters if lowered.isascii() else lowered.encode(), zlib.crc32(doc))
    if drawn % CUT_EVERY:
        return lowered
    at = drawn % len(lowered)
    return lowered[:at] + lowered[at + 1:]


def count_words(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_length: int = MIN_LENGTH,
                min_count: int = MIN_COUNT) -> DataFrame:
    """Words of at least ``min_length`` letters found at least ``min_count`` times: ``word, n``.

    Words are counted inside each task before they are shuffled.  A null text
    has no words; a null id counts as an empty one.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def told() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())],
                                              names=["word", "n"])
        found: Counter[str] = Counter()
        for batch in small_batches(batches, text):
            for doc, words in zip(batch[doc_id], batch[text], strict=True):
                prefix = b":" if not doc.is_valid else b"%d:" % doc.as_py()
                for word, n in Counter(LETTERS.findall(words.as_py() or "")).items():
                    found[noisy_word(word, prefix)] += n
            if len(found) > COUNTED_WORDS:
                yield told()
                found.clear()
        yield told()

    counted = docs.select(F.col(doc_id).cast("long").alias(doc_id), text).mapInArrow(count, "word string, n long")
    return (counted.where(F.char_length("word") >= min_length).groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count))


def group_counts(word: Column) -> Column:
    """How many code points of a word fall into each letter group, by their remainder."""
    group = lambda letter: F.ascii(letter) % GROUPS
    return F.transform(F.sequence(F.lit(0), F.lit(GROUPS - 1)),
                       lambda g: F.size(F.filter(F.split(word, ""), lambda x: (x != "") & (group(x) == g))))


def spread_levels(words: DataFrame) -> int:
    """The fewest levels after which no node of the trie holds more than ``NODE_WORDS`` words."""
    leaves = words.groupBy("counts").agg(F.count("*").alias("words"))
    for levels in range(GROUPS):
        nodes = leaves.groupBy(F.slice("counts", 1, levels)).agg(F.sum("words").alias("words"))
        if (nodes.agg(F.max("words")).first()[0] or 0) <= NODE_WORDS:
            return levels
    return GROUPS


def nodes_within_budget(counts: Column, levels: int) -> Column:
    """Paths of the first ``levels`` counts that at most one surplus and one deficit lead to."""
    path = F.slice(counts, 1, levels)
    if not levels:
        return F.array(path)
    moved = lambda up, down: F.transform(path, lambda n, i: (n + F.when(i == up, 1).otherwise(0)
                                                             - F.when(i == down, 1).otherwise(0)).cast("int"))
    places = F.sequence(F.lit(-1), F.lit(levels - 1))  # -1 leaves the budget unspent
    every = F.flatten(F.transform(places, lambda up: F.transform(places, lambda down: moved(up, down))))
    return F.array_distinct(F.filter(every, lambda p: F.forall(p, lambda n: n >= 0)))


class CountTrie:
    """A trie over the letter-group counts of words, as ranges of their sorted rows.

    A range of up to ``LEAF_WORDS`` words is a leaf, whose counts are compared at once.
    """

    def __init__(self, counts: np.ndarray) -> None:
        self.order = np.lexsort(counts.T[::-1])
        self.counts = counts[self.order].astype(np.int32)

    def search(self, wanted: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of (looked-up word, stored word) whose counts differ by at most one surplus and one deficit."""
        wanted = wanted.astype(np.int32)
        fresh = np.zeros(len(wanted), np.int32)
        stack = [(0, 0, len(self.counts), np.arange(len(wanted)), fresh, fresh)]
        while stack:
            level, start, stop, who, surplus, deficit = stack.pop()
            if stop - start <= LEAF_WORDS or level == self.counts.shape[1]:
                yield self.leaf(level, start, stop, who, surplus, deficit, wanted)
                continue
            column = self.counts[start:stop, level]
            edges = [0, *(np.flatnonzero(column[1:] != column[:-1]) + 1).tolist(), len(column)]
            off = column[edges[:-1], None] - wanted[who, level]
            more, fewer = surplus + np.maximum(off, 0), deficit - np.minimum(off, 0)
            open_ = (more <= 1) & (fewer <= 1)
            for child, first, last in zip(range(len(off)), edges, edges[1:]):
                if len(kept := np.flatnonzero(open_[child])):
                    stack.append((level + 1, start + first, start + last, who[kept], more[child, kept], fewer[child, kept]))

    def leaf(self, level: int, start: int, stop: int, who: np.ndarray, surplus: np.ndarray, deficit: np.ndarray,
             wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words of a leaf that the remaining budgets reach."""
        more, fewer = (np.repeat(spent[:, None], stop - start, axis=1) for spent in (surplus, deficit))
        for column in range(level, self.counts.shape[1]):
            off = self.counts[start:stop, column] - wanted[who, column][:, None]
            more += np.maximum(off, 0)
            fewer -= np.minimum(off, 0)
        near = np.nonzero((more <= 1) & (fewer <= 1))
        return who[near[0]], self.order[start + near[1]]


class Letters:
    """The letters of many words one after another, so that one very long word does not widen all others."""

    def __init__(self, words: list[str]) -> None:
        self.codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        self.sizes = np.array(list(map(len, words)))
        self.starts = np.cumsum(self.sizes) - self.sizes
        # which letters occur, by their remainder
        self.present = np.bitwise_or.reduceat(np.uint64(1) << (self.codes % 64).astype(np.uint64), self.starts)

    def shared(self, who: np.ndarray, other: Letters, which: np.ndarray, from_end: bool) -> np.ndarray:
        """How many letters the words of each pair share from their start or end."""
        shortest = np.minimum(self.sizes[who], other.sizes[which])
        at = np.arange(shortest.max(initial=0))
        sides = []
        for letters, words in ((self, who), (other, which)):
            first = letters.starts[words][:, None]
            places = first + letters.sizes[words][:, None] - 1 - at if from_end else first + at
            sides.append(letters.codes[np.clip(places, 0, len(letters.codes) - 1)])
        differs = (sides[0] != sides[1]) | (at >= shortest[:, None])
        return np.where(differs.any(axis=1), differs.argmax(axis=1), shortest)


def one_letter_apart(left: Letters, who: np.ndarray, right: Letters, which: np.ndarray) -> np.ndarray:
    """Whether the words of each pair differ by exactly one inserted, deleted or replaced letter."""
    longest, shortest = np.maximum(left.sizes[who], right.sizes[which]), np.minimum(left.sizes[who], right.sizes[which])
    start = left.shared(who, right, which, from_end=False)
    end = left.shared(who, right, which, from_end=True)
    differ = (start < shortest) | (longest > shortest)
    return differ & (longest - shortest <= 1) & (start + end >= longest - 1)


def near_pairs(left: Letters, right: Letters, found: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pairs among ``found`` that are one letter apart."""
    who, which = (np.concatenate(side) for side in zip(*found))
    likely = np.bitwise_count(left.present[who] ^ right.present[which]) <= 2
    who, which = who[likely], which[likely]
    scale = np.ceil(np.log2(left.sizes[who] + 1)).astype(int)
    for power in np.unique(scale):  # words of similar length together
        same = np.flatnonzero(scale == power)
        for part in np.array_split(same, (len(same) << power) // LETTERS_AT_ONCE + 1):
            near = part[one_letter_apart(left, who[part], right, which[part])]
            yield who[near], which[near]


def near_words(stored: pa.Table, looked_up: pa.Table) -> pa.Table:
    """Per looked-up word with near words in this node: their number, and the most frequent of them."""
    if not len(stored) or not len(looked_up):
        return NEAR_WORDS.empty_table()
    words, others = (side["word"].to_pylist() for side in (looked_up, stored))
    left, right = Letters(words), Letters(others)
    counts = lambda side: side["counts"].combine_chunks().flatten().to_numpy().reshape(-1, GROUPS)
    kept, waiting, size = [], [], 0
    for pairs in CountTrie(counts(stored)).search(counts(looked_up)):
        waiting.append(pairs)
        size += len(pairs[0])
        if size > PAIRS_AT_ONCE:
            kept.extend(near_pairs(left, right, waiting))
            waiting, size = [], 0
    if size:
        kept.extend(near_pairs(left, right, waiting))
    who, which = (np.concatenate(side) for side in zip(*kept)) if kept else (np.zeros(0, int),) * 2
    n, words, others = np.array(stored["n"]), np.array(words, object), np.array(others, object)
    place = np.argsort(np.argsort(others))
    order = np.lexsort((place[which], -n[which], who))
    who, which = who[order], which[order]
    found, first, times = np.unique(who, return_index=True, return_counts=True)
    return pa.table([words[found], times, others[which[first]], n[which[first]]], NEAR_WORDS)


def with_roots(words: DataFrame) -> DataFrame:
    """Add ``root``: the last word reached by following ``form``, the word itself without one.

    Each round doubles how far every word looks ahead; a form is at least twice
    as frequent as its word, so a handful of rounds reaches the end.
    """
    ahead = materialize(words.where("form is not null").select("word", F.col("form").alias("root")), "word-forms")
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = ahead.join(further, "root", "left")
        if moved.where("next is not null").isEmpty():
            break
        ahead = materialize(moved.select("word", F.coalesce("next", "root").alias("root")), "word-forms")
    return words.join(ahead, "word", "left").withColumn("root", F.coalesce("root", "word"))


def group_spellings(words: DataFrame) -> DataFrame:
    """Group the words of a ``word, n`` table by spelling.

    Returns ``word, n, n_near`` (words one letter apart), ``form`` and ``form_n``
    (the most frequent of these, the first in code-point order among equals, if it
    is at least twice as frequent as the word; else null) and ``root``.

    Defined results: words occur once in the table; a null word takes no part.
    An empty table gives an empty result; other columns are dropped.
    """
    words = materialize(words.where("word is not null").select("word", "n", group_counts(F.col("word")).alias("counts")),
                        "words")
    levels = spread_levels(words)
    stored = words.withColumn("node", F.slice("counts", 1, levels))
    looked_up = words.withColumn("node", F.explode(nodes_within_budget(F.col("counts"), levels)))
    found = (stored.groupBy("node").cogroup(looked_up.groupBy("node"))
             .applyInArrow(near_words, "word string, n_near long, form string, form_n long"))
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                     F.min(F.struct((-F.col("form_n")).alias("order"), "form")).alias("best"))
    form_n = -F.col("best.order")
    is_form = form_n >= 2 * F.col("n")
    judged = materialize(words.drop("counts").join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.form")).alias("form"), F.when(is_form, form_n).alias("form_n")), "near-words")
    return with_roots(judged)
