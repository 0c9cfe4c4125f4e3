"""Alignment of the tokens of two vocabularies on the same texts.

Every text is encoded by a byte-level BPE vocabulary (A) and by a sentencepiece
model (B).  The byte offsets where tokens of both end cut the text into groups,
the smallest stretches that both vocabularies cover with whole tokens; every A
token of a group is linked to every B token of it.  How many documents of the
corpus hold a pair of ids linked tells which B tokens stand for an A token.

The two sorted lists of token ends are merged along a merge path: binary
searches on equally spaced diagonals cut the merge into pieces of equal work
that do not depend on each other, all pieces advance together, each numbers the
common ends that it meets, and the numbers of earlier pieces are added to stitch
groups that cross from one piece into the next.

Documents are encoded once, in blocks of bounded size.  Only the distinct pairs
of a block, with their number of documents, are counted across the corpus, and
only those come back to it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from torquebay.llm.bpe import SPLIT_PATTERN, ByteBpe, vocabulary_path
from torquebay.llm.workers import kept, release, small_batches
from torquebay.session import materialize

BLOCK_BYTES = 1 << 20
PIECE = 256
DEFAULT_MODEL = "piece_bpe_32k.model"
# the compiled split pattern overflows its stack on longer runs of white space
LONG_BLANK = regex.compile(r"\s{50000}")


class TokenSizes:
    """How many bytes every token of both vocabularies has; all that encoded texts need."""

    def __init__(self, a_sizes: np.ndarray, b_sizes: np.ndarray) -> None:
        self.a_sizes, self.b_sizes = a_sizes, b_sizes

    @cached_property
    def id_text(self) -> list[str]:
        """Ids as text, as they stand inside a group and at the end of their side of it."""
        return [str(i) + mark for size, marks in ((len(self.a_sizes), ",|"), (len(self.b_sizes), ",;"))
                for mark in marks for i in range(size)]


class TokenizerPair(TokenSizes):
    """Encodes texts by both vocabularies and knows the bytes of every token."""

    def __init__(self, byte_vocabulary: str, piece_model: bytes) -> None:
        self.plain = ByteBpe(byte_vocabulary)
        special = set(self.plain.special.values())
        ranks = {b: i for i, b in self.plain.strings.items() if i not in special}
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.piece_bytes = [bytes([int(p[3:-1], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode()
                            for i in range(self.pieces.get_piece_size()) for p in [self.pieces.id_to_piece(i)]]
        super().__init__(np.array([len(self.plain.strings.get(i, b"")) for i in range(self.plain.size)]),
                         np.array(list(map(len, self.piece_bytes))))

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a blank and the text by both; none if B does not keep every byte (A always does)."""
        none = np.zeros(0, np.int32)
        if not text:
            return none, none
        b = self.pieces.encode(text)
        told = " " + text
        if b"".join(map(self.piece_bytes.__getitem__, b)) != told.encode():
            return none, none
        if len(text) > 50_000 and LONG_BLANK.search(text):
            a = self.plain.encode(told, special=False)
        else:
            a = self.fast.encode_ordinary(told)
        return np.array(a, np.int32), np.array(b, np.int32)


def group_numbers(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Per A end and B end the number of common ends before it, for two strictly ascending arrays.

    In the merged order an A end comes before an equal B end.
    """
    starts = np.arange(0, len(a) + len(b), piece)
    low, high = np.maximum(starts - len(b), 0), np.minimum(starts, len(a))
    while (open_ := low < high).any():  # how many A ends lie before each diagonal
        middle = (low + high) // 2
        before = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(starts - middle - 1, 0, len(b) - 1)])
        low, high = np.where(before, middle + 1, low), np.where(open_ & ~before, middle, high)
    i, j = low.copy(), starts - low
    far = np.iinfo(np.int64).max
    a_ends, b_ends = np.append(a, far), np.append(b, far)
    a_group, b_group = np.zeros(len(a) + 1, np.int64), np.zeros(len(b) + 1, np.int64)
    met = np.zeros(len(starts), np.int64)
    for _ in range(piece):  # the last piece runs on into the ends added above
        next_a, next_b = a_ends[i], b_ends[j]
        takes_a = next_a <= next_b
        a_group[i[takes_a]] = met[takes_a]
        takes_b = ~takes_a
        b_group[j[takes_b]] = met[takes_b]
        met += takes_b & (i > 0) & (a_ends[i - 1] == next_b)
        i, j = np.minimum(i + takes_a, len(a)), np.minimum(j + takes_b, len(b))
    earlier = np.cumsum(met) - met
    spread = lambda group, first: group[:-1] + np.repeat(earlier, np.diff(np.append(first, len(group) - 1)))
    return spread(a_group, low), spread(b_group, starts - low)


def links(a_ids: np.ndarray, b_ids: np.ndarray, a_group: np.ndarray, b_group: np.ndarray,
          doc_of_group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Linked id pairs as (document, A id * 2^32 + B id, number of occurrences).

    Equal ids of a group are joined first, so a group of thousands of equal
    tokens on both sides is one pair and not millions.
    """
    sides = []
    for ids, group in ((a_ids, a_group), (b_ids, b_group)):
        key, times = np.unique(group << 32 | ids, return_counts=True)
        sides.append((key >> 32, key & 0xFFFFFFFF, times))
    (ga, ia, ta), (gb, ib, tb) = sides
    first, last = np.searchsorted(gb, ga, "left"), np.searchsorted(gb, ga, "right")
    width = last - first
    left = np.repeat(np.arange(len(ga)), width)
    right = np.arange(len(left)) - np.repeat(np.cumsum(width) - width, width) + np.repeat(first, width)
    return doc_of_group[ga[left]], ia[left] << 32 | ib[right], ta[left] * tb[right]


class Block:
    """Encoded documents one after another, with the groups of their tokens."""

    def __init__(self, pair: TokenSizes, a: np.ndarray, b: np.ndarray, a_counts: np.ndarray, b_counts: np.ndarray) -> None:
        self.a, self.b, self.a_counts, self.b_counts = a.astype(np.int64), b.astype(np.int64), a_counts, b_counts
        # both vocabularies cover the same bytes, so every document ends in a common end
        self.a_group, self.b_group = group_numbers(np.cumsum(pair.a_sizes[a]), np.cumsum(pair.b_sizes[b]))
        doc_of_a = np.repeat(np.arange(len(a_counts)), a_counts)
        opens = np.flatnonzero(np.diff(self.a_group, prepend=-1))
        self.doc_of_group = doc_of_a[opens]
        self.link_doc, self.link_pair, self.link_times = links(self.a, self.b, self.a_group, self.b_group, self.doc_of_group)

    def pair_documents(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct linked pairs and in how many documents of the block each occurs."""
        order = np.lexsort((self.link_doc, self.link_pair))
        pair, doc = self.link_pair[order], self.link_doc[order]
        new = np.append(True, (pair[1:] != pair[:-1]) | (doc[1:] != doc[:-1]))[:len(pair)]
        return np.unique(pair[new], return_counts=True)

    def per_document(self, group_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.link_doc, group_values, len(self.a_counts)).astype(np.int64)

    def described_groups(self, pair: TokenSizes) -> Iterator[str]:
        """Per document its groups as ``a1,a2|b1;a3|b2,b3``."""
        last = lambda group: np.diff(group, append=-1) != 0
        told = np.concatenate([self.a + len(pair.a_sizes) * last(self.a_group),
                               self.b + len(pair.b_sizes) * last(self.b_group) + 2 * len(pair.a_sizes)])
        order = np.argsort(np.concatenate([2 * self.a_group, 2 * self.b_group + 1]), kind="stable")
        told = list(map(pair.id_text.__getitem__, told[order].tolist()))
        ends = np.cumsum(self.a_counts + self.b_counts).tolist()
        return ("".join(told[i:j])[:-1] for i, j in zip([0, *ends], ends))


def share_tokenizers(spark: SparkSession, byte_vocabulary: str | None = None, piece_model: str | None = None) -> Broadcast:
    """Read both vocabulary files (a few MB, fixed) on the session's driver and broadcast them."""
    with open(byte_vocabulary or vocabulary_path(), encoding="utf-8") as file:
        text = file.read()
    with open(piece_model or vocabulary_path(name=DEFAULT_MODEL), "rb") as file:
        return spark.sparkContext.broadcast((text, file.read()))


def _pair(tokenizers: Broadcast) -> TokenizerPair:
    return kept(("tokenizers", hash(tokenizers.value)), lambda: TokenizerPair(*tokenizers.value))


def _sizes(tokenizers: Broadcast) -> TokenSizes:
    """The sizes alone: the encoders that tell them are not kept."""
    def read() -> TokenSizes:
        pair = TokenizerPair(*tokenizers.value)
        return TokenSizes(pair.a_sizes, pair.b_sizes)

    return kept(("token sizes", hash(tokenizers.value)), read)


def _listed(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """One row holding all values."""
    return pa.ListArray.from_arrays(np.array([0, len(values)], np.int32), pa.array(values, kind))


def id_kind(pair: TokenSizes) -> np.dtype:
    """The narrowest integers that hold all ids of both vocabularies."""
    return np.min_scalar_type(max(len(pair.a_sizes), len(pair.b_sizes)))


def packed(ids: np.ndarray, pair: TokenSizes) -> bytes:
    return zstandard.compress(ids.astype(id_kind(pair)).tobytes(), 6)


def unpacked(ids: bytes, pair: TokenSizes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(ids), id_kind(pair)).astype(np.int32)


def encoded_blocks(docs: DataFrame, tokenizers: Broadcast, doc_id: str, text: str, block_bytes: int) -> DataFrame:
    """One row per block of documents: ids of both vocabularies and the distinct pairs linked in it."""
    id_type = docs.schema[doc_id].dataType
    schema = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("at", T.IntegerType()),
                           T.StructField("ids", T.ArrayType(id_type)), T.StructField("tokens", T.BinaryType())]
                          + [T.StructField(n, T.ArrayType(T.IntegerType())) for n in ("a_counts", "b_counts")]
                          + [T.StructField("pairs", T.ArrayType(T.LongType())),
                             T.StructField("in_docs", T.ArrayType(T.IntegerType()))])

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        pair, part = _pair(tokenizers), TaskContext.get().partitionId()
        for at, batch in enumerate(small_batches(batches, text, block_bytes)):
            coded = [pair.encode(t.as_py()) for t in batch[text]]
            a, b = (np.concatenate([c[side] for c in coded]) for side in (0, 1))
            a_counts, b_counts = (np.array([len(c[side]) for c in coded]) for side in (0, 1))
            pairs, in_docs = Block(pair, a, b, a_counts, b_counts).pair_documents()
            ids = batch[doc_id]
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([at], pa.int32()),
                 pa.ListArray.from_arrays(np.array([0, len(ids)], np.int32), pa.concat_arrays([ids])),
                 pa.array([packed(np.concatenate([a, b]), pair)], pa.binary()),
                 *(_listed(v, pa.int32()) for v in (a_counts, b_counts)),
                 _listed(pairs, pa.int64()), _listed(in_docs, pa.int32())], names=schema.fieldNames())
        release()  # the worker idles while the pairs are counted

    return docs.select(doc_id, text).mapInArrow(encode, schema)


def align_tokens(docs: DataFrame, tokenizers: Broadcast, doc_id: str = "doc_id", text: str = "text",
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Groups of tokens of both vocabularies and how common their links are, one row per row of ``docs``.

    Returns the id column and ``n_a, n_b`` (tokens), ``n_groups``, ``n_links``
    (linked occurrences), ``n_best`` (links whose pair is found in as many
    documents as any pair of its A id), ``count_sum`` (documents holding the pair,
    summed over links) and ``groups``, text such as ``a1,a2|b1;a3|b2,b3``.

    Defined results: a null or empty text, and one that the sentencepiece model
    changes, has no tokens: zeros and empty ``groups``.  Rows that repeat count
    as documents of their own, also with a null id.  Other columns take no part.
    An empty table gives an empty result.
    """
    blocks = materialize(encoded_blocks(docs, tokenizers, doc_id, text, block_bytes), "token-blocks")
    found = blocks.select("part", "at", F.inline(F.arrays_zip("pairs", "in_docs")))
    counts = found.groupBy("pairs").agg(F.sum("in_docs").alias("n")).withColumn("a_id", F.shiftright("pairs", 32))
    counts = materialize(counts, "pair-counts")
    highest = counts.groupBy("a_id").agg(F.max("n").alias("highest"))
    judged = counts.join(highest, "a_id").select("pairs", "n", (F.col("n") == F.col("highest")).alias("is_best"))
    known = (found.select("part", "at", "pairs").join(judged, "pairs").groupBy("part", "at")
             .agg(F.sort_array(F.collect_list(F.struct("pairs", "n", "is_best"))).alias("known"))
             .select("part", "at", "known.n", "known.is_best"))
    rows = blocks.drop("pairs", "in_docs").join(known, ["part", "at"], "left")
    schema = T.StructType([T.StructField(doc_id, docs.schema[doc_id].dataType)]
                          + [T.StructField(n, T.LongType())
                             for n in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")]
                          + [T.StructField("groups", T.StringType())])

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _sizes(tokenizers)
        for batch in batches:
            for row in range(batch.num_rows):
                values = lambda name: np.asarray(batch[name][row].values if batch[name][row].is_valid else [])
                a_counts, b_counts = values("a_counts"), values("b_counts")
                tokens = unpacked(batch["tokens"][row].as_py(), pair)
                block = Block(pair, *np.split(tokens, [a_counts.sum()]), a_counts, b_counts)
                at = np.unique(block.link_pair, return_inverse=True)[1]  # ``known`` is in the order of the pairs
                n, best = values("n").astype(np.int64), values("is_best").astype(bool)
                times = block.link_times
                yield pa.RecordBatch.from_arrays(
                    [batch["ids"][row].values, pa.array(block.a_counts, pa.int64()), pa.array(block.b_counts, pa.int64()),
                     pa.array(np.bincount(block.doc_of_group, minlength=len(block.a_counts)), pa.int64()),
                     pa.array(block.per_document(times)), pa.array(block.per_document(times * best[at])),
                     pa.array(block.per_document(times * n[at])), pa.array(block.described_groups(pair), pa.string())],
                    names=schema.fieldNames())

    return rows.mapInArrow(describe, schema)
