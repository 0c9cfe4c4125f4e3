"""Byte-level BPE encoding and decoding of whole texts.

A text is cut into pieces by the vocabulary's split pattern, each piece becomes
a doubly linked list of byte symbols, and a priority queue of merge ranks joins
neighbours until no merge applies; queue entries whose symbols have changed in
the meantime are skipped.  Decoding concatenates the vocabulary's byte strings.

Vocabulary files use the JSON layout of the public ``tokenizers`` library.  The
session's driver reads the file once and broadcasts its text (a few MB, fixed by the
vocabulary), so executors need no copy of it.

Defined results: a null text encodes as an empty text, an empty text has no
ids, and ids are compared by nothing but their value, so repeated rows give
repeated results.  Null ids decode to an empty text; byte sequences that are
not UTF-8 decode to U+FFFD.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable, Iterable
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql import functions as F

from torquebay.llm.workers import kept, small_batches

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
REMEMBERED = 250_000
DEFAULT_VOCABULARY = "byte_bpe_50k.json"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte value in the vocabulary."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class ByteBpe:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, vocabulary_json: str) -> None:
        spec = json.loads(vocabulary_json)
        vocab = spec["model"]["vocab"]
        symbols = byte_symbols()
        byte_of = {c: b for b, c in enumerate(symbols)}
        self.byte_ids = [vocab[c] for c in symbols]
        self.merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[vocab[left], vocab[right]] = (rank, vocab[left + right])
        self.strings = {i: bytes(byte_of[c] for c in token) for token, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", ())}
        self.strings.update({i: s.encode() for s, i in self.special.items()})
        self.size = max(self.strings) + 1
        strings = [self.strings.get(i, b"") for i in range(self.size)]
        self._bytes = np.frombuffer(b"".join(strings), np.uint8)
        self._sizes = np.array(list(map(len, strings)))
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._pieces = regex.compile(SPLIT_PATTERN)
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._piece_ids = Remembered(lambda piece: array("i", self.merge(piece.encode())).tobytes())

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one piece: lowest rank first, leftmost first among equal ranks."""
        ids, merge_of = [self.byte_ids[b] for b in piece], self.merges.get
        n = len(ids)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        queue = [(m[0], i, left, right, m[1]) for i, left, right in zip(range(n), ids, ids[1:])
                 if (m := merge_of((left, right)))]
        heapify(queue)
        while queue:
            _, i, left, right, joined = heappop(queue)
            j = after[i]
            if ids[i] != left or j >= n or ids[j] != right:
                continue  # one of the two symbols has been merged since
            ids[i], ids[j] = joined, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if m := merge_of((joined, ids[k])):
                    heappush(queue, (m[0], i, joined, ids[k], m[1]))
            if (h := before[i]) >= 0 and (m := merge_of((ids[h], joined))):
                heappush(queue, (m[0], h, ids[h], joined, m[1]))
        return [x for x in ids if x >= 0]

    def encode_packed(self, text: str | None, special: bool = True) -> bytes:
        """Ids as packed 32-bit integers; ``special`` recognises the vocabulary's added tokens."""
        if not text:
            return b""
        if special and self._special and any(s in text for s in self.special):
            return b"".join(np.int32(self.special[part]).tobytes() if part in self.special
                            else self.encode_packed(part, False) for part in self._special.split(text))
        return b"".join(map(self._piece_ids.__getitem__, self._pieces.findall(text)))

    def encode(self, text: str | None, special: bool = True) -> np.ndarray:
        return np.frombuffer(self.encode_packed(text, special), dtype=np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        """The vocabulary's byte strings one after another, as text."""
        ids = np.fromiter(ids, np.int64) if not isinstance(ids, np.ndarray) else ids
        sizes = self._sizes[ids]
        ends = np.cumsum(sizes)
        shift = np.repeat((self._starts[ids] - ends + sizes).astype(np.int64), sizes)
        return self._bytes[shift + np.arange(len(shift))].tobytes().decode("utf-8", "replace")


class Remembered(dict):
    """Values computed on first use; the first ``REMEMBERED`` short keys, mostly frequent ones, are kept."""

    def __init__(self, compute: Callable[[str], bytes]) -> None:
        self.compute = compute

    def __missing__(self, key: str) -> bytes:
        value = self.compute(key)
        if len(key) <= 64 and len(self) < REMEMBERED:
            self[key] = value
        return value


def vocabulary_path(folder: str | None = None, name: str = DEFAULT_VOCABULARY) -> str:
    """Path of a vocabulary file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Read a vocabulary file on the session's driver and broadcast its text."""
    with open(path or vocabulary_path(), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def bpe_of(vocabulary: Broadcast) -> ByteBpe:
    """The coder of a broadcast vocabulary, built once per Python worker."""
    text = vocabulary.value
    return kept(("bpe", hash(text)), lambda: ByteBpe(text))


def encode_all(bpe: ByteBpe, texts: pa.Array) -> pa.Array:
    """Token ids of each text, gathered in one growing buffer."""
    packed, ends = bytearray(), [0]
    for text in texts:
        packed += bpe.encode_packed(text.as_py())
        ends.append(len(packed) // 4)
    return pa.ListArray.from_arrays(np.array(ends, np.int32), np.frombuffer(packed, dtype=np.int32))


def decode_all(bpe: ByteBpe, ids: pa.Array) -> pa.Array:
    """The text of each list of ids."""
    return pa.array((bpe.decode(x.values.to_numpy(zero_copy_only=False)) if x.is_valid else "" for x in ids),
                    pa.string())


def encoder(vocabulary: Broadcast) -> Callable[[Column], Column]:
    """Column function: text to array of token ids."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return encode_all(bpe_of(vocabulary), texts)

    # as a deterministic function it would run again inside every expression on the ids, such as decoding
    return encode.asNondeterministic()


def decoder(vocabulary: Broadcast) -> Callable[[Column], Column]:
    """Column function: array of token ids to text."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return decode_all(bpe_of(vocabulary), ids)

    return decode


def round_trip(vocabulary: Broadcast) -> Callable[[Column], Column]:
    """Column function: text to a struct of its token ids and the text decoded from them.

    One Python worker does both, where an encoder followed by a decoder takes two.
    """

    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def code(texts: pa.Array) -> pa.Array:
        bpe = bpe_of(vocabulary)
        ids = encode_all(bpe, texts)
        return pa.StructArray.from_arrays([ids, decode_all(bpe, ids)], ["ids", "decoded"])

    return code.asNondeterministic()


def encode_documents(docs: DataFrame, vocabulary: Broadcast, text: str = "text", ids: str = "token_ids",
                     lossless: str = "lossless") -> DataFrame:
    """Replace ``text`` by its token ids and whether they decode to the same text.

    The decoded text is compared where it is made and never leaves the worker.
    Texts pass in small batches, so a worker's memory follows the longest text.
    """
    rest = [f for f in docs.schema.fields if f.name != text]
    schema = T.StructType([*rest, T.StructField(ids, T.ArrayType(T.IntegerType())), T.StructField(lossless, T.BooleanType())])

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        bpe = bpe_of(vocabulary)
        for batch in small_batches(batches, text):
            coded = encode_all(bpe, batch[text])
            same = [bpe.decode(x.values.to_numpy(zero_copy_only=False)) == (t.as_py() or "")
                    for x, t in zip(coded, batch[text], strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in rest), coded, pa.array(same, pa.bool_())],
                                             names=schema.fieldNames())

    return docs.mapInArrow(encode, schema)


def digest_of_ids(ids: Column) -> Column:
    """SHA-256 of the decimal ids joined by commas."""
    return F.sha2(F.array_join(ids.cast("array<string>"), ","), 256)
