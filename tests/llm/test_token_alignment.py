"""Token alignment against a plain merge and brute-force counts."""

import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from torquebay.llm import token_alignment as ta
from torquebay.llm.bpe import byte_symbols, vocabulary_path


def test_group_numbers_for_any_piece_size():
    rng = np.random.default_rng(3)
    for _ in range(200):
        size = int(rng.integers(1, 60))
        a, b = (np.append(np.flatnonzero(rng.random(size) < rng.random()), size) for _ in range(2))
        common = sorted(set(a.tolist()) & set(b.tolist()))
        for piece in (1, 2, 7, 256):
            got = ta.group_numbers(a, b, piece)
            for ends, groups in zip((a, b), got, strict=True):
                assert groups.tolist() == [sum(c < e for c in common) for e in ends.tolist()]
    assert [x.tolist() for x in ta.group_numbers(np.zeros(0, int), np.zeros(0, int))] == [[], []]


def expected(rows):
    """The same figures with both libraries and plain loops."""
    a_coder = Tokenizer.from_file(vocabulary_path())
    a_coder.encode_special_tokens = True
    b_coder = sentencepiece.SentencePieceProcessor(model_file=vocabulary_path(name=ta.DEFAULT_MODEL))
    byte_of = {c: b for b, c in enumerate(byte_symbols())}
    out, in_docs = [], Counter()
    for doc_id, text in rows:
        groups, linked = [], []
        if text:
            a = a_coder.encode(" " + text, add_special_tokens=False).ids
            b = b_coder.encode(text)
            a_bytes = [bytes(byte_of[c] for c in a_coder.id_to_token(i)) for i in a]
            b_bytes = [bytes([int(p[3:5], 16)]) if b_coder.is_byte(i) else p.replace("▁", " ").encode()
                       for i in b for p in [b_coder.id_to_piece(i)]]
            if b"".join(b_bytes) == (" " + text).encode():
                ends = [np.cumsum([len(x) for x in side]).tolist() for side in (a_bytes, b_bytes)]
                start = 0
                for end in sorted(set(ends[0]) & set(ends[1])):
                    groups.append(tuple([i for i, e in zip(ids, own) if start < e <= end]
                                        for ids, own in zip((a, b), ends)))
                    start = end
                linked = [(i, j) for ga, gb in groups for i in ga for j in gb]
        in_docs.update(set(linked))
        out.append((doc_id, groups, linked))
    best = {}
    for (i, _), n in in_docs.items():
        best[i] = max(n, best.get(i, 0))
    return sorted(((d, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(linked),
                    sum(in_docs[p] == best[p[0]] for p in linked), sum(in_docs[p] for p in linked),
                    ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups))
                   for d, groups, linked in out), key=str)


@pytest.mark.parametrize("block_bytes", [2 << 20, 60])
def test_equals_brute_force(spark, block_bytes):
    """Odd texts made up for the test: blanks, control strings, rare letters, long runs, repeated rows."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    texts = ["The cat sat on the mat.", "The dog  sat\ton the log.\n", None, "", " ", "  two", "<|endoftext|> and <s> </s> <0x41>",
             "naïve café résumé", "天地人 山水 ok", "a▁b", "\x00\x01 x", "é̀ ​﻿", "😀👍🏽 ok", "ｆｕｌｌ ﬁ", "x" * 300, "The cat sat on the mat.",
             "ab" * 500]
    rows = [*enumerate(texts), (3, "The cat"), (None, "The cat"), (None, "The dog")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_a", F.lit("clash")).repartition(3)
    got = ta.align_tokens(docs, ta.share_tokenizers(spark), block_bytes=block_bytes)
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows)
    assert ta.align_tokens(docs.limit(0), ta.share_tokenizers(spark)).count() == 0


def test_long_white_space():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(vocabulary_path(), encoding="utf-8") as words, open(vocabulary_path(name=ta.DEFAULT_MODEL), "rb") as pieces:
        pair = ta.TokenizerPair(words.read(), pieces.read())
    text = "a" + " " * 2_000_000 + "end"
    a, b = pair.encode(text)
    assert pair.a_sizes[a].sum() == pair.b_sizes[b].sum() == len(text) + 1
    assert pair.plain.decode(a) == " " + text
