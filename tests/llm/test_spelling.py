"""Spelling groups against brute force, on words made up for the test."""

import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from torquebay.llm import spelling


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = sorted((a, b), key=len, reverse=True)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(counts):
    out = {}
    for word, n in counts.items():
        others = sorted((-m, other) for other, m in counts.items() if near(word, other))
        form, form_n = (others[0][1], -others[0][0]) if others and -others[0][0] >= 2 * n else (None, None)
        out[word] = [n, len(others), form, form_n]
    for word, row in out.items():
        root = word
        while out[root][2]:
            root = out[root][2]
        row.append(root)
    return {w: tuple(r) for w, r in out.items()}


@pytest.mark.parametrize("node_words", [20_000, 40])
def test_equals_brute_force(spark, monkeypatch, node_words):
    monkeypatch.setattr(spelling, "NODE_WORDS", node_words)
    rng = random.Random(9)
    counts = {"".join(rng.choices("abcéz", k=rng.randrange(5, 8))): rng.randrange(3, 400) for _ in range(700)}
    counts |= {"q" * 3000: 5, "q" * 2999: 50, "q" * 3001: 50, "ÿÿÿÿÿ": 3}
    words = spark.createDataFrame([*counts.items(), (None, 9)], "word string, n long").withColumn("node", F.lit(1))
    got = {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"])
           for r in spelling.group_spellings(words.repartition(3)).collect()}
    assert got == expected(counts)
    assert spelling.group_spellings(words.limit(0)).count() == 0


def test_counts_whole_texts(spark):
    rng = random.Random(10)
    vocabulary = ["Garden", "GARDEN", "café", "naïveté", "Überall", "x" * 40, "ab", "çedille"]
    texts = [" ".join(rng.choices(vocabulary, k=200)) for _ in range(60)] + [None, "", "garden's 12garden34", "天garden地"]
    rows = [*enumerate(texts), (None, "garden garden"), (1, texts[1])]
    want = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if h % 97 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            want[run] += 1
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("word", F.lit(""))
    got = {r["word"]: r["n"] for r in spelling.count_words(docs).collect()}
    assert got == {w: n for w, n in want.items() if n >= 3 and len(w) >= 5}
    assert spelling.count_words(docs.limit(0)).count() == 0
