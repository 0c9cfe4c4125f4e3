"""Repeated passages against brute force, on texts made up for the test."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from torquebay.llm import repeated_passages as rp
from torquebay.llm.suffix_order import sorted_strings


def test_sorted_strings():
    rng = random.Random(2)
    base = bytes(rng.choices(b"ab", k=200))
    texts = [base[:rng.randrange(200)] + bytes(rng.choices(b"\x00abz", k=rng.randrange(30))) for _ in range(800)]
    texts += [b"", b"", b"a", base, base, base + b"\x00", b"\x00" * 60, b"\x00" * 59]
    assert [texts[i] for i in sorted_strings(texts)] == sorted(texts)
    assert sorted(sorted_strings(texts)) == list(range(len(texts)))


def expected(rows):
    data = [(text or "").encode() for _, text in rows]
    starts = Counter(d[p:p + 400] for d in data for p in range(len(d) - 399))
    out = []
    for (doc_id, _), d in zip(rows, data):
        gone = [False] * len(d)
        for p in range(len(d) - 399):
            if starts[d[p:p + 400]] > 1:
                gone[p:p + 400] = [True] * 400
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc_id, len(d), spans, bytes(b for b, g in zip(d, gone) if not g)))
    return sorted(out, key=str)


@pytest.mark.parametrize("group_rows", [20_000, 6])
def test_equals_brute_force(spark, monkeypatch, group_rows):
    monkeypatch.setattr(rp, "GROUP_ROWS", group_rows)
    rng = random.Random(3)
    made = lambda n: "".join(rng.choices("abcdefg é", k=n))
    passage, other, copied = made(700), made(380), made(2000)
    edited = copied[:900] + "x" + copied[901:]
    texts = [made(50) + passage + made(60), passage[100:650] + made(20), made(300) + passage[:390], passage, other, other, copied, edited,
             copied[:1500], copied[1000:], "a" * 1000, "ab" * 900, " " * 399, "é" * 200, "é" * 199, made(300) + passage[:420] + made(9) + passage[290:],
             None, "", made(5000), made(400) * 2, *(made(rng.randrange(150)) + passage + made(rng.randrange(150)) for _ in range(12))]
    rows = [*enumerate(texts), (3, made(900)), (None, passage[:500]), (4, texts[4]), (18, texts[18])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("id", F.lit("clash")).repartition(3)
    got = sorted(((r["doc_id"], r["n_bytes"], len(r["spans"]), bytes(r["kept"]))
                  for r in rp.drop_repeated_passages(docs).collect()), key=str)
    assert got == expected(rows)
    assert rp.drop_repeated_passages(docs.limit(0)).count() == 0
