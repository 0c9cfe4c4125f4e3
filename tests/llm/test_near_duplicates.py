"""The near-duplicate join against a comparison of all pairs."""

import random

import pytest

from torquebay.llm import near_duplicates as nd


def words_of(text):
    return (text or "").lower().split()


def grams(text):
    w = words_of(text)
    n = min(5, len(w))
    return {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if n else set()


def brute_force(rows):
    sets = {i: grams(t) for i, t in rows}
    near = {i: {j for j in sets if j != i and sets[i] and sets[j]
                and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    label = dict.fromkeys(sets)
    for start in sorted(sets):
        todo = [start]
        while todo:
            i = todo.pop()
            if label[i] is None:
                label[i] = start
                todo += near[i]
    return {i: (label[i], len(near[i])) for i in sets}


@pytest.fixture
def rows():
    """Invented texts: copies, edited copies, chains of edits, short and empty texts."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    out = []
    for _ in range(25):
        text = rng.choices(vocabulary, k=rng.choice((3, 30, 120, 400)))
        for _ in range(rng.choice((1, 1, 2, 12))):
            out.append(" ".join(text))
            if rng.random() < 0.7:
                text = list(text)
                text[rng.randrange(len(text))] = "edited"
    out += ["", "", None, "   ", "One", "one", "a b c d e", "A  b c\nd e", "x " * 5000]
    rng.shuffle(out)
    return list(enumerate(out))


@pytest.mark.parametrize("block_rows", [1000, 4])
def test_equals_brute_force(spark, monkeypatch, rows, block_rows):
    monkeypatch.setattr(nd, "BLOCK_ROWS", block_rows)
    got = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in got} == brute_force(rows)


def test_empty_null_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, label int, doc int")
    assert nd.near_duplicates(empty).count() == 0
    rows = [(None, "a b c"), (1, "a b c"), (1, "a b c"), (2, None)]
    got = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == [(1, 1, 1, 1), (1, 1, 1, 1), (2, 2, 2, 0), (None, None, None, 0)]


def test_prefixes_shorten_until_recall_is_met():
    depths = nd.prefix_depths(0.8, trees=10, full=6, recall=0.99)
    assert max(depths) - min(depths) <= 1 and min(depths) < 6
    missed = 1.0
    for d in depths:
        missed *= 1 - 0.8 ** d
    assert missed <= 0.01
