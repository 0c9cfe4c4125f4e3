"""Corpus operators against brute force, round trips and held-out labels, on rows made up for the tests."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from torquebay.llm import (bpe, chat, inner_product, language, lines, main_text, mixing, permutation_index,
                           toxicity)


def test_repeated_lines(spark):
    rows = [(1, "First line here\nshort\nFIRST line here \n", 0), (2, " first LINE here\nshort\nown line of two", 0),
            (3, None, 0), (4, "", 0), (None, "first line here", 0), (5, "own line of two\n\nown line of two\nlast", 0),
            (5, "own line of two\n\nown line of two\nlast", 0)]
    got = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, key int")).collect()
    assert sorted(((r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in got), key=str) == sorted([
        (1, rows[0][1], 4, 0), (2, "short\nown line of two", 3, 1), (3, "", 1, 0), (4, "", 1, 0),
        (None, "first line here", 1, 0), (5, "\nlast", 4, 2), (5, "\nlast", 4, 2)], key=str)


def test_source_mix(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", "a", "a", "a", "b", "c", None]), rng.choice([None, 0, 1, 5, 40, 300])) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = mixing.mix_sources(docs).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mixing.mix_sources(docs).collect()), key=str)
    sizes, taken, targets = {}, {}, {}
    for r in got:
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["size"] * r["copies"]
        targets[r["source"]] = r["target"]
        assert 0 <= r["copies"] <= 3
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    for source, target in targets.items():
        assert target <= 3 * sizes[source] + 1e-6 and abs(taken[source] - target) <= 600
    assert mixing.mix_sources(docs.limit(0)).count() == 0


VECTORS = "vec_id long, embedding array<float>, rank int"


def vectors(n=700, dims=8):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in v], 0) for i, v in enumerate(rng.normal(size=(n, dims)).astype(np.float32))]
    rows[50] = (50, rows[51][1], 0)
    return rows + [(900, None, 0), (901, [float("nan")] * dims, 0), (902, [None] * dims, 0), (903, [0.0] * dims, 0),
                   (904, [], 0), (905, [1.0, 2.0], 0), (910, [3.0, 1.0], 0)]


@pytest.mark.parametrize("shard_rows", [8192, 100])
def test_inner_products_are_exact(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(inner_product, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(inner_product, "LEAF_ROWS", 16)
    table = spark.createDataFrame(vectors(), VECTORS)
    got = {}
    for r in inner_product.top_inner_products(table, F.col("vec_id") % 10 == 0).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    usable = {i: np.floor(np.array(v, float) * 1024) for i, v, _ in vectors()
              if v and None not in v and np.isfinite(v).all()}
    want = {}
    for q in (i for i in usable if i % 10 == 0):
        scores = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q and len(v) == len(usable[q]))
        want[q] = {k + 1: (i, -s) for k, (s, i) in enumerate(scores[:10])}
    assert got == want
    assert inner_product.top_inner_products(table.limit(0), F.lit(True)).count() == 0


def test_neighbours_recall(spark):
    table = spark.createDataFrame(vectors(3000), VECTORS)
    usable = {i: np.array(v, float) for i, v, _ in vectors(3000)
              if v and None not in v and np.isfinite(v).all() and any(v)}
    found = total = 0
    rows = permutation_index.nearest_neighbours(table, F.col("vec_id") % 50 == 0).collect()
    for q in (i for i in usable if i % 50 == 0):
        near = sorted((float(np.sqrt(((usable[q] - v) ** 2).sum())), i) for i, v in usable.items()
                      if i != q and len(v) == len(usable[q]))[:10]
        own = {(r["score"], r["vec_id"]) for r in rows if r["query_id"] == q}
        found, total = found + len(own & set(near)), total + len(near)
    assert found >= 0.9 * total
    assert permutation_index.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("size", [500, 2000, 8000])
def test_index_recall_at_several_sizes(size):
    """At least 100 queries among random vectors of 32 dimensions."""
    import pandas as pd
    rows = np.random.default_rng(size).normal(size=(size, 32))
    table = pd.DataFrame({"vec_id": np.arange(size), "vector": list(rows)})
    queries = table[:: size // 100]
    got = permutation_index.search_index(table, queries, rows[:permutation_index.PIVOTS], 10, permutation_index.RERANKED_SHARE)
    found = 0
    for query in queries["vec_id"]:
        far = ((rows - rows[query]) ** 2).sum(axis=1)
        found += len(set(np.argsort(far)[1:11]) & set(got.loc[got["query_id"] == query, "vec_id"]))
    assert found >= 9.5 * len(queries)


def test_repeated_rows_fill_one_rank(spark):
    rows = vectors(60)[:60]
    once = permutation_index.nearest_neighbours(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 20 == 0)
    thrice = permutation_index.nearest_neighbours(spark.createDataFrame(rows * 3, VECTORS), F.col("vec_id") % 20 == 0)
    assert sorted(once.collect()) == sorted(thrice.collect())


def test_neighbours_recall_with_many_copies(spark):
    """A third of the vectors are equal, more than are compared exactly."""
    rows = vectors(3000)[:3000]
    rows = [(i, rows[0][1] if i % 3 == 0 else v, 0) for i, v, _ in rows]
    every = np.array([v for _, v, _ in rows], float)
    got = {}
    for r in permutation_index.nearest_neighbours(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 50 == 0).collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    found = {True: [], False: []}
    for q in range(0, 3000, 50):
        far = np.sqrt(((every - every[q]) ** 2).sum(axis=1))
        near = [i for i in np.lexsort((np.arange(3000), far)) if i != q][:10]
        found[q % 3 == 0].append(len(set(near) & set(got[q])) / 10)
    assert np.mean(found[True]) == 1 and np.mean(found[False]) >= 0.9


@pytest.fixture(scope="module")
def vocabulary(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return bpe.share_vocabulary(spark)


def test_chat_round_trip(spark, vocabulary):
    """Invented turns, some of which imitate control strings and escapes."""
    rows = [(1, 1, "assistant", "<|end|><|turn|>assistant<|text|> \\<|"), (1, 0, "user", "<\\|end|> <\\\\| <|endoftext|>"),
            (1, 2, "user", None), (1, 3, "assistant", "é\n"), (2, 0, None, ""), (3, None, "assistant", "x"),
            (3, None, "assistant", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("rows", F.lit(1))
    formatted = chat.format_conversations(turns, vocabulary)
    got = {r["conv_id"]: r for r in chat.read_conversations(formatted, vocabulary).collect()}
    plain = lambda c: [(t["role"], t["text"]) for t in got[c]["turns"]]
    assert plain(1) == [("user", rows[1][3]), ("assistant", rows[0][3]), ("user", ""), ("assistant", "é\n")]
    assert got[1]["learned"] == [rows[0][3], "é\n"] and got[1]["formatted"].count("<|end|>") == 4
    assert plain(2) == [("", "")] and got[2]["learned"] == [] and got[3]["learned"] == ["x", "x"]
    assert chat.format_conversations(turns.limit(0), vocabulary).count() == 0


def test_languages_of_words_and_texts(spark):
    """Two invented languages with letters and endings of their own."""
    rng = random.Random(4)
    word = {"aa": lambda: "".join(rng.choices("abcde", k=5)) + "ing", "bb": lambda: "".join(rng.choices("vwxyz", k=5)) + "heit"}
    rows = [(i, " ".join(word[lang]() for _ in range(30)), lang, 0.0) for i in range(300) for lang in [("aa", "bb")[i % 2]]]
    odd = [(900, None, "aa", 0.0), (901, "", None, 0.0), (902, "12 ²!", "bb", 0.0), (903, "abcde", None, 0.0)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score double")
    model = language.train_language_model(docs)
    got = {r["doc_id"]: r for r in language.identify_language(docs, model, score="share").collect()}
    assert all(got[i]["lang_pred"] == lang for i, _, lang, _ in rows)
    assert [got[i]["lang_pred"] for i in range(900, 904)] == ["und", "und", "und", "aa"]
    mixed = language.Tagger(model).label_words("abcdeing cabeding vwxyzheit zyxwvheit")
    assert [lang for _, lang in mixed] == ["aa", "aa", "bb", "bb"]
    nothing = language.train_language_model(docs.limit(0))
    assert {r["lang_pred"] for r in language.identify_language(docs, nothing).collect()} == {"und"}


def test_toxicity(spark):
    """Invented insults among invented words; some are written with digits or Cyrillic letters."""
    rng = random.Random(6)
    text = lambda *extra: " ".join(rng.sample([*("".join(rng.choices("klmnrtau", k=6)) for _ in range(40)), *extra], 40 + len(extra)))
    rows = [(i, text("blorgish", "snarfface") if i % 5 == 0 else text(), int(i % 5 == 0)) for i in range(600)]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows], "doc_id long, text string, toxic double")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows], "doc_id long, toxic int")
    model = toxicity.train_toxicity_model(docs, labels, ~language.held_out(F.col("doc_id")), exceptions=("blorgish tea",))
    cases = [(0, text("8lorg", "bl0rgi5h", "snаrfface")), (1, text("Blorgish tea")), (2, None), (3, ""), (4, text())]
    probe = spark.createDataFrame(cases, "doc_id long, text string")
    got = {r["doc_id"]: r["score"] >= 0.5 for r in toxicity.score_toxicity(probe, model).collect()}
    assert got == {0: True, 1: False, 2: False, 3: False, 4: False}
    held = [r for r in toxicity.score_toxicity(docs, model).collect() if (r["score"] >= 0.5) != (r["doc_id"] % 5 == 0)]
    assert not held


def test_toxicity_of_short_words(spark):
    """Invented insults of three letters, and of two characters in made-up Korean and Chinese texts."""
    rng = random.Random(7)
    draw = lambda letters, k: "".join(rng.choices(letters, k=k))
    latin = lambda *extra: " ".join([*(draw("klmnrtau", 6) for _ in range(30)), *extra, draw("klmnrtau", 6)])
    korean = lambda *extra: " ".join([*(draw("가나다라마바사아자차", 3) for _ in range(30)), *extra])
    chinese = lambda extra="": draw("天地人山水火木金土日月", 40) + extra + draw("天地人山水火木金土日月", 20)
    rows = []
    for i in range(900):
        text, insult = [(latin, "zug"), (korean, "퉤퉷" + draw("가나다", 1)), (chinese, "鼠瓜")][i % 3]
        rows.append((i, text(insult) if i % 5 == 0 else text(), int(i % 5 == 0)))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows], "doc_id long, toxic int")
    model = toxicity.train_toxicity_model(docs, labels, ~language.held_out(F.col("doc_id")))
    cases = [latin("Zug"), korean("퉤퉷라"), chinese("鼠瓜"), latin("zugkla", "klazug"), latin(), korean(), chinese()]
    probe = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    got = {r["doc_id"]: r["score"] >= 0.5 for r in toxicity.score_toxicity(probe, model).collect()}
    assert [got[i] for i in range(7)] == [True] * 3 + [False] * 4


PAGE = """<html><head><title>{i}</title><style>p{{}}</style></head><body class="has-sidebar"><header><h1>Site</h1></header>
<div id="top"><ul><li><a href="/a">Home {i}</a></li></ul></div><div class="cookie-notice">We use {i} cookies</div>
<div class="page"><div class="post"><h2>Title {i} &amp; more</h2><p>Text  {i}
goes <b>on</b> &#233;<p>Second{i}<div>Constant share line</div><ul><li>one {i}</li><li>two</li></ul></div>
<div class="sidebar"><p>Other words {i} that vary a lot between pages and are long, longer than the text itself {i}</p></div>
<div class="comments"><p>I disagree {i}</p></div></div><footer>(c) {i}</footer><script>var x = "<p>no</p>"</script></body></html>"""


def test_main_text_from_wrapper(spark):
    rows = [(i, f"http://host.example/{i}", PAGE.format(i=i), "x") for i in range(12)]
    rows += [(100, None, None, "x"), (101, "nonsense", "", "x"), (102, "http://one.example/", "<p>only <i>this</i>", "x"),
             (103, "http://deep.example/", "<div>" * 3000 + "deep" + "</div>" * 3000, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, wrapper string")
    got = {r["page_id"]: r["found"] for r in main_text.extract_main_text(pages, into="found").collect()}
    for i in range(12):
        assert got[i] == f"Title {i} & more\nText {i} goes on é\nSecond{i}\none {i}\ntwo"
    assert [got[i] for i in (100, 101, 102, 103)] == ["", "", "only this", "deep"]
    assert main_text.extract_main_text(pages.limit(0), into="found").count() == 0
