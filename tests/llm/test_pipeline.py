"""Stages of the corpus pipeline on documents made up for the tests."""

import random

from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prepared(spark, rows):
    """The documents before they are encoded, as sorted (doc_id, text)."""
    docs = spark.createDataFrame([(i, text, None, "web", len(text or "")) for i, text in rows], COLUMNS)
    for name, stage in corpus_pipeline.STAGES:
        if name != "token ids":
            docs = stage(spark, docs, "")
    assert docs.where(F.col("lang") != "und").count() == 0
    return sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=str)


def invented(n):
    rng = random.Random(8)
    return [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(30)) for _ in range(n)]


def test_unlabelled_documents_and_those_without_an_id_stay(spark):
    texts = invented(6)
    rows = [(1, texts[0]), (2, texts[1]), (None, texts[2]), (None, texts[3]), (3, None), (4, "12 !"), (None, "")]
    assert prepared(spark, rows) == sorted(rows[:4], key=str)


def test_repeated_ids_with_other_texts_stay(spark):
    texts = invented(3)
    near = texts[0].rsplit(" ", 1)[0] + " other"
    rows = [(1, texts[0]), (1, texts[1]), (2, texts[2]), (2, near), (None, near + " end")]
    assert prepared(spark, rows) == sorted(rows[:3], key=str)
