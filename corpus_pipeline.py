"""Prepares a table of documents for training a language model.

The stages identify languages, drop lines repeated across documents, keep one
document of each near-duplicate class, mix the sources to their target weights
and encode the texts.  Each stage is a function of ``(spark, docs, folder)``;
its result is written as Parquet and read back as the next stage's documents.
All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from torquebay.llm import bpe, language, lines, mixing, near_duplicates
from torquebay.operators.ordering import with_position
from torquebay.plans.inputs import read_input
from torquebay.session import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter in their text, which are in no language.

    A missing language label is filled with the predicted one, which is ``und``
    if the table has no labelled texts to learn from.
    """
    model = language.train_language_model(docs)
    written = docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify_language(written, model, into="__lang", score="__score")
    return found.withColumn("lang", F.coalesce("lang", "__lang")).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that an earlier document holds; ``n_chars`` follows the shorter text."""
    kept = lines.drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class.

    Rows are compared by their position, so those without an id or with a
    repeated one count as documents of their own; rows without an id come last.
    """
    placed = with_position(docs, F.col("doc_id").asc_nulls_last(), F.xxhash64("text"), name="__row")
    classes = near_duplicates.near_duplicates(placed, doc_id="__row")
    kept = classes.where("class_id = doc_id").select(F.col("doc_id").alias("__row"))
    return placed.join(kept, "__row").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for, 0 to 3 times."""
    # ids can be missing or repeated; with a digest of the text they tell documents apart
    keyed = docs.withColumn("__row", F.struct("doc_id", F.xxhash64("text").alias("text")))
    sized = keyed.select("__row", "source", mixing.word_count(F.col("text")).alias("size"))
    copies = (mixing.mix_sources(sized, doc_id="__row").groupBy(F.col("doc_id").alias("__row"))
              .agg(F.max("copies").alias("__copies")))
    taken = keyed.join(copies.where("__copies > 0"), "__row")
    return mixing.repeat_rows(taken, F.col("__copies")).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text, and whether they decode to the same text."""
    coded = bpe.encode_documents(docs.select("doc_id", "lang", "source", "text"), bpe.share_vocabulary(spark))
    return coded.withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_class),
    ("source mix", mix_to_weights),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the folder's documents."""
    docs = read_input(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
