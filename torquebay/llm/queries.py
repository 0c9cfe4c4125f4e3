"""Corpus queries over a data folder, each a function of (spark, folder).

Each applies one operator of this subpackage to its whole table with production
parameters and derives digests from the operator's output, so that results of
any size can be compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from torquebay.llm import (bpe, chat, inner_product, language, lines, main_text, mixing, near_duplicates,
                            permutation_index, repeated_passages, spelling, token_alignment, toxicity)
from torquebay.plans.inputs import read_input


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents after dropping lines that an earlier document holds."""
    kept = lines.drop_repeated_lines(read_input(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = read_input(spark, folder, "documents").withColumn("size", mixing.word_count(F.col("text")))
    return mixing.mix_sources(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every text and the text they decode to."""
    code = bpe.round_trip(bpe.share_vocabulary(spark))
    coded = read_input(spark, folder, "documents").select("doc_id", code("text").alias("coded"))
    return coded.select("doc_id", F.size("coded.ids").cast("long").alias("n_tokens"),
                        bpe.digest_of_ids(F.col("coded.ids")).alias("ids_sha256"),
                        F.sha2("coded.decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every text, learned from the documents that are not held out."""
    docs = read_input(spark, folder, "documents")
    model = language.train_language_model(docs)
    found = language.identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", language.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates.near_duplicates(read_input(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    found = main_text.extract_main_text(read_input(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def vector_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    return inner_product.top_inner_products(read_input(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return permutation_index.nearest_neighbours(read_input(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Digests of all turns and of the learned texts, read back from the formatted conversations."""
    vocabulary = bpe.share_vocabulary(turns.sparkSession)
    read = chat.read_conversations(chat.format_conversations(turns, vocabulary), vocabulary)
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                       F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every text, learned from the labelled documents that are not held out."""
    docs = read_input(spark, folder, "documents").select("doc_id", "text")
    held_out = language.held_out(F.col("doc_id"))
    model = toxicity.train_toxicity_model(docs, read_input(spark, folder, "labels"), ~held_out)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Aligned tokens of two vocabularies in every text, and how common their links are."""
    found = token_alignment.align_tokens(read_input(spark, folder, "documents"), token_alignment.share_tokenizers(spark))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")


def spelling_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Words of all texts with the more frequent words that they are one letter away from."""
    return spelling.group_spellings(spelling.count_words(read_input(spark, folder, "documents")))


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every text without its passages that occur elsewhere too."""
    cut = repeated_passages.drop_repeated_passages(read_input(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["b"] - span["a"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
