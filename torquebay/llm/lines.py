"""Removal of lines that repeat across documents.

Lines are exploded, normalised and hashed; a partial aggregate finds the first
and last document of every hash; lines whose hash occurs in more than one
document are dropped everywhere but in the first, and the texts are put
together again from the runs of lines that stay.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASCII_SPACE = " \t\n\x0b\f\r"
MIN_KEY_LENGTH = 10


def lines_of(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """A line without ASCII white space at its ends, with ASCII letters in lower case."""
    return F.translate(F.btrim(line, F.lit(ASCII_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def without_lines(lines: Column, dropped: Column) -> Column:
    """``lines`` without the 0-based positions in the ascending array ``dropped``, in linear time."""
    before = F.concat(F.array(F.lit(-1)), dropped)
    after = F.concat(dropped, F.array(F.size(lines)))
    kept = F.zip_with(before, after, lambda a, b: F.slice(lines, a + 2, b - a - 1))
    return F.flatten(kept)


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        min_key_length: int = MIN_KEY_LENGTH) -> DataFrame:
    """Rewrite ``text`` without lines that an earlier document already holds.

    Adds ``n_lines`` (before dropping) and ``n_dropped``; other columns pass
    through.  A key shorter than ``min_key_length`` code points never counts as
    repeated.  The first document is the one with the smallest id; it keeps all
    its copies of the line.

    Defined results: a null text becomes an empty text of one line; a null
    document id takes part in nothing, so all its lines stay; rows that repeat
    an id belong to one document.
    """
    lines = docs.select(F.col(doc_id).alias("__doc"), F.xxhash64(text).alias("__text"),
                        F.posexplode(lines_of(F.col(text))).alias("__at", "__line"))
    key = line_key(F.col("__line"))
    # two chained 64-bit hashes: 128 bits keep different lines apart at any corpus size
    found = (lines.where(F.col("__doc").isNotNull() & (F.char_length(key) >= min_key_length))
             .select("__doc", "__text", "__at", F.xxhash64(key).alias("__h"), F.xxhash64(F.lit(1), key).alias("__g")))
    repeated = (found.groupBy("__h", "__g").agg(F.min("__doc").alias("__first"), F.max("__doc").alias("__last"))
                .where("__first <> __last").drop("__last"))
    dropped = (found.join(repeated, ["__h", "__g"]).where("__doc <> __first")
               .groupBy("__doc", "__text").agg(F.sort_array(F.collect_set("__at")).alias("__dropped")))
    joined = docs.join(dropped, (docs[doc_id] == F.col("__doc")) & (F.xxhash64(docs[text]) == F.col("__text")), "left")
    all_lines = lines_of(docs[text])
    return joined.select(
        *[docs[c] for c in docs.columns if c != text],
        F.when(F.col("__dropped").isNull(), F.coalesce(docs[text], F.lit("")))
        .otherwise(F.array_join(without_lines(all_lines, F.col("__dropped")), "\n")).alias(text),
        F.size(all_lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("__dropped"), F.lit(0)).cast("long").alias("n_dropped"))
