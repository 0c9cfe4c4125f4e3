"""Profile of every field of the raw feeds, as landed.

A source that drops, renames or refills a field shows here before a load
suffers.  All feeds are brought to the same form: one row per record with its
named values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from torquebay.functions.rules import plain_number, trim_unicode
from torquebay.plans.inputs import RECALL_FILES, SHEET, SNAPSHOTS, read_input
from torquebay.sources import recall_json as rj
from torquebay.sources.series import OBSERVATION
from torquebay.sources.sheet import field_columns

VALUES = "array<struct<field:string,value:string>>"


def sheet_records(sheet: DataFrame) -> DataFrame:
    """``file_path, counts, values`` of every sheet line; the header line names its fields but counts as no record."""
    cells = F.array(*map(F.col, field_columns(sheet)))
    names = sheet.where("is_header").dropDuplicates(["file_path"]).select("file_path", cells.alias("names"))
    data = sheet.where("not is_header").select("file_path", cells.alias("cells"), F.lit(True).alias("counts"))
    header = names.select("file_path", F.transform("names", lambda _: F.lit(None).cast("string")).alias("cells"),
                          F.lit(False).alias("counts"))
    named = F.zip_with("names", "cells", lambda n, c: F.struct(n.alias("field"), c.alias("value")))
    return (data.unionByName(header).join(names, "file_path", "left")
            .select("file_path", "counts", F.filter(named, lambda e: e["field"] != "").alias("values")))


def observation_records(snapshots: DataFrame) -> DataFrame:
    """``file_path, counts, values`` of every observation."""
    each = snapshots.select("file_path", F.explode("observations").alias("o"))
    values = F.array(*[F.struct(F.lit(n).alias("field"), F.col("o")[n].alias("value")) for n in OBSERVATION.names])
    return each.select("file_path", F.lit(True).alias("counts"), values.alias("values"))


def recall_field_records(files: DataFrame) -> DataFrame:
    """``file_path, counts, values`` of every recall record, nested fields as dotted names."""
    value = lambda e: F.struct(e["key"].alias("field"), rj.written_text(e["value"]).alias("value"))
    return rj.written_records(files).select("file_path", F.lit(True).alias("counts"), F.transform("entries", value).alias("values"))


def field_profile(records: DataFrame, feed: str) -> DataFrame:
    """Per field: records that fill it and those that do not, numbers, different texts, first and last file.

    White space alone fills nothing.  A record that names a field twice fills
    it once.  Texts are told apart by 128 bits of hashes.
    """
    is_filled: Column = F.coalesce(trim_unicode(F.col("value")) != "", F.lit(False))
    entry = lambda e, first: F.struct(e["field"].alias("field"), e["value"].alias("value"), first.alias("first"))

    def marked_repeats(values: Column) -> Column:
        # the filled values of a field come first, so that the first one stands for the record
        order = F.array_sort(F.transform(values, lambda e: F.struct(
            e["field"].alias("field"), F.coalesce(trim_unicode(e["value"]) == "", F.lit(True)).alias("blank"), e["value"].alias("value"))))
        before = F.concat(F.array(F.lit(None).cast("string")), F.transform(order, lambda e: e["field"]))
        return F.zip_with(order, F.slice(before, F.lit(1), F.size(order)), lambda e, b: entry(e, ~e["field"].eqNullSafe(b)))

    values = F.col("values").cast(VALUES)
    names = F.transform(values, lambda e: e["field"])
    # few records name a field twice, and only those have to be sorted
    marked = (F.when(F.size(F.array_distinct(names)) < F.size(names), marked_repeats(values))
              .otherwise(F.transform(values, lambda e: entry(e, F.lit(True)))))
    # one more entry without a name counts the record itself
    whole = F.when(F.col("counts"), F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("value"),
                                                     F.lit(True).alias("first"))))
    rows = (records.select("file_path", F.explode(F.concat(marked, F.coalesce(whole, F.array().cast(
        "array<struct<field:string,value:string,first:boolean>>")))).alias("e"))
            .select("file_path", "e.*").withColumn("filled", is_filled))
    # counted once by file and once by text: both are far fewer than the values, and only they are compared as texts
    text = F.struct(F.xxhash64("value").alias("a"), F.xxhash64(F.lit(1), "value").alias("b"))
    by_file = F.struct(F.col("file_path").alias("file"), F.lit(None).cast("struct<a:long,b:long>").alias("text"))
    by_text = F.when(F.col("filled"), F.struct(F.lit(None).cast("string").alias("file"), text.alias("text")))
    parts = (rows.select("field", (F.col("filled") & F.col("first")).alias("fills"),
                         (F.col("filled") & plain_number(F.col("value")).isNotNull()).alias("number"),
                         F.explode(F.array(by_file, by_text)).alias("by"))
             .where(F.col("by").isNotNull()).groupBy("field", "by.file", "by.text")
             .agg(F.count_if("fills").alias("filled"), F.count("*").alias("rows"), F.count_if("number").alias("numbers")))
    in_files = lambda c: F.sum(F.when(F.col("text").isNull(), F.col(c))).alias(c)
    filled_file = F.when(F.col("filled") > 0, F.col("file"))
    found = parts.groupBy("field").agg(
        in_files("filled"), in_files("rows"), in_files("numbers"), F.count("text").alias("distinct_values"),
        F.min(filled_file).alias("first_file"), F.max(filled_file).alias("last_file"))
    total = F.max(F.when(F.col("field").isNull(), F.col("rows")))
    # a row per field, so a window over them all is small
    fields = found.groupBy().agg(total.alias("records"), F.collect_list(F.struct(*found.columns)).alias("f"))
    return fields.select(F.coalesce("records", F.lit(0)).alias("records"), F.inline("f")).where("field is not null").select(
        F.lit(feed).alias("feed"), "field", "filled", (F.col("records") - F.col("filled")).alias("missing"),
        "numbers", "distinct_values", "first_file", "last_file")


def raw_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Field profile of the sales sheets, series snapshots and recall files of a folder."""
    return (field_profile(sheet_records(read_input(spark, folder, SHEET)), "sales")
            .unionByName(field_profile(observation_records(read_input(spark, folder, SNAPSHOTS)), "macro"))
            .unionByName(field_profile(recall_field_records(read_input(spark, folder, RECALL_FILES)), "recalls")))
