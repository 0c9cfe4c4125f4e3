"""The register of recall campaigns: one current record for each, merged from all its restatements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from torquebay.functions.rules import fold_case, plain_number, reported_date
from torquebay.operators import cleaning
from torquebay.plans.derived import default_run_date
from torquebay.plans.inputs import RECALL_FILES, read_input

TEXTS = {"component": "component", "summary": "summary", "consequence": "consequence", "remedy": "remedy",
         "operating_status": "status"}
LARGEST_WHOLE = 2.0 ** 53  # above it a double no longer holds every whole number


def whole_number(text: Column) -> Column:
    """The text as a whole number, null if it has a fraction or is no number."""
    value = plain_number(text)
    return F.when((value == F.rint(value)) & (F.abs(value) <= LARGEST_WHOLE), value.cast("long"))


def campaign_register(files: DataFrame) -> DataFrame:
    """One row per ``recall_id`` with the last known value of every detail.

    Restatements count in the order of landing, then path and position.  Each
    detail is taken on its own, so a later record that lacks one does not erase
    it; empty text is no value.  ``vehicles`` counts the different makes and
    models named together, whatever their case.
    """
    records = cleaning.clean_recall_records(files, default_run_date(), exclude=["operating_status"], keep=["modified_at"])
    named = records.withColumn("m", F.map_from_entries("fields"))
    text = lambda name: F.nullif(F.col("m").getItem(name), F.lit(""))
    details = {out: text(name) for name, out in TEXTS.items()}
    details["report_date"] = reported_date(text("reportreceiveddate"))
    details["units_affected"] = whole_number(text("potentialunitsaffected"))
    make, model = fold_case(text("vehicle_make")), fold_case(text("vehicle_model"))
    row = F.struct(text("recall_id").alias("recall_id"), "modified_at", "file_path", "record_pos",
                   F.when(make.isNotNull() & model.isNotNull(), F.struct(make.alias("make"), model.alias("model"))).alias("vehicle"),
                   *[value.alias(name) for name, value in details.items()])
    # a record without an id gives no row; a filter on the id would clean every record twice
    rows = named.select(F.inline(F.when(text("recall_id").isNotNull(), F.array(row))))
    last = lambda name: F.max(F.when(F.col(name).isNotNull(), F.struct("modified_at", "file_path", "record_pos", name)))[name].alias(name)
    return rows.groupBy("recall_id").agg(
        *map(last, ["report_date", "component", "summary", "consequence", "remedy", "status", "units_affected"]),
        F.count_distinct("vehicle").alias("vehicles"),
        F.min("modified_at").alias("first_landed"), F.max("modified_at").alias("last_landed"))


def recall_campaign_register(spark: SparkSession, folder: str) -> DataFrame:
    return campaign_register(read_input(spark, folder, RECALL_FILES))
