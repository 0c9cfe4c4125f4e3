"""Staging and star rows derived lazily from the raw inputs, as one plan each.

The daily jobs in :mod:`torquebay.plans.feeds` persist every step.  Reports
and checks that only need the *result* of a load use these functions instead:
they chain the same operators without writing, so Catalyst plans the whole
derivation at once (pruning columns, pushing filters, sharing scans).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from torquebay.functions.rules import month_name
from torquebay.operators import cleaning
from torquebay.operators.incremental import first_by_order, new_rows
from torquebay.operators.keys import assign_ids, current_max
from torquebay.session import materialize
from torquebay.sources.series import scan_observations
from torquebay.sources.sheet import by_vehicle, latest_sheet

# -- sales -------------------------------------------------------------------


def sales_batch(sheet: DataFrame) -> DataFrame:
    """Cleaned rows of the latest sheet, exact duplicates removed (units as DOUBLE)."""
    return cleaning.dedup_rows(cleaning.clean_sales_rows(by_vehicle(latest_sheet(sheet))))


def rounded(batch: DataFrame) -> DataFrame:
    return batch.select("sale_date", "vehicle_make", "vehicle_model",
                        cleaning.round_units(F.col("units_sold")).alias("units_sold"), "year", "month")


def new_sales_rows(batch: DataFrame, staged: DataFrame) -> DataFrame:
    """Batch rows (units rounded) whose (sale_date, make, model) is not staged; batch repeats stay."""
    return new_rows(rounded(batch), staged, cleaning.SALES_KEY)


def sales_staging_after(sheet: DataFrame, staged: DataFrame) -> DataFrame:
    """The sales staging table after loading the latest sheet: staged rows plus new ones.

    Only the new rows (bounded by one sheet) are checkpointed; the staged rows
    stay a plain Parquet scan, so the largest table is never copied.
    """
    fresh = checkpointed(new_sales_rows(sales_batch(sheet), staged))
    return staged.select(*cleaning.SALES_COLUMNS).unionByName(fresh)


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise a frame that several later actions read (size checks, id bases, the result)."""
    return df.checkpoint(eager=True)


def vehicle_dimension(vehicle_dim: DataFrame, pairs: DataFrame) -> DataFrame:
    """vehicle_dim plus unseen (make, model) pairs (nulls skipped), ids above its maximum."""
    existing = vehicle_dim.select("vehicle_id", "make", "model")
    unseen = new_rows(pairs.dropna(subset=["make", "model"]).select("make", "model").distinct(),
                      existing, ["make", "model"])
    start = current_max(existing, "vehicle_id")
    return checkpointed(existing.unionByName(
        assign_ids(unseen, ["make", "model"], "vehicle_id", start).select(*existing.columns)))


def date_dimension(dates: DataFrame) -> DataFrame:
    """Observed dates numbered from 1 in date order, with year, month and month name."""
    distinct = dates.select("full_date").dropna().distinct().withColumn("__y", F.year("full_date"))
    numbered = assign_ids(distinct, ["__y", "full_date"], "date_id", 0)
    return checkpointed(numbered.select("date_id", "full_date", F.year("full_date").alias("year"),
                                        F.month("full_date").alias("month"),
                                        month_name(F.col("full_date")).alias("month_name")))


def sales_facts(sheet: DataFrame, staged: DataFrame) -> DataFrame:
    """Sales figures as the star holds them after the daily load, by date, make and model instead of ids.

    The load keeps one fact per key, the one with the smallest units.
    """
    first = first_by_order(sales_staging_after(sheet, staged)
                           .select("sale_date", "vehicle_make", "vehicle_model", "units_sold"),
                           cleaning.SALES_KEY, ["units_sold"])
    return first.dropna(subset=cleaning.SALES_KEY).select(
        "sale_date", F.col("vehicle_make").alias("make"), F.col("vehicle_model").alias("model"), "units_sold")


# -- macro -------------------------------------------------------------------


def macro_observations(snapshots: DataFrame) -> DataFrame:
    """Cleaned observations of every snapshot (with file_path and pos)."""
    return cleaning.clean_observations(scan_observations(snapshots), keep_position=True)


def macro_staging(snapshots: DataFrame, staged: DataFrame | None = None) -> DataFrame:
    """Macro staging after a load: one row per (series_id, observation_date), first published value."""
    first = cleaning.first_published(macro_observations(snapshots))
    cols = ["observation_date", "series_id", "value", "year", "month"]
    if staged is None:
        return checkpointed(first.select(*cols))
    fresh = checkpointed(new_rows(first, staged, ["series_id", "observation_date"]).select(*cols))
    return staged.select(*cols).unionByName(fresh)


def macro_facts_from_staging(staged: DataFrame) -> DataFrame:
    indicators = checkpointed(
        assign_ids(staged.select("series_id").dropna().distinct(), ["series_id"], "indicator_id", 0))
    dates = date_dimension(staged.select(F.col("observation_date").alias("full_date")))
    facts = first_by_order(staged.select("series_id", "observation_date", "value"),
                           ["series_id", "observation_date"], ["value"])
    i = indicators
    d = dates.select("date_id", F.col("full_date").alias("observation_date"))
    return (facts.join(i, "series_id").join(d, "observation_date")
            .select("series_id", "observation_date", "value", F.year("observation_date").alias("year"),
                    F.month("observation_date").alias("month"), "indicator_id", "date_id"))


def macro_facts(snapshots: DataFrame) -> DataFrame:
    """Macro star rows: first published value per (series, date), with indicator and date ids."""
    return macro_facts_from_staging(macro_staging(snapshots))


# -- recalls -------------------------------------------------------------------


def default_run_date() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def recall_records(files: DataFrame, run_date=None) -> DataFrame:
    """Cleaned recall records kept once over all files (fields array, year, ingestion_date)."""
    return materialize(cleaning.dedup_records(cleaning.clean_recall_records(files, run_date or default_run_date())), "recall-records")


def recall_rows(files: DataFrame, run_date=None) -> DataFrame:
    """recall_transform's projected output columns."""
    return cleaning.project_recalls(recall_records(files, run_date)).select(*cleaning.RECALL_OUTPUT)


def recall_staging(files: DataFrame, run_date=None) -> DataFrame:
    """Recall staging after one load into an empty table: every projected record (repeats kept)."""
    return recall_rows(files, run_date).select("vehicle_make", "vehicle_model", "recall_id", "year", "ingestion_date")


def recall_facts_from_staging(staged: DataFrame, vehicle_dim: DataFrame) -> DataFrame:
    """One fact per (make, model, recall_id) with the smallest year; null parts dropped."""
    kept = staged.dropna(subset=["vehicle_make", "vehicle_model", "recall_id"])
    facts = first_by_order(kept.select("vehicle_make", "vehicle_model", "recall_id", "year"),
                           ["vehicle_make", "vehicle_model", "recall_id"], ["year"])
    vehicles = vehicle_dimension(vehicle_dim, kept.select(F.col("vehicle_make").alias("make"),
                                                          F.col("vehicle_model").alias("model")))
    v = vehicles.select("vehicle_id", F.col("make").alias("vehicle_make"),
                                           F.col("model").alias("vehicle_model"))
    return facts.join(v, ["vehicle_make", "vehicle_model"]).select(
        F.col("vehicle_make").alias("make"), F.col("vehicle_model").alias("model"), "recall_id", "year", "vehicle_id")


def recall_facts(files: DataFrame, vehicle_dim: DataFrame, run_date=None) -> DataFrame:
    return recall_facts_from_staging(recall_staging(files, run_date), vehicle_dim)
