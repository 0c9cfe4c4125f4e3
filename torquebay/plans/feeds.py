"""The three daily feed jobs: validate, clean, write the cleaned zone, gate, stage, load the star.

Each job is a chain of DataFrame steps with a few actions: the gates (small
reports read on the driver), the cleaned-zone write, the staging append and
the dimension and fact appends.  The cleaned batch is checkpointed once into
the shared checkpoint folder, so the gate, the cleaned-zone write and the
staging anti join reuse it instead of re-reading and re-parsing the raw input.

Every write is idempotent for the run: cleaned partitions are replaced, staging
and the star only receive rows whose key they do not hold yet.  A run that
stopped after any step is repaired by running it again with the same run time.
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from torquebay.operators import audit, cleaning, quality
from torquebay.operators.incremental import keys_in_partitions, new_rows
from torquebay.plans.warehouse import Star
from torquebay.session import materialize, prepare_session
from torquebay.sinks.files import land_partitions
from torquebay.sinks.parquet import write_partitions
from torquebay.sinks.tables import ParquetTable, table
from torquebay.sources.series import scan_observations
from torquebay.sources.sheet import by_vehicle, latest_file_path

PARTITION_LOG_COLUMNS = "table_name string, series_id string, year int, month int, rows_loaded long, timestamp timestamp"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    return df.checkpoint(eager=True)


@dataclass
class Run:
    """One run of the daily jobs: a warehouse root, a UTC run time and the report it collects."""

    spark: SparkSession
    root: str
    run_ts: dt.datetime
    stop_after: str | None = None
    report: dict = field(default_factory=dict)
    steps: list = field(default_factory=list)
    timings: dict = field(default_factory=dict)

    def __post_init__(self):
        self._last = time.monotonic()
        prepare_session(self.spark)
        if self.run_ts.tzinfo is None:
            self.run_ts = self.run_ts.replace(tzinfo=dt.timezone.utc)

    @property
    def run_date(self) -> dt.date:
        return self.run_ts.astimezone(dt.timezone.utc).date()

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def table(self, name: str, seeds: list[str] | None = None) -> ParquetTable:
        return table(self.spark, self.path("warehouse"), name, seeds)

    def step(self, name: str) -> None:
        """Record a finished step; stop the run here when asked to (used to test restarts)."""
        now = time.monotonic()
        self.timings[name] = round(now - self._last, 3)
        self._last = now
        self.steps.append(name)
        if self.stop_after == name:
            raise RunStopped(name)

    def log_partition_load(self, counts: DataFrame) -> DataFrame:
        stamped = counts.withColumn("timestamp", F.lit(self.run_ts).cast("timestamp"))
        stamped.write.mode("append").parquet(self.path("audit", "partition_load"))
        return stamped


class RunStopped(RuntimeError):
    """Raised when a run is stopped on purpose after a named step."""


# ---------------------------------------------------------------------------
# sales


def sales_transform(run: Run, sheet: DataFrame) -> DataFrame:
    """Latest sheet -> cleaned long rows, written partitioned by year and month; returns the batch."""
    latest = sheet.where(F.col("file_path") == F.lit(latest_file_path(sheet)))
    quality.enforce(quality.validate_sales_raw(latest), "validate_sales_raw")
    run.step("sales.validate")
    rows = materialize(cleaning.clean_sales_rows(by_vehicle(latest)), "sales-rows")  # cleaned once, read twice
    cleaned = materialize(cleaning.dedup_rows(rows), "cleaned-sales")
    run.report["sales.duplicates_removed"] = rows.count() - cleaned.count()
    run.report["sales.unparsed_labels"] = unparsed_labels(latest)
    write_partitions(cleaned, run.path("cleaned", "sales"), ["year", "month"])
    run.step("sales.transform")
    return cleaned


def unparsed_labels(sheet: DataFrame) -> list[str]:
    """Month header texts of the sheet that do not name a month (a short list, read on the driver)."""
    labels = cleaning.month_labels(sheet)
    return [r["sale_label"] for r in labels.where(F.col("sale_date").isNull()).collect()]


def stage_sales(run: Run, cleaned: DataFrame, staging: ParquetTable) -> DataFrame:
    """Append cleaned rows whose (sale_date, make, model) is not staged; audit per (year, month)."""
    batch = cleaned.select("sale_date", "vehicle_make", "vehicle_model",
                           cleaning.round_units(F.col("units_sold")).alias("units_sold"), "year", "month")
    existing = keys_in_partitions(staging.read(), batch, cleaning.SALES_KEY, ["year", "month"])
    inserted = checkpointed(new_rows(batch, existing, cleaning.SALES_KEY))
    counts = audit.partition_load_counts(inserted, "stg_sales", ["year", "month"])
    staging.append(inserted)
    run.log_partition_load(counts)
    run.report["stg_sales.rows_loaded"] = inserted.count()
    run.step("sales.stage")
    return inserted


def load_sales_star(run: Run, star: Star, staging: ParquetTable) -> None:
    staged = staging.read()
    star.load_dates(staged.select(F.col("sale_date").alias("full_date")))
    run.step("sales.dim_date")
    star.load_vehicles(staged.select(F.col("vehicle_make").alias("make"), F.col("vehicle_model").alias("model")))
    run.step("sales.dim_vehicle")
    star.load_sales_facts(staged)
    run.step("sales.fact_sales")


def sales_feed(run: Run, sheet: DataFrame, star: Star, staged_seeds: list[str] | None = None) -> Star:
    """Daily sales job: latest landed sheet -> staging -> dates, vehicles and sales facts."""
    cleaned = sales_transform(run, sheet)
    quality.enforce(quality.quality_sales(cleaned), "quality_sales")
    run.step("sales.quality")
    staging = run.table("stg_sales", staged_seeds)
    stage_sales(run, cleaned, staging)
    load_sales_star(run, star, staging)
    return star


# ---------------------------------------------------------------------------
# macro

MACRO_REQUIRED = ["observation_date", "value", "series_id"]
# Cleaned-zone layout of the daily macro job.  Month-level folders would hold
# one row each for a monthly series (tens of thousands of one-row files per
# run), so the job stops at year; month stays a column, and the rows read back
# are the same.  Pass ("series_id", "year", "month") for month folders.
MACRO_CLEANED_PARTITIONS = ("series_id", "year")


def macro_transform(run: Run, snapshots: DataFrame, partitions=MACRO_CLEANED_PARTITIONS) -> DataFrame:
    quality.enforce(quality.validate_macro_raw(snapshots), "validate_macro_raw")
    run.step("macro.validate")
    cleaned = cleaning.clean_observations(scan_observations(snapshots), keep_position=True)
    quality.check_required_columns(cleaned, MACRO_REQUIRED)
    cleaned = materialize(cleaned, "cleaned-macro")
    land_partitions(cleaned.select(*cleaning.MACRO_COLUMNS), run.path("cleaned", "macro"), list(partitions))
    run.step("macro.transform")
    return cleaned


def stage_macro(run: Run, cleaned: DataFrame, staging: ParquetTable) -> DataFrame:
    """Append unseen (series_id, observation_date) keys, each with its first published value."""
    first = cleaning.first_published(cleaned)
    inserted = checkpointed(new_rows(first, staging.read(), ["series_id", "observation_date"]))
    counts = audit.partition_load_counts(inserted, "stg_fred", ["series_id", "year", "month"])
    staging.append(inserted)
    run.log_partition_load(counts)
    run.report["stg_fred.rows_loaded"] = inserted.count()
    run.step("macro.stage")
    return inserted


def load_macro_star(run: Run, star: Star, staging: ParquetTable) -> None:
    staged = staging.read()
    star.load_dates(staged.select(F.col("observation_date").alias("full_date")))
    run.step("macro.dim_date")
    star.load_indicators(staged.select("series_id"))
    run.step("macro.dim_indicator")
    star.load_macro_facts(staged)
    run.step("macro.fact_macro")


def macro_feed(run: Run, snapshots: DataFrame, star: Star) -> Star:
    """Daily macro job: series snapshots -> staging -> dates, indicators and macro facts."""
    cleaned = macro_transform(run, snapshots)
    quality.enforce(quality.quality_macro(cleaned), "quality_macro")
    run.step("macro.quality")
    staging = run.table("stg_fred")
    stage_macro(run, cleaned, staging)
    load_macro_star(run, star, staging)
    return star


# ---------------------------------------------------------------------------
# recalls

RECALL_STAGE_KEY = ["year", "vehicle_make", "vehicle_model", "recall_id"]
RECALL_IDENTITY = ["fields", "year", "ingestion_date"]


def skipped_recall_files(files: DataFrame) -> DataFrame:
    """Recall files that do not hold exactly one document, with the reason (``file_path, reason, file_size_bytes``)."""
    return skipped_files(quality.recall_file_checks(files))


def skipped_files(checks: DataFrame) -> DataFrame:
    return checks.where(F.col("skip_reason").isNotNull()).select("file_path", F.col("skip_reason").alias("reason"), "file_size_bytes")


def recall_transform(run: Run, files: DataFrame, numeric_exclude: list[str] | None = None,
                     skip_unreadable: bool = False) -> DataFrame:
    """Recall files -> cleaned records (kept once over all files), written by year and ingestion date.

    An unreadable file stops the run, or with ``skip_unreadable`` is listed in the
    run's audit folder while the other files load.
    """
    checks = materialize(quality.recall_file_checks(files), "recall-file-checks")  # parsed once for the gate and the list
    report = quality.recall_files_report(checks)
    if skip_unreadable:
        report = report.where(F.col("rule") != "all_parse")
        skipped_files(checks).write.mode("overwrite").parquet(run.path("audit", "skipped_recall_files"))
    quality.enforce(report, "validate_recalls_raw")
    run.step("recalls.validate")
    records = cleaning.clean_recall_records(files, run.run_date, exclude=numeric_exclude)
    cleaned = materialize(cleaning.dedup_records(records), "cleaned-recalls")
    write_partitions(cleaning.project_recalls(cleaned).select(*cleaning.RECALL_OUTPUT),
                     run.path("cleaned", "recalls"), ["year", "ingestion_date"],
                     defaults={"year": 0, "ingestion_date": run.run_date})
    run.step("recalls.transform")
    return cleaned


def stage_recalls(run: Run, cleaned: DataFrame, staging: ParquetTable) -> DataFrame:
    """Append projected records whose (year, make, model, recall_id) is not staged, nulls matching nulls."""
    batch = cleaning.project_recalls(cleaned).select("vehicle_make", "vehicle_model", "recall_id", "year",
                                                     "ingestion_date")
    inserted = checkpointed(new_rows(batch, staging.read(), RECALL_STAGE_KEY, null_safe=True))
    counts = audit.partition_load_counts(inserted, "stg_nhtsa", ["year"])
    staging.append(inserted)
    run.log_partition_load(counts)
    run.report["stg_nhtsa.rows_loaded"] = inserted.count()
    run.step("recalls.stage")
    return inserted


def load_recall_star(run: Run, star: Star, staging: ParquetTable) -> None:
    staged = staging.read()
    star.load_vehicles(staged.select(F.col("vehicle_make").alias("make"), F.col("vehicle_model").alias("model")))
    run.step("recalls.dim_vehicle")
    star.load_recall_facts(staged)
    run.step("recalls.fact_recalls")


def recall_feed(run: Run, files: DataFrame, star: Star) -> Star:
    """Daily recall job: landed JSON files -> cleaned records -> staging -> vehicles and recall facts."""
    cleaned = recall_transform(run, files, skip_unreadable=True)
    quality.enforce(quality.quality_recalls(cleaned, RECALL_IDENTITY), "quality_recalls")
    run.step("recalls.quality")
    staging = run.table("stg_nhtsa")
    stage_recalls(run, cleaned, staging)
    load_recall_star(run, star, staging)
    return star
