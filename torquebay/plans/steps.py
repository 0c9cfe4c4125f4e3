"""Single pipeline steps run over a folder of landed input tables.

Each function takes ``(spark, folder)`` and returns the result of one step of
the daily jobs (a scan, a text rule, a de-duplication, a gate report, an audit
or an incremental join), so every step can be run and checked on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from torquebay.functions.rules import plain_number, strict_iso_date, trim_unicode, utc_day_parts, year_from_path
from torquebay.operators import audit, cleaning, quality
from torquebay.operators.incremental import keys_in_partitions
from torquebay.operators.keys import assign_ids
from torquebay.plans import derived, feeds, jobs
from torquebay.plans.inputs import RECALL_FILES, SHEET, SNAPSHOTS, STAGED_SALES, VEHICLES, read_input
from torquebay.sources import recall_json as rj
from torquebay.sources.paths import partition_values
from torquebay.sources.series import scan_observations
from torquebay.sources.sheet import by_vehicle, filled_cells, latest_sheet, month_columns, unpivot_cells

# -- scans -------------------------------------------------------------------


def scan_observations_json(spark: SparkSession, folder: str) -> DataFrame:
    """One row per observation element of every snapshot, with its 0-based position."""
    return scan_observations(read_input(spark, folder, SNAPSHOTS))


def scan_json_tolerant(spark: SparkSession, folder: str) -> DataFrame:
    """Readable recall files (exactly one object or array) with kind and top-level size."""
    parsed = rj.readable_documents(read_input(spark, folder, RECALL_FILES))
    size = F.when(F.col("kind") == "object", F.size(F.try_variant_get("doc", "$", "map<string,variant>"))) \
        .otherwise(F.size(F.try_variant_get("doc", "$", "array<variant>")))
    return parsed.select("file_path", "kind", size.cast("int").alias("size"))


def skipped_recall_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recall files the load skips because they do not hold exactly one document, with the reason."""
    return feeds.skipped_recall_files(read_input(spark, folder, RECALL_FILES))


def scan_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Data rows of the sheet file whose path sorts last, with their count of filled month cells."""
    latest = latest_sheet(read_input(spark, folder, SHEET))
    return latest.where(~F.col("is_header")).select(
        "file_path", F.col("c001").alias("make"), F.col("c002").alias("model"), F.col("c003").alias("logo"),
        filled_cells(latest).alias("filled_cells"))


def scan_partition_values(spark: SparkSession, folder: str) -> DataFrame:
    """``name=value`` directory parts of every landed file path of the three feeds."""
    paths = (read_input(spark, folder, SHEET).select("file_path")
             .unionByName(read_input(spark, folder, SNAPSHOTS).select("file_path"))
             .unionByName(read_input(spark, folder, RECALL_FILES).select("file_path"))).distinct()
    return partition_values(paths)


def year_from_path_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each recall file's year from its first ``year=`` directory, 0 when absent or not an integer."""
    files = read_input(spark, folder, RECALL_FILES)
    return files.select("file_path", year_from_path(F.col("file_path")).alias("year"))


def scan_existing_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Staged sales keys within the (year, month) partitions the latest sheet's rows touch."""
    batch = derived.sales_batch(read_input(spark, folder, SHEET))
    return keys_in_partitions(read_input(spark, folder, STAGED_SALES), batch, cleaning.SALES_KEY, ["year", "month"])


def union_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records of all recall files stacked by field name (exact case); three fields projected."""
    records = rj.file_records(read_input(spark, folder, RECALL_FILES), keep=["file_path"])
    obj = F.try_variant_get("record", "$", "map<string,variant>")

    def field(*names):
        return F.coalesce(*[rj.value_text(obj.getItem(n)) for n in names])
    return records.select("file_path", field("Vehicle_Make", "VEHICLE_MAKE").alias("make"),
                          field("Vehicle_Model", "VEHICLE_MODEL").alias("model"),
                          field("Recall_ID", "RECALL_ID").alias("recall_id"))


def flatten_json_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (record, flattened field) with the field's JSON text."""
    entries = rj.written_records(read_input(spark, folder, RECALL_FILES))
    return (entries.select("file_path", "record_pos", F.inline("entries"))
            .select("file_path", "record_pos", F.col("key").alias("field"), rj.written_text(F.col("value")).alias("value")))


def unpivot_months(spark: SparkSession, folder: str) -> DataFrame:
    """Every data row of every sheet file times every month column, blanks included."""
    cells = unpivot_cells(read_input(spark, folder, SHEET))
    return cells.select("file_path", "make", "model", "sale_label", "cell")


# -- text rules ----------------------------------------------------------------


def _month_cells(sheet: DataFrame) -> DataFrame:
    return sheet.where(~F.col("is_header")).select(F.explode(F.array(*[F.col(c) for c in month_columns(sheet)])).alias("cell"))


def parse_month_label(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct month header text with the first day of the month it names (null if none)."""
    return cleaning.month_labels(read_input(spark, folder, SHEET))


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct non-null month cell text with its plain-number reading."""
    cells = _month_cells(read_input(spark, folder, SHEET)).where(F.col("cell").isNotNull()).distinct()
    return cells.select("cell", plain_number(F.col("cell")).alias("number"))


def coerce_numeric_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers of the recall fields whose lower-cased name contains rating, score or year."""
    fields = rj.flatten_fields(read_input(spark, folder, RECALL_FILES))
    name = F.lower(trim_unicode(F.col("field")))
    return (fields.where(cleaning.is_numeric_name(name))
            .select("file_path", "record_pos", name.alias("field"), rj.value_number(F.col("value")).alias("number")))


def coerce_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct non-null observation date text with its strict ISO reading."""
    obs = scan_observations(read_input(spark, folder, SNAPSHOTS))
    texts = obs.select(F.col("date").alias("date_text")).where(F.col("date_text").isNotNull()).distinct()
    return texts.select("date_text", strict_iso_date(F.col("date_text")).alias("observation_date"))


def trim_string_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw make text of the recall records with its white-space-trimmed form."""
    raw = union_snapshots(spark, folder).select(F.col("make").alias("raw_make")).where(F.col("raw_make").isNotNull())
    return raw.distinct().select("raw_make", trim_unicode(F.col("raw_make")).alias("make"))


def normalize_column_names(spark: SparkSession, folder: str) -> DataFrame:
    """Input field names of the three feeds with their normalised warehouse names.

    Sales: the sheet's Make and Model headers and the unpivoted fields; macro:
    the observation fields; recalls: every distinct flattened field name.  Two
    names of one file that end equal fail the job; across files they may.
    """
    sheet = read_input(spark, folder, SHEET)
    headers = [r[0] for r in sheet.where(F.col("is_header")).select(F.col("c001")).distinct().collect()]
    headers += [r[0] for r in sheet.where(F.col("is_header")).select(F.col("c002")).distinct().collect()]
    sales = cleaning.normalized_names(sorted({h for h in headers if h is not None}) + ["sale_date", "units_sold"],
                                      "sales")
    macro = cleaning.normalized_names(["date", "value"], "macro")
    fields = rj.flatten_fields(read_input(spark, folder, RECALL_FILES))
    lowered = F.lower(trim_unicode(F.col("field")))
    clash = fields.groupBy("file_path", lowered.alias("n")).agg(F.count_distinct("field").alias("k"))
    if not clash.where(F.col("k") > 1).isEmpty():
        raise ValueError("recall field names of one file collide after lower-casing")
    recall_names = fields.select("field").distinct()
    local = spark.createDataFrame([("sales", a, b) for a, b in sales] + [("macro", a, b) for a, b in macro],
                                  "source string, input_name string, output_name string")
    recalls = recall_names.select(F.lit("recalls").alias("source"), F.col("field").alias("input_name"),
                                  F.lower(trim_unicode(F.col("field"))).alias("output_name"))
    return local.unionByName(recalls)


# -- de-duplication and completeness --------------------------------------------


def dedup_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cleaned sales rows of every sheet file with their number of identical copies."""
    rows = cleaning.clean_sales_rows(by_vehicle(read_input(spark, folder, SHEET)), keep_file=True)
    return rows.groupBy("file_path", "sale_date", "vehicle_make", "vehicle_model", "units_sold").agg(
        F.count(F.lit(1)).alias("n"))


def dedup_within_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per recall file: cleaned records before and after removing identical ones within the file."""
    records = cleaning.clean_recall_records(read_input(spark, folder, RECALL_FILES), derived.default_run_date())
    per = records.groupBy("file_path", "fields").agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy("file_path").agg(F.sum("n").cast("long").alias("records"),
                                        F.count(F.lit(1)).cast("long").alias("kept"))


def drop_incomplete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in, kept and dropped by the required-field rule, for macro and for sales."""
    obs = scan_observations(read_input(spark, folder, SNAPSHOTS)).select(
        strict_iso_date(F.col("date")).alias("d"), plain_number(F.col("value")).alias("v"))
    macro = obs.agg(F.count(F.lit(1)).alias("rows_in"),
                    F.count_if(F.col("d").isNotNull() & F.col("v").isNotNull()).alias("rows_kept"))
    typed = cleaning.typed_sheet_cells(read_input(spark, folder, SHEET))
    complete = (F.col("sale_date").isNotNull() & F.col("vehicle_make").isNotNull()
                & F.col("vehicle_model").isNotNull() & F.col("units_sold").isNotNull())
    sales = typed.agg(F.count(F.lit(1)).alias("rows_in"), F.count_if(complete).alias("rows_kept"))
    both = macro.select(F.lit("macro").alias("feed"), "*").unionByName(sales.select(F.lit("sales").alias("feed"), "*"))
    return both.select("feed", F.col("rows_in").cast("long"), F.col("rows_kept").cast("long"),
                       (F.col("rows_in") - F.col("rows_kept")).cast("long").alias("rows_dropped"))


# -- gates -------------------------------------------------------------------------


def validate_macro_raw(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_macro_raw(read_input(spark, folder, SNAPSHOTS))


def validate_recalls_raw(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_recalls_raw(read_input(spark, folder, RECALL_FILES))


def validate_sales_raw(spark: SparkSession, folder: str) -> DataFrame:
    sheet = read_input(spark, folder, SHEET)
    latest = sheet.agg(F.max("file_path")).first()[0]
    return quality.validate_sales_raw(sheet.where(F.col("file_path") == F.lit(latest)))


def require_columns(spark: SparkSession, folder: str) -> DataFrame:
    cleaned = cleaning.clean_observations(scan_observations(read_input(spark, folder, SNAPSHOTS)))
    return quality.require_columns(cleaned, ["observation_date", "value", "series_id"], spark)


def quality_macro(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_macro(derived.macro_observations(read_input(spark, folder, SNAPSHOTS)))


def quality_recalls(spark: SparkSession, folder: str) -> DataFrame:
    records = cleaning.clean_recall_records(read_input(spark, folder, RECALL_FILES), derived.default_run_date())
    return quality.quality_recalls(cleaning.dedup_records_within_file(records), ["fields", "year", "ingestion_date"])


def quality_sales(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_sales(cleaning.clean_sales_rows(read_input(spark, folder, SHEET)))


# -- audits -------------------------------------------------------------------------


def audit_series_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The ingest log after one row per landed file was appended to it."""
    log = jobs.new_run(spark, "series-log").path("audit", "series_ingest")
    audit.series_ingest_log(read_input(spark, folder, SNAPSHOTS)).write.mode("append").parquet(log)
    return spark.read.parquet(log)


def audit_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return audit.sheet_manifest(read_input(spark, folder, SHEET)).unionByName(
        audit.recall_manifest(read_input(spark, folder, RECALL_FILES)))


def audit_last_ingestion(spark: SparkSession, folder: str) -> DataFrame:
    return audit.last_ingestion(audit.recall_manifest(read_input(spark, folder, RECALL_FILES)))


def audit_partition_load(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the sales and macro staging loads insert, per partition, plus a total per table.

    The rows are appended to the load log with the run's time.
    """
    run = jobs.new_run(spark, "load-log")
    staged = read_input(spark, folder, STAGED_SALES)
    sales_new = derived.new_sales_rows(derived.sales_batch(read_input(spark, folder, SHEET)), staged)
    macro_new = derived.macro_staging(read_input(spark, folder, SNAPSHOTS))
    run.log_partition_load(audit.partition_load_counts(sales_new, "stg_sales", ["year", "month"])
                           .unionByName(audit.partition_load_counts(macro_new, "stg_fred", ["series_id", "year", "month"])))
    return spark.read.parquet(run.path("audit", "partition_load")).drop("timestamp")


def run_partition_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-padded UTC year, month, day and YYYYMMDD of each recall file's write time."""
    ts = read_input(spark, folder, RECALL_FILES).select(F.col("modified_at").alias("run_ts")).distinct()
    parts = utc_day_parts(F.col("run_ts"))
    return ts.select("run_ts", *[parts[k].alias(k) for k in ("year", "month", "day", "date_str")])


# -- incremental joins ------------------------------------------------------------------


def new_sales_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Latest-sheet rows whose (sale_date, make, model) is not staged, units rounded."""
    return derived.new_sales_rows(derived.sales_batch(read_input(spark, folder, SHEET)),
                                  read_input(spark, folder, STAGED_SALES))


def lookup_sales_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Staged sales rows with their vehicle_dim and date ids (exact make and model match)."""
    staged = read_input(spark, folder, STAGED_SALES)
    vehicles = read_input(spark, folder, VEHICLES)
    dates = derived.date_dimension(staged.select(F.col("sale_date").alias("full_date")))
    return (staged.join(vehicles.select("vehicle_id", F.col("make").alias("vehicle_make"),
                                        F.col("model").alias("vehicle_model")), ["vehicle_make", "vehicle_model"])
            .join(dates.select("date_id", F.col("full_date").alias("sale_date")), "sale_date")
            .select("sale_date", "vehicle_make", "vehicle_model", "units_sold", "vehicle_id", "date_id"))


def lookup_recall_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Recall staging rows joined to vehicle_dim on exact (make, model); nulls never join."""
    staged = derived.recall_staging(read_input(spark, folder, RECALL_FILES))
    vehicles = read_input(spark, folder, VEHICLES)
    return staged.join(vehicles.select("vehicle_id", F.col("make").alias("vehicle_make"),
                                       F.col("model").alias("vehicle_model")), ["vehicle_make", "vehicle_model"]) \
        .select("vehicle_make", "vehicle_model", "recall_id", "year", "vehicle_id")


# -- dimensions ------------------------------------------------------------------------


def load_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Date dimension of the dates observed in sales and macro staging, numbered in date order."""
    staged = read_input(spark, folder, STAGED_SALES).select(F.col("sale_date").alias("full_date"))
    macro = derived.macro_staging(read_input(spark, folder, SNAPSHOTS)).select(
        F.col("observation_date").alias("full_date"))
    return derived.date_dimension(staged.unionByName(macro))


def load_dim_indicator(spark: SparkSession, folder: str) -> DataFrame:
    series = derived.macro_staging(read_input(spark, folder, SNAPSHOTS)).select("series_id").distinct()
    return assign_ids(series, ["series_id"], "indicator_id", 0).select("indicator_id", "series_id")


def load_dim_vehicle(spark: SparkSession, folder: str) -> DataFrame:
    """vehicle_dim plus unseen (make, model) pairs of sales staging and recall staging."""
    staged = read_input(spark, folder, STAGED_SALES).select(F.col("vehicle_make").alias("make"),
                                                             F.col("vehicle_model").alias("model"))
    recalls = derived.recall_staging(read_input(spark, folder, RECALL_FILES)).select(
        F.col("vehicle_make").alias("make"), F.col("vehicle_model").alias("model"))
    return derived.vehicle_dimension(read_input(spark, folder, VEHICLES), staged.unionByName(recalls))


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """vehicle_dim plus the unseen (make, model) pairs of sales_staged, ids after the maximum."""
    staged = read_input(spark, folder, STAGED_SALES).select(F.col("vehicle_make").alias("make"),
                                                             F.col("vehicle_model").alias("model"))
    return derived.vehicle_dimension(read_input(spark, folder, VEHICLES), staged)

