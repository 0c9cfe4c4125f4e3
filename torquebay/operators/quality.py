"""Validation and quality gates as rule reports.

Each check returns a small DataFrame ``(rule, violations, passed)`` computed in
one aggregation pass over the data; :func:`enforce` reads that report (a few
rows) and raises on the first failed rule, in rule order, which is how a job
stops before loading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from torquebay.session import spread
from torquebay.sources import recall_json as rj
from torquebay.sources.sheet import field_columns


class GateFailed(ValueError):
    """A validation or quality rule failed."""

    def __init__(self, gate: str, rule: str, violations: int):
        super().__init__(f"{gate}: rule {rule!r} failed with {violations} violation(s)")
        self.gate, self.rule, self.violations = gate, rule, violations


def rule_report(one_row: DataFrame, rules: list[str]) -> DataFrame:
    """Stack a one-row frame of violation counts (one column per rule) into rule rows."""
    stacked = F.inline(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.coalesce(F.col(r), F.lit(0)).cast("long").alias("violations"))
        for r in rules]))
    return one_row.select(stacked).withColumn("passed", F.col("violations") == 0)


def enforce(report: DataFrame, gate: str) -> list[tuple[str, int]]:
    """Raise :class:`GateFailed` on the first failed rule; returns the rule results."""
    rows = [(r["rule"], int(r["violations"])) for r in report.collect()]
    for rule, violations in rows:
        if violations:
            raise GateFailed(gate, rule, violations)
    return rows


def _flag(cond) -> "F.Column":
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def quality_sales(rows: DataFrame) -> DataFrame:
    """not_empty, no_negative_units, no_duplicates (over date, make, model and units)."""
    cols = ["sale_date", "vehicle_make", "vehicle_model", "units_sold"]
    groups = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    one = groups.agg(
        F.sum("n").alias("total"),
        F.sum(F.when(F.col("units_sold") < 0, F.col("n")).otherwise(0)).alias("no_negative_units"),
        F.sum(F.col("n") - 1).alias("no_duplicates"),
    ).select(_flag(F.coalesce(F.col("total"), F.lit(0)) == 0).alias("not_empty"), "no_negative_units", "no_duplicates")
    return rule_report(one, ["not_empty", "no_negative_units", "no_duplicates"])


def quality_macro(rows: DataFrame) -> DataFrame:
    """not_empty, no_null_value, not_all_zero (over all series together)."""
    one = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("value").isNull()).alias("no_null_value"),
        F.bool_and(F.coalesce(F.col("value") == 0, F.lit(False))).alias("all_zero"),
    ).select(_flag(F.col("n") == 0).alias("not_empty"), "no_null_value",
             _flag(F.coalesce(F.col("all_zero"), F.lit(True))).alias("not_all_zero"))
    return rule_report(one, ["not_empty", "no_null_value", "not_all_zero"])


def quality_recalls(records: DataFrame, identity: list[str]) -> DataFrame:
    """not_empty, has_year, no_duplicates (rows minus distinct rows, nulls equal)."""
    has_year = "year" in records.columns
    groups = records.groupBy(*identity).agg(F.count(F.lit(1)).alias("n"))
    one = groups.agg(F.sum("n").alias("total"), F.sum(F.col("n") - 1).alias("no_duplicates")).select(
        _flag(F.coalesce(F.col("total"), F.lit(0)) == 0).alias("not_empty"),
        F.lit(0 if has_year else 1).alias("has_year"),
        "no_duplicates")
    return rule_report(one, ["not_empty", "has_year", "no_duplicates"])


def validate_sales_raw(latest: DataFrame) -> DataFrame:
    """file_exists, has_rows, make_column, model_column on the latest sheet's rows."""
    names = F.array(*[F.col(c) for c in field_columns(latest)])

    def header_has(text: str):
        return F.array_contains(names, F.lit(text))

    one = latest.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~F.col("is_header")).alias("data_rows"),
        F.bool_or(F.col("is_header") & header_has("Make")).alias("has_make"),
        F.bool_or(F.col("is_header") & header_has("Model")).alias("has_model"),
    ).select(
        _flag(F.col("n") == 0).alias("file_exists"),
        _flag(F.col("data_rows") == 0).alias("has_rows"),
        _flag(~F.coalesce(F.col("has_make"), F.lit(False))).alias("make_column"),
        _flag(~F.coalesce(F.col("has_model"), F.lit(False))).alias("model_column"),
    )
    return rule_report(one, ["file_exists", "has_rows", "make_column", "model_column"])


def validate_macro_raw(snapshots: DataFrame) -> DataFrame:
    """files_exist, fields_present (per non-empty file), rows_present.

    Some element of a file needs a non-null date.  Its value may still be
    missing: a file whose only observation is unpublished is valid input, and
    cleaning drops that observation.
    """
    obs = F.coalesce(F.col("observations"), F.array())
    per_file = snapshots.select(F.size(obs).alias("n"), F.exists(obs, lambda o: o["date"].isNotNull()).alias("has_date"))
    one = per_file.agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if((F.col("n") > 0) & ~F.col("has_date")).alias("fields_present"),
        F.sum("n").alias("elements"),
    ).select(_flag(F.col("files") == 0).alias("files_exist"), "fields_present",
             _flag(F.coalesce(F.col("elements"), F.lit(0)) == 0).alias("rows_present"))
    return rule_report(one, ["files_exist", "fields_present", "rows_present"])


def recall_file_checks(files: DataFrame) -> DataFrame:
    """One small row per non-sidecar file: whether it parses (``kind``), why not (``skip_reason``), its size and records."""
    parsed = rj.parse_documents(spread(files).where(~rj.is_sidecar(F.col("file_path"))))
    return parsed.select("file_path", "kind", "skip_reason", F.octet_length("content").cast("long").alias("file_size_bytes"),
                         rj.envelope_record_count(F.col("doc"), F.col("kind")).alias("records"))


def recall_files_report(checks: DataFrame) -> DataFrame:
    """files_exist, all_parse, records_present from the rows of :func:`recall_file_checks`."""
    one = checks.agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("kind").isNull()).alias("all_parse"),
        F.sum("records").alias("records"),
    ).select(_flag(F.col("files") == 0).alias("files_exist"), "all_parse",
             _flag(F.coalesce(F.col("records"), F.lit(0)) == 0).alias("records_present"))
    return rule_report(one, ["files_exist", "all_parse", "records_present"])


def validate_recalls_raw(files: DataFrame) -> DataFrame:
    """files_exist, all_parse, records_present over non-sidecar files."""
    return recall_files_report(recall_file_checks(files))


def require_columns(df: DataFrame, required: list[str], spark=None) -> DataFrame:
    """One row per required column with ``present``; types and contents are not checked."""
    spark = spark or df.sparkSession
    rows = [(c, c in df.columns) for c in required]
    return spark.createDataFrame(rows, "column_name string, present boolean")


def check_required_columns(df: DataFrame, required: list[str]) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise GateFailed("require_columns", ",".join(missing), len(missing))
