"""Cleaning steps of the three feeds, as DataFrame -> DataFrame functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from torquebay.functions.rules import month_label_date, plain_number, strict_iso_date, trim_unicode, year_from_path
from torquebay.sources import recall_json as rj
from torquebay.sources.sheet import month_columns, unpivot_cells

# ---------------------------------------------------------------------------
# column names


def normalize_name(name: str) -> str:
    """Header rule of every feed: strip blanks, lower-case."""
    return name.strip().lower()


# feed renames applied after normalising (source -> {normalised name: warehouse name})
FEED_RENAMES = {
    "sales": {"make": "vehicle_make", "model": "vehicle_model"},
    "macro": {"date": "observation_date"},
    "recalls": {},
}


def normalized_names(names: list[str], source: str) -> list[tuple[str, str]]:
    """(input name, output name) pairs; two inputs that end equal raise ``ValueError``."""
    renames = FEED_RENAMES.get(source, {})
    out, seen = [], {}
    for name in names:
        target = normalize_name(name)
        target = renames.get(target, target)
        if target in seen and seen[target] != name:
            raise ValueError(f"{source}: field names {seen[target]!r} and {name!r} both become {target!r}")
        seen[target] = name
        out.append((name, target))
    return out


def normalize_columns(df: DataFrame, source: str) -> DataFrame:
    """Rename a frame's columns by the header rule and the feed renames."""
    pairs = normalized_names(df.columns, source)
    return df.toDF(*[t for _, t in pairs])


def drop_incomplete(df: DataFrame, required: list[str]) -> DataFrame:
    """Drop rows with a null in any required column (empty text is not null)."""
    return df.dropna(subset=required)


# ---------------------------------------------------------------------------
# sales


SALES_COLUMNS = ["sale_date", "vehicle_make", "vehicle_model", "units_sold", "year", "month"]
SALES_KEY = ["sale_date", "vehicle_make", "vehicle_model"]


def typed_sheet_cells(sheet: DataFrame) -> DataFrame:
    """Unpivoted cells with the parsed month and number, before any row is dropped.

    Output: file_path, vehicle_make, vehicle_model, logo, sale_label, cell, sale_date, units_sold.
    """
    cells = unpivot_cells(sheet, parse_label=month_label_date)
    return cells.select(
        "file_path",
        F.col("make").alias("vehicle_make"),
        F.col("model").alias("vehicle_model"),
        "logo", "sale_label", "cell", "sale_date",
        plain_number(F.col("cell")).alias("units_sold"),
    )


def month_labels(sheet: DataFrame) -> DataFrame:
    """Distinct month header texts of the sheet's header rows with the month they name."""
    headers = sheet.where(F.col("is_header")).select(
        F.explode(F.array(*[F.col(c) for c in month_columns(sheet)])).alias("sale_label"))
    return headers.distinct().select("sale_label", month_label_date(F.col("sale_label")).alias("sale_date"))


def clean_sales_rows(sheet: DataFrame, keep_file: bool = False) -> DataFrame:
    """Long typed sales rows, incomplete rows dropped, duplicates still present.

    Make and Model stay exactly as given; Logo is dropped.
    """
    typed = drop_incomplete(typed_sheet_cells(sheet), ["sale_date", "vehicle_make", "vehicle_model", "units_sold"])
    cols = (["file_path"] if keep_file else []) + [
        "sale_date", "vehicle_make", "vehicle_model", "units_sold",
        F.year("sale_date").alias("year"), F.month("sale_date").alias("month")]
    return typed.select(*cols)


def dedup_rows(df: DataFrame) -> DataFrame:
    """Fully identical rows kept once (``distinct``; partial aggregation before the shuffle)."""
    return df.distinct()


def round_units(col: Column) -> Column:
    """Units rounded half to even into INT; a value beyond INT fails instead of wrapping."""
    return F.bround(col, 0).cast("int")


# ---------------------------------------------------------------------------
# macro


MACRO_COLUMNS = ["series_id", "observation_date", "value", "year", "month", "snapshot_date"]


def clean_observations(observations: DataFrame, keep_position: bool = False) -> DataFrame:
    """Typed macro observations: value a plain number, date a strict ISO day; invalid rows dropped.

    Input: the rows of ``scan_observations``.  One output row per surviving
    element, so revisions appear once per snapshot holding them.
    """
    typed = observations.select(
        "file_path", "pos", "series_id", "snapshot_date",
        strict_iso_date(F.col("date")).alias("observation_date"),
        plain_number(F.col("value")).alias("value"),
    )
    kept = drop_incomplete(typed, ["observation_date", "value"])
    extra = ["file_path", "pos"] if keep_position else []
    return kept.select("series_id", "observation_date", "value",
                       F.year("observation_date").alias("year"), F.month("observation_date").alias("month"),
                       "snapshot_date", *extra)


def first_published(observations: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per (series_id, observation_date): the earliest snapshot's value, first in its list.

    A single hash aggregate of ``min(struct(snapshot_date, file_path, pos, value))``:
    partial aggregation runs before the shuffle, so a hot series stays cheap.
    """
    key = key or ["series_id", "observation_date"]
    first = observations.groupBy(*key).agg(
        F.min(F.struct("snapshot_date", "file_path", "pos", "value")).alias("first"))
    return first.select(*key, F.col("first.value").alias("value"),
                        F.year("observation_date").alias("year"), F.month("observation_date").alias("month"))


# ---------------------------------------------------------------------------
# recalls

# A recall field is converted to a number when its lower-cased name contains one of these.
NUMERIC_NAME_PARTS = ["rating", "score", "year"]

RECALL_OUTPUT = ["vehicle_make", "vehicle_model", "recall_id", "component", "modelyear",
                 "safety_rating", "safety_score", "source_year", "year", "ingestion_date"]


def is_numeric_name(name: Column, parts: list[str] | None = None, exclude: list[str] | None = None) -> Column:
    cond = F.lit(False)
    for part in parts or NUMERIC_NAME_PARTS:
        cond = cond | name.contains(part)
    if exclude:
        cond = cond & ~name.isin(*exclude)
    return cond


def _cleaned_entries(entries: Column, numeric_parts=None, exclude=None) -> Column:
    """Numbers for numeric names, trimmed text otherwise; null values dropped.  Names are lower-cased already.

    A payload ``year`` is renamed ``source_year`` (the path year owns ``year``).
    """
    def clean(e):
        name = F.when(e["key"] == "year", F.lit("source_year")).otherwise(e["key"])
        numeric = is_numeric_name(name, numeric_parts, exclude)
        text = F.when(numeric, plain_number(e["value"]).cast("string")).otherwise(trim_unicode(e["value"]))
        return F.struct(name.alias("key"), text.alias("value"))
    cleaned = F.transform(entries, clean)
    return F.sort_array(F.filter(cleaned, lambda e: e["value"].isNotNull()))


def clean_recall_records(files: DataFrame, run_date, numeric_parts=None, exclude=None,
                         keep: list[str] | None = None) -> DataFrame:
    """Cleaned recall records, one row per record of every readable file (no de-duplication).

    Output: file_path, record_pos, fields (sorted array of (name, text) for
    non-null values, names lower-cased), year (from the path) and ingestion_date
    (the run date), and the columns of ``files`` named in ``keep``.  Two field names equal after
    lower-casing fail the job.
    """
    def fields(entries: Column) -> Column:
        names = F.transform(entries, lambda e: e["key"])
        return F.when(F.size(F.array_distinct(names)) < F.size(names),
                      F.raise_error(F.concat(F.lit("recall field names collide after lower-casing in "), F.col("file_path")))) \
            .otherwise(_cleaned_entries(entries, numeric_parts, exclude))

    named = F.transform(rj.text_entries(F.col("record")), lambda e: F.struct(
        F.lower(trim_unicode(e["key"])).alias("key"), e["value"].alias("value")))
    # one expression from the record to its fields: between columns every value would be copied
    return rj.file_records(files, keep=["file_path", *(keep or [])]).select(
        "file_path", F.col("record_pos").cast("int").alias("record_pos"),
        rj.once(named, fields).alias("fields"),
        year_from_path(F.col("file_path")).alias("year"),
        F.lit(run_date).cast("date").alias("ingestion_date"),
        *(keep or []),
    )


def recall_field(fields: Column, name: str, as_number: bool = False) -> Column:
    value = F.map_from_entries(fields).getItem(name)
    return value.cast("double") if as_number else value


def project_recalls(records: DataFrame) -> DataFrame:
    """The fixed output fields of cleaned records; absent fields are null."""
    m = F.map_from_entries(F.col("fields"))
    return records.select(
        m.getItem("vehicle_make").alias("vehicle_make"),
        m.getItem("vehicle_model").alias("vehicle_model"),
        m.getItem("recall_id").alias("recall_id"),
        m.getItem("component").alias("component"),
        m.getItem("modelyear").cast("double").alias("modelyear"),
        m.getItem("safety.rating").cast("double").alias("safety_rating"),
        m.getItem("safety.score").cast("double").alias("safety_score"),
        m.getItem("source_year").cast("double").alias("source_year"),
        F.col("year").cast("int").alias("year"),
        F.col("ingestion_date"),
        *[c for c in records.columns if c in ("file_path", "record_pos", "reportreceiveddate")],
    )


def dedup_records_within_file(records: DataFrame) -> DataFrame:
    """Identical cleaned records of one file kept once; repeats across files stay."""
    return records.dropDuplicates(["file_path", "fields", "year", "ingestion_date"])


def dedup_records(records: DataFrame) -> DataFrame:
    """Identical cleaned records kept once over all files: the copy of the first file (path order).

    A grouped minimum, so the kept copy is deterministic and the aggregation
    is partial (map-side) before the shuffle.
    """
    key = ["fields", "year", "ingestion_date"]
    first = records.groupBy(*key).agg(F.min(F.struct("file_path", "record_pos")).alias("__src"))
    return first.select(F.col("__src.file_path").alias("file_path"), F.col("__src.record_pos").alias("record_pos"), *key)
