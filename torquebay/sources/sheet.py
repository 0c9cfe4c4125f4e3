"""The wide monthly sales sheet.

A landed sheet is a CSV whose header row names the fields: ``Make``, ``Model``,
``Logo`` and then one column per month label.  In table form every CSV line is
one row of ``file_path, is_header, c001 ... cNNN`` (all text); this module reads
that form, either from a table or straight from landed CSV files, and turns it
into long (label, cell) rows.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAKE_COL, MODEL_COL, LOGO_COL = "c001", "c002", "c003"
RECORDS_AT_ONCE = 10_000
LINES_PER_TASK = 5_000  # with a hundred months each, half a million cells


def field_columns(sheet: DataFrame) -> list[str]:
    """The positional field columns ``c001 ...`` of a sheet table, in order."""
    return sorted((c for c in sheet.columns if re.fullmatch(r"c[0-9]{3,}", c)), key=lambda c: int(c[1:]))


def month_columns(sheet: DataFrame) -> list[str]:
    """Positional columns holding month cells: every field after Make, Model and Logo."""
    return [c for c in field_columns(sheet) if c not in (MAKE_COL, MODEL_COL, LOGO_COL)]


def latest_file_path(sheet: DataFrame) -> str | None:
    """The greatest ``file_path`` in binary order (one scalar, read from the path column)."""
    row = sheet.agg(F.max("file_path").alias("p")).first()
    return row["p"] if row else None


def latest_sheet(sheet: DataFrame) -> DataFrame:
    """Rows of the sheet file whose path sorts last; an empty table is an error."""
    latest = latest_file_path(sheet)
    if latest is None:
        raise ValueError("no sales sheet file found")
    return sheet.where(F.col("file_path") == F.lit(latest))


def header_labels(sheet: DataFrame, parse_label=None) -> DataFrame:
    """One row per file, even if its header line repeats: the header text of every month column in order.

    With ``parse_label`` (a column function) each entry also carries the
    parsed ``sale_date``, so a label is parsed once per file, not once per cell.
    """
    def entry(label):
        fields = [label.alias("sale_label")]
        if parse_label is not None:
            fields.append(parse_label(label).alias("sale_date"))
        return F.struct(*fields)
    headers = sheet.where(F.col("is_header")).select("file_path", F.array(*month_columns(sheet)).alias("labels"))
    return headers.dropDuplicates(["file_path"]).select("file_path", F.transform("labels", entry).alias("months"))


def by_vehicle(sheet: DataFrame) -> DataFrame:
    """The lines dealt out by Make and Model, so few to a task that their month cells fit in its memory.

    What is then grouped by vehicle, alone or with other columns, needs no
    shuffle of single cells, of which there are a hundred times as many as lines.
    """
    tasks = max(sheet.sparkSession.sparkContext.defaultParallelism, -(-sheet.count() // LINES_PER_TASK))
    return sheet.repartition(tasks, MAKE_COL, MODEL_COL)


def with_headers(sheet: DataFrame, parse_label=None) -> DataFrame:
    """Data rows joined to their file's header row (one header per file)."""
    headers = header_labels(sheet, parse_label)
    data = sheet.where(~F.col("is_header"))
    # one row per file; sent to every task, it leaves the lines where they are
    return data.join(F.broadcast(headers), "file_path", "left")


def unpivot_cells(sheet: DataFrame, parse_label=None) -> DataFrame:
    """Long rows: one per data row and month column, blanks and nulls included.

    Output: file_path, make, model, logo, col, sale_label, cell (and sale_date
    when ``parse_label`` is given).  The label is the header text of that
    column in the row's own file, as written.
    """
    months = month_columns(sheet)
    lines = with_headers(sheet, parse_label).select(
        "file_path",
        F.col(MAKE_COL).alias("make"),
        F.col(MODEL_COL).alias("model"),
        F.col(LOGO_COL).alias("logo"),
        F.array(*[F.lit(c) for c in months]).alias("col"),
        F.coalesce("months", F.array()).alias("header"),
        F.array(*months).alias("cell"),
    )
    # each cell takes its own label along, not the whole header
    cells = lines.select("file_path", "make", "model", "logo", F.inline(F.arrays_zip("col", "header", "cell")))
    extra = ["header.sale_date"] if parse_label is not None else []
    return cells.select("file_path", "make", "model", "logo", "col", "header.sale_label", *extra, "cell")


def filled_cells(sheet: DataFrame) -> Column:
    """Number of non-blank month cells of a row (null and empty text are blank)."""
    flags = [F.when(F.col(c).isNotNull() & (F.col(c) != ""), 1).otherwise(0) for c in month_columns(sheet)]
    total = flags[0]
    for flag in flags[1:]:
        total = total + flag
    return total.cast("int")


def read_csv_records(spark: SparkSession, root: str) -> DataFrame:
    """Records of all CSV files below ``root``: ``file_path, record_no`` (0 is the header) and ``cells``.

    A record ends at a line break outside quotes, so cells keep their commas,
    quotes, backslashes and line breaks.  Every file has the width of its own
    header: missing cells are null, and a record that is wider fails, as its cells
    could not be named.  Empty cells are null and blank lines are skipped.  A
    folder without a CSV file is an error.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.csv").load(root).select("path", "content"))
    if files.select("path").isEmpty():
        raise FileNotFoundError(f"no CSV file below {root}")

    def records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(2**31 - 1)
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                lines = io.TextIOWrapper(pa.BufferReader(content.as_buffer()), encoding="utf-8", newline="")
                filled = (cells for cells in csv.reader(lines) if cells)
                header = next(filled, [])
                numbered = enumerate(chain([header], filled))
                while part := list(islice(numbered, RECORDS_AT_ONCE)):
                    for at, cells in part:
                        if len(cells) > len(header):
                            raise ValueError(f"{path}: record {at} has {len(cells)} cells, its header {len(header)}")
                        cells += [""] * (len(header) - len(cells))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([path] * len(part), pa.string()), pa.array([at for at, _ in part], pa.int64()),
                         pa.array([[cell or None for cell in cells] for _, cells in part], pa.list_(pa.string()))],
                        names=["file_path", "record_no", "cells"])

    return files.mapInArrow(records, "file_path string, record_no long, cells array<string>")


def read_sheet_csv(spark: SparkSession, root: str) -> DataFrame:
    """Read landed sheet CSV files into table form (``file_path, is_header, c001...``), as wide as the widest header."""
    records = read_csv_records(spark, root)
    width = records.where("record_no = 0").agg(F.max(F.size("cells"))).first()[0] or 1
    return records.select("file_path", (F.col("record_no") == 0).alias("is_header"),
                          *[F.get("cells", F.lit(i)).alias(f"c{i + 1:03d}") for i in range(width)])
