"""Landing exact files and fetching series, on rows made up for the tests."""

import datetime as dt
import json
from pathlib import Path

import pytest

from torquebay.plans import feeds
from torquebay.sources.sheet import read_csv_records

UTC = dt.timezone.utc
CELLS = ['a, "b"', "back\\slash", "two\r\nlines\n", " outer blanks ", "Ëmima", "N/A", '"', "'", "x\ty", "7"]


def landed_files(folder):
    return {str(p.relative_to(folder)) for p in Path(folder).rglob("*") if p.is_file() and p.suffix != ".crc"}


def test_sheets_of_different_widths(spark, tmp_path):
    (tmp_path / "narrow.csv").write_text("Make,Model\nA,B\n\nC\n")
    (tmp_path / "wide.csv").write_text('Make,Model,"Jan\n19",Feb-19\r\nA,"B ""x""",1,2\r\n')
    got = {(Path(r["file_path"]).name, r["record_no"]): r["cells"] for r in read_csv_records(spark, str(tmp_path)).collect()}
    assert got == {("narrow.csv", 0): ["Make", "Model"], ("narrow.csv", 1): ["A", "B"], ("narrow.csv", 2): ["C", None],
                   ("wide.csv", 0): ["Make", "Model", "Jan\n19", "Feb-19"], ("wide.csv", 1): ["A", 'B "x"', "1", "2"]}
    (tmp_path / "empty").mkdir()
    with pytest.raises(FileNotFoundError):
        read_csv_records(spark, str(tmp_path / "empty"))


def test_macro_job_writes_one_file_per_partition(spark, tmp_path):
    observed = [{"date": f"{year}-0{month}-01", "value": "1", "note": None} for year in (2024, 2025) for month in (1, 2)]
    day = dt.date(2026, 1, 1)
    snapshots = spark.createDataFrame([(f"{s}.json", s, day, observed) for s in ("A", "B/C")],
                                      "file_path string, series_id string, snapshot_date date, "
                                      "observations array<struct<date:string,value:string,note:string>>")
    for _ in range(2):  # a rerun replaces its files
        feeds.macro_transform(feeds.Run(spark, str(tmp_path), dt.datetime(2026, 1, 2)), snapshots)
    files = sorted(str(p.relative_to(tmp_path / "cleaned/macro")) for p in tmp_path.glob("cleaned/macro/**/*.parquet"))
    assert files == [f"series_id={s}/year={y}/rows.parquet" for s in ("A", "B%2FC") for y in (2024, 2025)]
    rows = spark.read.schema("series_id string, observation_date date, value double, year int, month int") \
        .parquet(str(tmp_path / "cleaned/macro"))
    assert {(r["series_id"], r["observation_date"]) for r in rows.collect()} == {
        (s, dt.date(y, m, 1)) for s in ("A", "B/C") for y in (2024, 2025) for m in (1, 2)}
