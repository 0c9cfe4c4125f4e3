"""Text rules on small hand-made rows, odd cases included."""

import datetime as dt

from pyspark.sql import functions as F

from torquebay.functions.rules import (
    month_label_date,
    month_name,
    plain_number,
    strict_iso_date,
    trim_unicode,
    utc_day_parts,
    year_from_path,
)


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_plain_number(spark):
    values = ["12", " 8 ", "2.6", "-3", "+4.", ".5", "1e3", "1,204", "N/A", "x", "-", "NaN", "inf",
              "0x1A", "12d", "", None, "tbd", "1E-2"]
    got = _one(spark, plain_number, values)
    assert got == [12.0, 8.0, 2.6, -3.0, 4.0, 0.5, 1000.0, None, None, None, None, None, None,
                   None, None, None, None, None, 0.01]


def test_strict_iso_date(spark):
    values = ["2019-01-01", "2019-02-30", "2020", "", " 2019-01-01", "2019/01/01", "2020-02-29", None]
    got = _one(spark, strict_iso_date, values)
    assert got == [dt.date(2019, 1, 1), None, None, None, None, None, dt.date(2020, 2, 29), None]


def test_month_label(spark):
    values = ["janv-17", "févr-17", "mars-18", "avr-18", "mai-17", "juin-17", "juil-99", "août-17",
              "sept-17", "oct-18", "nov-17", "déc-18", "Dec-25", "JAN-20", "January-20", "Jan-2020", None, "juil-68"]
    got = _one(spark, month_label_date, values)
    assert got == [dt.date(2017, 1, 1), None, dt.date(2018, 3, 1), None, None, dt.date(2017, 6, 1),
                   dt.date(1999, 7, 1), None, None, dt.date(2018, 10, 1), dt.date(2017, 11, 1), None,
                   dt.date(2025, 12, 1), dt.date(2020, 1, 1), None, None, None, dt.date(2068, 7, 1)]


def test_trim_unicode_is_idempotent(spark):
    values = [" Acme\t", " Zeta ", "in ner", "\x1cX\x1f", "\n", None, "Ünï"]
    got = _one(spark, trim_unicode, values)
    assert got == ["Acme", "Zeta", "in ner", "X", "", None, "Ünï"]
    twice = _one(spark, lambda c: trim_unicode(trim_unicode(c)), values)
    assert twice == got


def test_year_from_path(spark):
    values = ["raw/recalls/year=2025/month=09/day=20/a.json", "raw/recalls/a.json",
              "raw/recalls/year=unknown/a.json", "raw/year=/a.json", "x/year=2024/year=2023/f.json",
              "raw/recalls/year=2025.json"]
    assert _one(spark, year_from_path, values) == [2025, 0, 0, 0, 2024, 0]


def test_month_name_padding(spark):
    got = _one(spark, month_name, [dt.date(2020, 5, 1), dt.date(2020, 9, 1)], "v date")
    assert got == ["May      ", "September"]


def test_utc_parts_ignore_session_zone(spark):
    ts = dt.datetime(2026, 1, 31, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        parts = utc_day_parts(F.col("t"))
        row = df.select(*[parts[k].alias(k) for k in ("year", "month", "day", "date_str")]).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert tuple(row) == ("2026", "01", "31", "20260131")


def test_trim_looks_at_the_ends_only(spark):
    spaces = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0       　"
    df = spark.createDataFrame([(spaces + "a" + spaces + "​" + spaces,)], "v string").select(trim_unicode(F.col("v")))
    assert df.first()[0] == "a" + spaces + "​"
    assert "regexp" not in df._jdf.queryExecution().analyzed().toString()
