"""Text rules of the feeds as Spark column expressions.

Every function here takes and returns a ``Column`` and is built only from
``pyspark.sql.functions``, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits with an optional fraction (or a point
# followed by digits), optional exponent.  Anything else (thousands separators,
# words, NaN, inf, hex) is not a number.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# White space of every kind: Unicode white space (spaces, tabs, line breaks,
# no-break spaces, ...) and the separator controls U+001C-U+001F.
WHITE_SPACE = "".join(map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                                0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))

# English three-letter month abbreviations, January first (compared lower-cased).
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

# The French month spellings the sales sheet rewrites to English, applied as
# case-sensitive substring replacements in this order.  Other French months
# (févr, avr, mai, août, sept, déc) are deliberately left unmapped.
FRENCH_MONTH_FIXES = [("janv", "Jan"), ("mars", "Mar"), ("juin", "Jun"), ("juil", "Jul")]

# Two-digit years from this value up belong to the 1900s (69 -> 1969, 68 -> 2068).
TWO_DIGIT_YEAR_PIVOT = 69


def trim_unicode(col: Column) -> Column:
    """Remove leading and trailing white space of every kind; inner spaces and case stay.

    Only the two ends are looked at, so a long text costs no more for its inner spaces.
    """
    return F.btrim(col, F.lit(WHITE_SPACE))


def fold_case(col: Column) -> Column:
    """The text in the form in which letters that differ only in case are equal (``STRASSE`` and ``straße``).

    A dotless i has no such partner, although it shares its capital with the dotted one.
    """
    parts = F.transform(F.split(col, "ı"), lambda part: F.upper(F.replace(part, F.lit("ẞ"), F.lit("ss"))))
    return F.when(col.isNotNull(), F.array_join(parts, "ı"))


def single_spaced(col: Column) -> Column:
    """The text without outer white space, each inner run of it as one blank."""
    return F.regexp_replace(trim_unicode(col), r"(?U)[\s\x{1C}-\x{1F}]+", " ")


def plain_number(col: Column) -> Column:
    """The text as a double when, trimmed, it is a plain decimal; null otherwise.

    Most cells are bare digits, which take a cheap path; only the rest pay for
    the Unicode trim and the full pattern.
    """
    text = trim_unicode(col)
    return (F.when(col.rlike(r"^[0-9]{1,15}$"), col.cast("double"))
            .when(text.rlike(PLAIN_NUMBER), text.try_cast("double")))


def strict_iso_date(col: Column) -> Column:
    """The text as a date when it is exactly ``yyyy-MM-dd`` and a real calendar day."""
    return F.when(col.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(col, "yyyy-MM-dd"))


def reported_date(col: Column) -> Column:
    """The text as a date when it is a real day written ``yyyy-MM-dd`` or ``dd/MM/yyyy``."""
    other = F.when(col.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(col, "dd/MM/yyyy"))
    return F.coalesce(strict_iso_date(col), other)


def month_label_date(label: Column) -> Column:
    """First day of the month a sheet header such as ``janv-17`` or ``Dec-25`` names.

    ``-`` becomes a space, the French fixes apply, and the result must be an
    English three-letter month (any case), one space and a two-digit year.
    """
    text = F.regexp_replace(label, "-", " ")
    for french, english in FRENCH_MONTH_FIXES:
        text = F.replace(text, F.lit(french), F.lit(english))
    pattern = r"^([A-Za-z]{3}) ([0-9]{2})$"
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]),
                             F.lower(F.regexp_extract(text, pattern, 1)))
    yy = F.regexp_extract(text, pattern, 2).try_cast("int")
    year = F.when(yy >= TWO_DIGIT_YEAR_PIVOT, yy + 1900).otherwise(yy + 2000)
    return F.when(text.rlike(pattern) & (month > 0), F.make_date(year, month.cast("int"), F.lit(1)))


def month_name(date_col: Column) -> Column:
    """English month name padded with blanks on the right to nine characters."""
    return F.rpad(F.date_format(date_col, "MMMM"), 9, " ")


def year_from_path(path: Column) -> Column:
    """Integer value of the first ``year=`` directory of a path; 0 when absent or not an integer."""
    raw = F.regexp_extract(path, r"(?:^|/)year=([^/]*)/", 1)
    return F.coalesce(F.when(raw.rlike(r"^[+-]?[0-9]+$"), raw.try_cast("int")), F.lit(0))


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_day_parts(ts: Column) -> dict[str, Column]:
    """Zero-padded year, month, day and ``YYYYMMDD`` of the UTC day of a timestamp."""
    day = utc_day(ts)
    year = F.lpad(F.year(day).cast("string"), 4, "0")
    month = F.lpad(F.month(day).cast("string"), 2, "0")
    dom = F.lpad(F.dayofmonth(day).cast("string"), 2, "0")
    return {"year": year, "month": month, "day": dom, "date_str": F.concat(year, month, dom)}
