"""Column expressions for the text rules shared by the feeds (all JVM-side)."""

from torquebay.functions.rules import (
    FRENCH_MONTH_FIXES,
    MONTH_ABBREVIATIONS,
    PLAIN_NUMBER,
    month_label_date,
    month_name,
    plain_number,
    strict_iso_date,
    trim_unicode,
    utc_day,
    utc_day_parts,
    year_from_path,
)

__all__ = [
    "FRENCH_MONTH_FIXES",
    "MONTH_ABBREVIATIONS",
    "PLAIN_NUMBER",
    "month_label_date",
    "month_name",
    "plain_number",
    "strict_iso_date",
    "trim_unicode",
    "utc_day",
    "utc_day_parts",
    "year_from_path",
]
