"""Column expressions used across the library (all JVM-side, no UDFs)."""

from holdwise.functions.dates import (display_date, iso_weekday, parse_report_date,
                                      parse_roc_date, previous_weekday)
from holdwise.functions.labels import layout_label, shorten_label, total_text
from holdwise.functions.numbers import finite_or_null, parse_number, to_bigint
from holdwise.functions.text import clean_text, is_blank, key_text, strip_label, ustrip

__all__ = [
    "clean_text", "display_date", "finite_or_null", "is_blank", "iso_weekday", "key_text",
    "layout_label", "parse_number", "parse_report_date", "parse_roc_date",
    "previous_weekday", "shorten_label", "strip_label", "to_bigint", "total_text", "ustrip",
]
