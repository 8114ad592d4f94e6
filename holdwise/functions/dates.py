"""Report date parsing and calendar helpers as column expressions.

Report dates come as ``yyyy/M/d``, ``yyyy-M-d``, ``yyyyMMdd`` or in the ROC
calendar (``115-07-08`` = 2026-07-08, year + 1911). Every format is guarded
by a whole-text pattern and parsed with ``try_to_date`` so impossible dates
give null instead of failing under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdwise.functions.text import _col, ustrip

FULLWIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"

SLASH_DATE = r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$"
DASH_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
COMPACT_DATE = r"^[0-9]{8}$"
ROC_DATE = r"^([0-9]{1,3})[-/]([0-9]+)[-/]([0-9]+)$"
ROC_DATE_SHORT = r"^([0-9]{1,3})[-/]([0-9]{1,2})[-/]([0-9]{1,2})$"
ROC_YEAR_OFFSET = 1911


def date_text(c: Column | str) -> Column:
    """Trimmed date text with full-width digits turned into ASCII."""
    return F.translate(ustrip(c), FULLWIDTH_DIGITS, ASCII_DIGITS)


def _ymd_date(year: Column, month: Column, day: Column) -> Column:
    text = F.format_string("%04d-%02d-%02d", year, month, day)
    return F.try_to_date(text, "yyyy-MM-dd")


def roc_to_date(t: Column, pattern: str = ROC_DATE) -> Column:
    """ROC calendar text (already trimmed) -> date, else null."""
    year = F.regexp_extract(t, pattern, 1).try_cast("int") + F.lit(ROC_YEAR_OFFSET)
    month = F.regexp_extract(t, pattern, 2).try_cast("int")
    day = F.regexp_extract(t, pattern, 3).try_cast("int")
    ok = t.rlike(pattern) & month.between(1, 12) & day.between(1, 31)
    return F.when(ok, _ymd_date(year, month, day))


def parse_roc_date(c: Column | str) -> Column:
    """Strict ROC form: three parts by '-' or '/', month and day of one or two digits."""
    return roc_to_date(ustrip(c), ROC_DATE_SHORT)


def parse_report_date(c: Column | str) -> Column:
    """Report date text in western or ROC calendar form -> date, else null."""
    t = date_text(c)
    return F.coalesce(
        F.when(t.rlike(SLASH_DATE), F.try_to_date(t, "yyyy/M/d")),
        F.when(t.rlike(DASH_DATE), F.try_to_date(t, "yyyy-M-d")),
        F.when(t.rlike(COMPACT_DATE), F.try_to_date(t, "yyyyMMdd")),
        roc_to_date(t),
    )


def previous_weekday(c: Column | str) -> Column:
    """Latest Monday-to-Friday date strictly before the given date."""
    d = _col(c)
    dow = F.dayofweek(d)  # 1 = Sunday ... 7 = Saturday
    return F.date_sub(d, F.when(dow == 2, 3).when(dow == 1, 2).otherwise(1))


def iso_weekday(c: Column | str) -> Column:
    """ISO day of week, 1 = Monday ... 7 = Sunday."""
    return F.weekday(_col(c)) + F.lit(1)


def display_date(c: Column | str) -> Column:
    """yyyy/MM/dd, or an em dash when there is no date."""
    return F.coalesce(F.date_format(_col(c), "yyyy/MM/dd"), F.lit("—"))
