"""Column functions: text cleanup, report numbers, report dates, labels."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from holdwise.functions import (clean_text, display_date, layout_label, parse_number,
                                parse_report_date, parse_roc_date, previous_weekday,
                                shorten_label, to_bigint, total_text)


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")


def apply(spark, fn, values, dtype="string"):
    df = one_column(spark, values, dtype)
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_clean_text_trims_unicode_white_space(spark):
    values = [" A001 ", "　Alpha Fund　", " x\t", "", "   ", None, "a  b", "Ａ"]
    assert apply(spark, clean_text, values) == ["A001", "Alpha Fund", "x", None, None, None,
                                                "a  b", "Ａ"]


def test_clean_text_is_idempotent(spark):
    values = [" 　 a  ", "　", "b", None]
    once = apply(spark, clean_text, values)
    assert apply(spark, clean_text, once) == once


@pytest.mark.parametrize("text,value", [
    ("1,200", 1200.0), ("12.5%", 12.5), ("12.5％", 12.5), ("(1,234.00)", -1234.0),
    ("（5）", -5.0), (" 4 5 ", 45.0), ("1e3", 1000.0), (".5", 0.5), ("-3", -3.0),
    ("+2.", 2.0), ("　3,000　", 3000.0),
    ("abc", None), ("0x1p3", None), ("1.5d", None), ("inf", None), ("nan", None),
    ("12a", None), ("", None), (None, None), ("((1))", None), ("1,2,3", 123.0),
])
def test_parse_number(spark, text, value):
    assert apply(spark, parse_number, [text]) == [value]


def test_to_bigint_truncates_toward_zero(spark):
    assert apply(spark, to_bigint, [2.7, -2.7, 1e30, None, 45223366556666.0], "double") == [
        2, -2, None, None, 45223366556666]


@pytest.mark.parametrize("text,day", [
    ("2025/02/03", dt.date(2025, 2, 3)), ("20250203", dt.date(2025, 2, 3)),
    ("2025-2-3", dt.date(2025, 2, 3)), ("115-07-08", dt.date(2026, 7, 8)),
    ("115/7/8", dt.date(2026, 7, 8)), ("115-7/8", dt.date(2026, 7, 8)),
    ("２０２５/02/03", dt.date(2025, 2, 3)), (" 2025/02/03　", dt.date(2025, 2, 3)),
    ("2025/2/30", None), ("03-02-2025", None), ("2025123", None),
    ("2025-02-03 00:00:00", None), ("", None), (None, None), ("abc", None),
])
def test_parse_report_date(spark, text, day):
    assert apply(spark, parse_report_date, [text]) == [day]


def test_parse_roc_date(spark):
    values = ["115-07-08", "115/7/8", "99-1-2", "1150-07-08", "115-13-01", "115-02-30", "x"]
    assert apply(spark, parse_roc_date, values) == [
        dt.date(2026, 7, 8), dt.date(2026, 7, 8), dt.date(2010, 1, 2), None, None, None, None]


def test_previous_weekday(spark):
    days = [dt.date(2026, 7, 30), dt.date(2026, 8, 3), dt.date(2026, 8, 2), dt.date(2026, 8, 1)]
    assert apply(spark, previous_weekday, days, "date") == [
        dt.date(2026, 7, 29), dt.date(2026, 7, 31), dt.date(2026, 7, 31), dt.date(2026, 7, 31)]


def test_shorten_label_counts_code_points(spark):
    short = "基" * 48
    long = "基" * 49
    assert apply(spark, shorten_label, [short, long, None]) == [short, "基" * 45 + "…", None]


def test_display_date_and_layout_label(spark):
    assert apply(spark, display_date, [dt.date(2025, 2, 3), None], "date") == ["2025/02/03", "—"]
    assert apply(spark, layout_label, ["cathay", "ctbc", "other", None]) == [
        "國泰世華", "中信", "無法辨識", "無法辨識"]


def test_total_text_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1234.5,), (2.005,), (0.0,)], "v double")
    got = [r[0] for r in df.select(total_text(F.col("v"), 2)).collect()]
    assert got[0] == "總計 1,234.50"
    assert got[2] == "總計 0.00"


def test_data_url_payloads(spark):
    from holdwise.functions.payload import payload_bytes, payload_error
    values = ["data:application/octet-stream;base64,SGVsbG8=", "data:x;base64,SGVsbG8", "no comma",
              "data:x;base64,@@@@", "data:x;base64,", None]
    df = one_column(spark, values)
    got = [(None if r[0] is None else bytes(r[0]), r[1]) for r in
           df.orderBy("i").select(payload_bytes("v"), payload_error("v")).collect()]
    assert got == [(b"Hello", None), (None, "invalid upload"), (None, "invalid upload"),
                   (None, "invalid upload"), (b"", None), (None, "invalid upload")]


def test_find_isin_column():
    from holdwise.functions.payload import find_isin_column
    assert find_isin_column(["ISIN CODE", "Isin", "name"]) == "Isin"
    assert find_isin_column(["x", "ISIN CODE"]) == "ISIN CODE"
    assert find_isin_column(["a_isin_b", "I-S-I-N", "[ISIN]"]) == "[ISIN]"
    with pytest.raises(ValueError):
        find_isin_column(["name", "code"])
