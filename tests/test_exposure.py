"""Class splits, combined ownership and monthly prices, on rows made up for the tests and against SQL."""

import datetime as dt

import pytest

from builders import holding, holdings_df
from conftest import assert_same_rows
from holdwise.plans import exposure


def day(month: int, number: int = 15) -> dt.date:
    return dt.date(2025, month, number)


def stored(spark, folder, rows):
    holdings_df(spark, rows).write.parquet(f"{folder}/holdings.parquet")
    return folder


def test_rows_without_a_class_take_the_newest_one(spark, folder):
    rows = [holding("A", day(1), "P1", cls=" ", mv_account=30.0), holding("A ", day(4), "P2", cls="bond ", mv_account=None),
            holding("B", day(1), "P1", cls="equity", mv_account=10.0), holding("C", day(1), "P1", mv_account=float("nan"))]
    found = {(r.account_code, r.class_type): (r.value, r.positions, r.share)
             for r in exposure.class_allocation(spark, stored(spark, folder, rows)).collect()}
    assert found == {("P1", "bond"): (30.0, 1, 0.75), ("P1", "equity"): (10.0, 1, 0.25)}


def test_ownership_lasts_until_the_next_report(spark, folder):
    rows = [holding("A", day(1), "P1", asset_ratio=1.5), holding("A", day(2), "P2", asset_ratio=0.1),
            holding("A", day(3), "P3", asset_ratio=float("inf")), holding("B", day(4), "P1"), holding("B", day(5), "P2"),
            holding("B", day(6), "P3")]
    found = exposure.combined_ownership(spark, stored(spark, folder, rows)).where("isin = 'A'").orderBy("report_date").collect()
    assert [tuple(r)[1:] for r in found] == [
        (day(1), 1, 1.5, day(1)), (day(2), 2, 1.6, day(1)), (day(3), 3, 1.6, day(1)),
        (day(4), 2, 0.1, day(2)), (day(5), 1, 0.0, day(3)), (day(6), 0, 0.0, None)]


def test_returns_skip_months_without_prices(spark, folder):
    rows = [holding("A", day(1, 2), "P1", nav=20.0), holding("A", day(1), "P1", nav=10.0), holding("A", day(1), "P2", nav=99.0),
            holding("A", day(1), "P3", nav=10.0), holding("A", day(2), "P1", nav=None), holding("A", day(3), "P1", nav=15.0),
            holding("Z", day(1), "P1", nav=0.0), holding("Z", day(2), "P1", nav=5.0)]
    found = exposure.instrument_returns(spark, stored(spark, folder, rows)).orderBy("isin", "month").collect()
    assert [tuple(r) for r in found] == [
        ("A", day(1, 1), day(1), 10.0, None, -0.5), ("A", day(3, 1), day(3), 15.0, 0.5, -0.25),
        ("Z", day(1, 1), day(1), 0.0, None, None), ("Z", day(2, 1), day(2), 5.0, None, 0.0)]


@pytest.mark.parametrize("query, statement", [
    (exposure.class_allocation, exposure.CLASS_ALLOCATION_SQL),
    (exposure.combined_ownership, exposure.COMBINED_OWNERSHIP_SQL),
    (exposure.instrument_returns, exposure.INSTRUMENT_RETURNS_SQL)])
def test_same_rows_as_the_statement(spark, root, query, statement):
    assert_same_rows(query(spark, root), root, statement)
