"""Reports compared with previous ones, and browsing a day, on rows made up for the tests and against SQL."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import holding, holdings_df
from conftest import assert_same_rows
from holdwise.plans import account_reports, browse

MAY, JUNE, JULY = dt.date(2025, 5, 30), dt.date(2025, 6, 30), dt.date(2025, 7, 31)


@pytest.fixture()
def three_reports(spark, folder):
    def row(isin, day, units, value):
        return holding(isin, day, "P7", units=units, mv_account=value)

    rows = [row("A", MAY, 10.0, 100.0), row("B", MAY, 5.0, 50.0), row("C", MAY, 0.0, 7.0),
            row("A", JUNE, 12.0, 132.0), row("C", JUNE, 1.0, 9.0), row("D", JUNE, 1.0, float("nan")),
            row("B", JULY, 5.0, 40.0)]
    holdings_df(spark, rows).write.parquet(f"{folder}/holdings.parquet")
    return folder


def test_coverage_counts_against_the_previous_report(spark, three_reports):
    found = {r.report_date: tuple(r)[2:] for r in account_reports.account_coverage(spark, three_reports).collect()}
    assert found == {MAY: (None, 3, 3, 0, 0), JUNE: (MAY, 3, 1, 1, 2), JULY: (JUNE, 1, 1, 3, 0)}


def test_drivers_add_up_to_the_change(spark, three_reports):
    found = {r.report_date: tuple(r)[2:] for r in account_reports.value_change_drivers(spark, three_reports).collect()}
    assert found == {JUNE: (MAY, 157.0, 141.0, 0.0, -50.0, 20.0, 12.0, 2.0),
                     JULY: (JUNE, 141.0, 40.0, 40.0, -141.0, 0.0, 0.0, 0.0)}


def test_browse_orders_missing_values_and_numbers_pages(spark):
    rows = [holding(f"N{i:02d}", MAY, "P1", units=float(i)) for i in range(25)]
    rows += [holding("NX", MAY, "P1", units=float("nan")), holding("NY", MAY, "P1", units=None)]
    df = holdings_df(spark, rows)
    placed = {r.isin: (r.pos, r.page) for r in browse.browse(df, order=[("units", True)]).collect()}
    assert placed["N24"] == (1, 1) and placed["N04"] == (21, 2) and placed["NX"] == (26, 2) and placed["NY"] == (27, 2)
    few = browse.browse(df, [browse.contains("target_name", "NAME n1"), browse.above("units", 17)], [("units", False)])
    assert [r.isin for r in few.orderBy("pos").collect()] == ["N18", "N19"]
    assert browse.browse(df, [browse.blank("units")]).count() == 2
    assert browse.browse(df, [F.lit(False)]).count() == 0


@pytest.mark.parametrize("query, statement", [
    (account_reports.account_coverage, account_reports.ACCOUNT_COVERAGE_SQL),
    (account_reports.value_change_drivers, account_reports.VALUE_CHANGE_DRIVERS_SQL),
    (browse.browse_day, browse.BROWSE_DAY_SQL)])
def test_same_rows_as_the_statement(spark, root, query, statement):
    assert_same_rows(query(spark, root), root, statement)
