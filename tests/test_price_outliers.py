"""Stray prices on rows made up for the test, and against the query's SQL statement."""

import datetime as dt

from builders import holding, holdings_df
from conftest import assert_same_rows
from holdwise.plans import quality

DAY = dt.date(2025, 5, 6)


def test_stray_prices_are_listed_with_the_usual_one(spark, folder):
    rows = [holding("X1", DAY, "P", nav=20.0), holding("X1", DAY, "Q", nav=20.0), holding("X1", DAY, "R", nav=21.0),
            holding("X1", DAY, "S", nav=20.05), holding("X1", DAY, "T", nav=float("nan")),
            holding("X2", DAY, "P", nav=3.0), holding("X2", DAY, "Q", nav=0.0), holding("X3", DAY, "P", nav=4.0)]
    holdings_df(spark, rows).write.parquet(f"{folder}/holdings.parquet")
    found = {(r.isin, r.account_code): tuple(r)[4:] for r in quality.price_outliers(spark, folder).collect()}
    assert found == {("X1", "R"): (20.0, 0.05, 2, 4), ("X2", "P"): (0.0, None, 1, 2)}


def test_same_rows_as_the_statement(spark, root):
    assert_same_rows(quality.price_outliers(spark, root), root, quality.PRICE_OUTLIERS_SQL)
