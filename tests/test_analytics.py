"""Trends, distributions, selectors and control resolution on small made-up holdings."""

import datetime as dt
import re
from collections import Counter, defaultdict

from holdwise.operators import analytics as A
from holdwise.schema import METRICS, MODE_COLUMNS

D1, D2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
SCHEMA = ("report_date date, account_name string, target_name string, units double, "
          "mv_account double, mv_target double, nav double, issue_size long, nav_ratio double, "
          "asset_ratio double")


def frame(spark, rows):
    full = [(d, a, t, u, ma, mt, n, i, None, None) for d, a, t, u, ma, mt, n, i in rows]
    return spark.createDataFrame(full, SCHEMA)


def series(df):
    out = {}
    for r in df.orderBy("report_date").collect():
        out.setdefault(r.series, []).append(r.value)
    return out


def test_trend_sum_components_and_total(spark):
    df = frame(spark, [(D1, "Alpha", "T", None, None, 10.0, None, None),
                       (D1, "Beta", "T", None, None, 20.0, None, None),
                       (D2, "Alpha", "T", None, None, 15.0, None, None),
                       (D2, None, "T", None, None, 1.0, None, None),
                       (D2, "Gamma", "T", None, None, None, None, None)])
    got = series(A.trend(df, "target", "T", "mv_target"))
    assert got == {"Alpha": [10.0, 15.0], "Beta": [20.0], "總計": [30.0, 16.0]}


def test_trend_mode_ties_to_smallest(spark):
    rows = [(D1, "Alpha", "T", None, None, None, v, None) for v in (10.0, 14.0)]
    rows += [(D1, "Beta", "T", None, None, None, v, None) for v in (14.0, 14.0)]
    rows += [(D2, "Alpha", "T", None, None, None, 20.0, None), (D2, "Beta", "T", None, None, None, 22.0, None)]
    got = series(A.trend(frame(spark, rows), "target", "T", "nav"))
    assert got == {"Alpha": [10.0, 20.0], "Beta": [14.0, 22.0],
                   "眾數（所有專戶資料；並列時取最小值）": [14.0, 20.0]}


def test_unknown_mode_or_metric_gives_nothing(spark):
    df = frame(spark, [(D1, "Alpha", "T", 1.0, 1.0, 1.0, 1.0, 1)])
    assert A.trend(df, "bogus", "T", "nav").count() == 0
    assert A.trend(df, "account", "Alpha", "nav").count() == 0


def test_distribution_positive_groups_and_totals(spark):
    df = frame(spark, [(D1, "Alpha", "Fund A", 10.0, 100.0, 120.0, None, None),
                       (D1, "Beta", "Fund A", 30.0, 300.0, 360.0, None, None),
                       (D1, "Alpha", "Fund B", 5.0, 50.0, 60.0, None, None),
                       (D1, "Delta", "Fund A", 1.0, -5.0, -7.0, None, None)])
    fund = A.distribution(df, "target", "Fund A", "mv_target", D1)
    got = sorted((r.rank, r.account_name, r.value) for r in fund.collect())
    assert got == [(1, "Beta", 360.0), (2, "Alpha", 120.0)]
    assert sum(r.value for r in fund.collect()) == 480.0
    alpha = A.distribution(df, "account", "Alpha", "units", D1)
    assert sum(r.value for r in alpha.collect()) == 15.0
    shares = A.with_share(alpha).collect()
    assert abs(sum(r.share for r in shares) - 1.0) < 1e-12
    assert A.distribution(df, "account", "Alpha", "nav", D1).count() == 0


def test_reversed_range_is_swapped(spark):
    assert A.normalize_range(dt.date(2025, 2, 1), dt.date(2025, 1, 1)) == (
        dt.date(2025, 1, 1), dt.date(2025, 2, 1))
    df = frame(spark, [(D1, "A", "T", 1.0, 1.0, 1.0, 1.0, 1), (D2, "A", "T", 1.0, 1.0, 1.0, 1.0, 1),
                       (None, "A", "T", 1.0, 1.0, 1.0, 1.0, 1)])
    assert A.date_range_filter(df, D2, D1).count() == 2
    assert A.date_range_filter(df, None, D1).count() == 1
    assert A.date_range_filter(df, None, None).count() == 3


def test_selector_options_and_stale_controls(spark):
    df = frame(spark, [(D1, " Alpha ", "T1", 1.0, 1.0, 1.0, 1.0, 1),
                       (D2, "Beta", "T2", 1.0, 1.0, 1.0, 1.0, 1),
                       (D2, "　", None, 1.0, 1.0, 1.0, 1.0, 1)])
    options = A.selector_options(df)
    got = sorted((r.mode, r.rank, r.value) for r in options.collect())
    assert got == [("account", 1, "Alpha"), ("account", 2, "Beta"), ("target", 1, "T1"),
                   ("target", 2, "T2")]
    scoped = A.selector_options(df, D2, D2)
    assert sorted((r.mode, r.value) for r in scoped.collect()) == [("account", "Beta"), ("target", "T2")]
    requests = spark.createDataFrame(
        [(1, "target", "gone", "nav"), (2, "bogus", None, None), (3, "account", "Beta", "nav"),
         (4, "account", "Beta", "units")], "request_id int, mode string, selection string, metric string")
    got = sorted(tuple(r) for r in A.resolve_requests(requests, options).collect())
    assert got == [(1, "target", "T1", "nav"), (2, "target", "T1", "mv_target"),
                   (3, "account", "Beta", "mv_account"), (4, "account", "Beta", "units")]


def test_page_positions(spark):
    from pyspark.sql import functions as F
    df = spark.range(1, 46).withColumnRenamed("id", "v")
    page = A.page(df, [F.desc("v")], 2, 20).orderBy("pos").collect()
    assert [r.pos for r in page] == list(range(21, 41))
    assert page[0].v == 25
    assert A.page(df, [F.desc("v")], 3, 20).count() == 5


def test_all_trends_match_a_count_by_hand(spark):
    rows = [(D1, "A", "T", 1.0, 2.0, None, 5.0, 7), (D1, "B", "T", 2.0, None, None, 5.0, 8), (D1, "C", "T", None, 4.0, None, 4.0, 8),
            (D1, "A", "T", 1.0, 2.0, None, 4.0, None), (D2, "A", "T", None, None, None, None, None), (D2, None, "U", 3.0, 1.0, 9.0, 0.5, 2),
            (D2, "A", None, 4.0, 1.0, 9.0, 0.5, 2), (None, "A", "", 4.0, 1.0, 9.0, 0.5, 2)]
    df = frame(spark, rows)
    values = defaultdict(list)
    for r in df.collect():
        for mode, metrics in METRICS.items():
            for metric in metrics:
                if r[MODE_COLUMNS[mode][0]] is not None and r[metric] is not None:
                    values[mode, r[MODE_COLUMNS[mode][0]], metric, r.report_date].append(float(r[metric]))
    want = {k: sum(v) if METRICS[k[0]][k[2]] == "sum" else min(v, key=lambda x: (-Counter(v)[x], x)) for k, v in values.items()}
    got = A.all_trends(df).collect()
    assert {(r.mode, r.selection, r.metric, r.report_date): r.value for r in got} == want and len(got) == len(want)


def test_all_trends_are_combined_before_rows_move(spark):
    plan = A.all_trends(frame(spark, [(D1, "A", "T", 1.0, 1.0, 1.0, 1.0, 1)]))._jdf.queryExecution().executedPlan().toString()
    moves = re.findall(r"Exchange (.*)", plan)
    assert moves and not any("metric" in m for m in moves)
