"""Multi-day trend queries over the stored holdings.

Each query picks its default selection (the busiest account or instrument)
with one small aggregate, then runs the trend as plain aggregations whose
selection and date predicates reach the parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.operators.analytics import (date_range_filter, metric_matrix, mode_by, reduce_by,
                                          resolve_requests, selected_rows, selector_options, trend)
from holdwise.plans.common import (BUSIEST_ACCOUNT_SQL, BUSIEST_TARGET_SQL, busiest_account,
                                   busiest_target, holdings, sql_trim)


def history_trend(spark: SparkSession, root: str) -> DataFrame:
    """The busiest account's daily market value per held instrument plus the daily total."""
    h = holdings(spark, root)
    return trend(h, "account", busiest_account(h), "mv_account")


HISTORY_TREND_SQL = f"""
with r as (select * from holdings
           where account_name = {BUSIEST_ACCOUNT_SQL} and mv_account is not null)
select report_date, target_name as series, false as is_summary, sum(mv_account) as value
from r where target_name is not null group by report_date, target_name
union all
select report_date, '總計' as series, true as is_summary, sum(mv_account) as value
from r group by report_date
"""


def target_history_trend(spark: SparkSession, root: str) -> DataFrame:
    """The busiest instrument's daily most frequent NAV overall and per account."""
    h = holdings(spark, root)
    return trend(h, "target", busiest_target(h), "nav")


def _mode_sql(source: str, keys: str, value: str) -> str:
    return f"""(select {keys}, {value} as value, n from (
      select {keys}, {value}, count(*) as n,
             row_number() over (partition by {keys} order by count(*) desc, {value}) as rk
      from {source} group by {keys}, {value}) where rk = 1)"""


TARGET_HISTORY_TREND_SQL = f"""
with r as (select * from holdings where target_name = {BUSIEST_TARGET_SQL} and nav is not null),
s as {_mode_sql('r', 'report_date', 'nav')},
c as {_mode_sql('(select * from r where account_name is not null)', 'report_date, account_name', 'nav')}
select report_date, account_name as series, false as is_summary, value from c
union all
select report_date, '眾數（所有專戶資料；並列時取最小值）', true, value from s
"""


def history_summary_sum(spark: SparkSession, root: str) -> DataFrame:
    """Daily total units of the busiest account."""
    h = holdings(spark, root)
    rows = selected_rows(h, "account", busiest_account(h), "units")
    return reduce_by(rows, ["report_date"], "units", "sum")


HISTORY_SUMMARY_SUM_SQL = f"""
select report_date, sum(units) as value from holdings
where account_name = {BUSIEST_ACCOUNT_SQL} and units is not null group by report_date
"""


def history_summary_mode(spark: SparkSession, root: str) -> DataFrame:
    """Daily most frequent NAV of the busiest instrument (ties to the smallest) and its count."""
    h = holdings(spark, root)
    rows = selected_rows(h, "target", busiest_target(h), "nav")
    return mode_by(rows, ["report_date"], "nav")


HISTORY_SUMMARY_MODE_SQL = f"""
select report_date, value, n from
{_mode_sql(f'(select * from holdings where target_name = {BUSIEST_TARGET_SQL} and nav is not null)',
           'report_date', 'nav')}
"""


def history_components_sum(spark: SparkSession, root: str) -> DataFrame:
    """Daily market value per instrument held by the busiest account."""
    h = holdings(spark, root)
    rows = selected_rows(h, "account", busiest_account(h), "mv_account")
    rows = rows.where(F.col("target_name").isNotNull())
    return reduce_by(rows, ["report_date", "target_name"], "mv_account", "sum")


HISTORY_COMPONENTS_SUM_SQL = f"""
select report_date, target_name, sum(mv_account) as value from holdings
where account_name = {BUSIEST_ACCOUNT_SQL} and mv_account is not null and target_name is not null
group by report_date, target_name
"""


def history_components_mode(spark: SparkSession, root: str) -> DataFrame:
    """Per-account daily most frequent issue size of the busiest instrument."""
    h = holdings(spark, root)
    rows = selected_rows(h, "target", busiest_target(h), "issue_size")
    rows = rows.where(F.col("account_name").isNotNull())
    return reduce_by(rows, ["report_date", "account_name"], "issue_size", "mode")


HISTORY_COMPONENTS_MODE_SQL = f"""
select report_date, account_name, cast(value as double) as value from
{_mode_sql(f'(select * from holdings where target_name = {BUSIEST_TARGET_SQL} and issue_size is not null and account_name is not null)',
           'report_date, account_name', 'issue_size')}
"""

RANGE_START = dt.date(2026, 3, 31)
RANGE_END = dt.date(2025, 10, 1)


def history_date_range(spark: SparkSession, root: str,
                       start: dt.date | None = RANGE_START,
                       end: dt.date | None = RANGE_END) -> DataFrame:
    """Rows and distinct accounts per date inside an inclusive (possibly reversed) range."""
    h = date_range_filter(holdings(spark, root), start, end)
    return h.groupBy("report_date").agg(F.count(F.lit(1)).alias("rows"),
                                        F.countDistinct("account_code").alias("accounts"))


HISTORY_DATE_RANGE_SQL = """
select report_date, count(*) as rows, count(distinct account_code) as accounts from holdings
where report_date between date '2025-10-01' and date '2026-03-31' group by report_date
"""


def history_metric_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Summary series of every registered metric of both modes."""
    h = holdings(spark, root)
    return metric_matrix(h, {"target": busiest_target(h), "account": busiest_account(h)})


def _matrix_sql() -> str:
    from holdwise.schema import METRICS
    parts = []
    for mode, metrics in METRICS.items():
        sel, col = ("target_name", BUSIEST_TARGET_SQL) if mode == "target" else (
            "account_name", BUSIEST_ACCOUNT_SQL)
        for metric, red in metrics.items():
            src = f"(select * from holdings where {sel} = {col} and {metric} is not null)"
            if red == "sum":
                parts.append(f"select '{mode}' as mode, '{metric}' as metric, report_date, "
                             f"cast(sum({metric}) as double) as value from {src} group by report_date")
            else:
                parts.append(f"select '{mode}', '{metric}', report_date, cast(value as double) "
                             f"from {_mode_sql(src, 'report_date', metric)}")
    return "\nunion all\n".join(parts)


HISTORY_METRIC_MATRIX_SQL = _matrix_sql()


def selector_options_query(spark: SparkSession, root: str) -> DataFrame:
    """Distinct trimmed instrument and account names per mode, ranked by code point."""
    return selector_options(holdings(spark, root))


SELECTOR_OPTIONS_SQL = f"""
with v as (
  select 'target' as mode, nullif({sql_trim('target_name')}, '') as value from holdings
  union select 'account', nullif({sql_trim('account_name')}, '') from holdings)
select mode, value, cast(row_number() over (partition by mode order by value) as integer) as rank
from (select distinct mode, value from v where value is not null)
"""

# Control requests resolved by resolve_selection: (request_id, mode, selection, metric).
# The selection of request 3 and 4 is the busiest account, filled in at run time.
RESOLVE_REQUESTS = [(1, "target", "no such fund", "nav"), (2, "bogus", None, None),
                    (3, "account", None, "nav"), (4, "account", None, "units")]


def resolve_selection(spark: SparkSession, root: str) -> DataFrame:
    """Resolve stale or invalid chart controls against the current options."""
    h = holdings(spark, root)
    account = busiest_account(h)
    rows = [(i, m, account if i in (3, 4) else s, x) for i, m, s, x in RESOLVE_REQUESTS]
    requests = spark.createDataFrame(
        rows, "request_id int, mode string, selection string, metric string")
    return resolve_requests(requests, selector_options(h))


RESOLVE_SELECTION_SQL = f"""
with opts as ({SELECTOR_OPTIONS_SQL}),
req as (select 1 as request_id, 'target' as mode, 'no such fund' as selection, 'nav' as metric
        union all select 2, 'bogus', null, null
        union all select 3, 'account', {BUSIEST_ACCOUNT_SQL}, 'nav'
        union all select 4, 'account', {BUSIEST_ACCOUNT_SQL}, 'units'),
r as (select request_id, case when mode in ('target', 'account') then mode else 'target' end as mode,
             selection, metric from req)
select cast(request_id as integer) as request_id, mode,
       case when exists (select 1 from opts o where o.mode = r.mode and o.value = r.selection)
            then selection
            else (select value from opts o where o.mode = r.mode and o.rank = 1) end as selection,
       case when (mode = 'target' and metric in ('units', 'mv_target', 'nav', 'issue_size', 'asset_ratio'))
              or (mode = 'account' and metric in ('mv_account', 'units', 'nav_ratio')) then metric
            when mode = 'target' then 'mv_target' else 'mv_account' end as metric
from r
"""
