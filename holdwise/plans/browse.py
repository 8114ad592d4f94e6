"""Browsing one day's holdings with filters and a sort order that the caller chooses.

Filters are columns made by ``contains``, ``above``, ``between`` and ``blank``
(or any other boolean column); all must hold. Not-a-number counts as missing,
and a missing value meets no condition but ``blank``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.functions.text import is_blank
from holdwise.operators.analytics import latest_date
from holdwise.operators.ordering import global_positions
from holdwise.plans.common import holdings
from holdwise.schema import DOUBLE_COLUMNS

PAGE_ROWS = 20
TIES = ("target_name", "account_code", "isin")


def known(column: str) -> Column:
    """The column's value, null where it is not a number."""
    return F.when(~F.isnan(column), F.col(column)) if column in DOUBLE_COLUMNS else F.col(column)


def contains(column: str, text: str) -> Column:
    return F.lower(column).contains(text.lower())


def above(column: str, low: float) -> Column:
    return known(column) > low


def between(column: str, low: float, high: float) -> Column:
    return known(column).between(low, high)


def blank(column: str) -> Column:
    return known(column).isNull() if column in DOUBLE_COLUMNS else is_blank(column)


def browse(rows: DataFrame, conditions: Sequence[Column] = (), order: Sequence[tuple[str, bool]] = ()) -> DataFrame:
    """Matching rows with their place ``pos`` in the order and the ``page`` it falls on.

    ``order`` holds (column, descending) pairs. Missing values come first
    ascending and last descending; ties go by instrument name, account, isin.
    """
    for condition in conditions:
        rows = rows.where(condition)
    by = [known(c).desc_nulls_last() if descending else known(c).asc_nulls_first() for c, descending in order]
    placed = global_positions(rows, [*by, *[F.asc_nulls_first(c) for c in TIES]])
    return (placed.withColumn("pos", F.col("pos").cast("int"))
            .withColumn("page", F.ceil(F.col("pos") / PAGE_ROWS).cast("int")))


def browse_day(spark: SparkSession, root: str) -> DataFrame:
    """Four usual requests on the latest day: by currency, large equity weights, mandates by size, unclassified rows."""
    h = holdings(spark, root)
    day = latest_date(h)
    rows = h.where(F.col("report_date") == F.lit(day)) if day is not None else h.limit(0)
    requests = [([], [("currency", False), ("mv_account", True)]),
                ([contains("target_name", "equity"), above("nav_ratio", 2)], [("nav_ratio", True)]),
                ([contains("account_name", "專戶"), between("units", 1000, 5000)], []),
                ([blank("class_type")], [("target_kind", False), ("units", True)])]
    found = None
    for number, (conditions, order) in enumerate(requests, 1):
        part = browse(rows, conditions, order).select(
            F.lit(number).alias("request_id"), "pos", "page", "isin", "account_code", "target_name", "units", "mv_account")
        found = part if found is None else found.unionByName(part)
    return found


BROWSE_DAY_SQL = """
with d as (select * from holdings where report_date = (select max(report_date) from holdings)),
c as (select *, case when not isnan(mv_account) then mv_account end as mv, case when not isnan(units) then units end as u,
             case when not isnan(nav_ratio) then nav_ratio end as share from d),
p as (
  select 1 as request_id, row_number() over (order by currency nulls first, mv desc nulls last, target_name nulls first,
                                             account_code, isin) as pos, * from c
  union all
  select 2, row_number() over (order by share desc nulls last, target_name nulls first, account_code, isin), * from c
  where contains(lower(target_name), 'equity') and share > 2
  union all
  select 3, row_number() over (order by target_name nulls first, account_code, isin), * from c
  where contains(account_name, '專戶') and u between 1000 and 5000
  union all
  select 4, row_number() over (order by target_kind nulls first, u desc nulls last, target_name nulls first,
                               account_code, isin), * from c
  where regexp_full_match(coalesce(class_type, ''), '[\\x{09}-\\x{0d}\\x{1c}-\\x{20}\\x{85}\\x{a0}\\x{3000}]*'))
select request_id, cast(pos as integer) as pos, cast((pos + 19) // 20 as integer) as page, isin, account_code, target_name,
       units, mv_account
from p
"""
