"""Table-level queries: readiness, whole-history scan, dates and date bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdwise.operators.ordering import global_positions
from holdwise.plans.common import holdings, missing_columns
from holdwise.sources.tables import read_table


def table_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Whether the stored table has every canonical column, what is missing, and its size."""
    h = read_table(spark, root, "holdings")
    missing = missing_columns(h)
    return h.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(not missing).alias("ready"),
        F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias("missing"), "rows")


TABLE_READINESS_SQL = """
select true as ready, cast([] as varchar[]) as missing, count(*) as rows from holdings
"""


def history_scan(spark: SparkSession, root: str) -> DataFrame:
    """The whole stored history with its reading position (date, name, account, isin)."""
    h = holdings(spark, root)
    cols = ["report_date", "target_name", "account_code", "isin", "nav", "mv_account"]
    order = [F.asc_nulls_first(c) for c in ["report_date", "target_name", "account_code", "isin"]]
    return global_positions(h.select(*cols), order, "seq").select("seq", *cols)


HISTORY_SCAN_SQL = """
select row_number() over (order by report_date nulls first, target_name nulls first,
                          account_code nulls first, isin nulls first) as seq,
       report_date, target_name, account_code, isin, nav, mv_account
from holdings
"""


def available_dates(spark: SparkSession, root: str) -> DataFrame:
    """Distinct stored dates ascending, with their rank and row count."""
    per_day = (holdings(spark, root).where(F.col("report_date").isNotNull())
               .groupBy("report_date").agg(F.count(F.lit(1)).alias("rows")))
    # One row per stored date: the date span, not the data volume, bounds it.
    rank = F.row_number().over(Window.orderBy("report_date")).cast("int")
    return per_day.select("report_date", rank.alias("rank"), "rows")


AVAILABLE_DATES_SQL = """
select report_date, cast(row_number() over (order by report_date) as integer) as rank, count(*) as rows
from holdings where report_date is not null group by report_date
"""


def date_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest stored dates; the latest is the default day."""
    return holdings(spark, root).agg(F.min("report_date").alias("first_date"),
                                     F.max("report_date").alias("last_date")).withColumn(
        "default_day", F.col("last_date"))


DATE_BOUNDS_SQL = """
select min(report_date) as first_date, max(report_date) as last_date, max(report_date) as default_day
from holdings
"""
