"""Data-quality checks of the stored holdings table.

Prices of one instrument on one date should agree across accounts, and an
instrument's classification should rarely change; these queries list where
the stored table says otherwise, as inputs for review before reports are
trusted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.functions.numbers import finite_or_null
from holdwise.functions.text import clean_text, key_text
from holdwise.plans.common import holdings, sql_trim


def stored_price_disagreements(spark: SparkSession, root: str) -> DataFrame:
    """Per (isin, date) whose stored accounts report more than one price: the prices and spread.

    One aggregate per (isin, date, price) first, so a widely held instrument is
    combined map-side before its few distinct prices are gathered.
    """
    h = holdings(spark, root).select(key_text("isin").alias("isin"), "report_date",
                                     finite_or_null("nav").alias("nav"), "account_code")
    per_price = h.where(F.col("nav").isNotNull()).groupBy("isin", "report_date", "nav").agg(
        F.count(F.lit(1)).alias("n"))
    per_key = per_price.groupBy("isin", "report_date").agg(
        F.count(F.lit(1)).alias("n_prices"), F.sum("n").alias("n_rows"),
        F.min("nav").alias("low"), F.max("nav").alias("high"),
        F.max_by("nav", F.struct("n", -F.col("nav"))).alias("usual"))
    return per_key.where(F.col("n_prices") > 1).select(
        "isin", "report_date", F.col("n_prices").cast("bigint"), F.col("n_rows").cast("bigint"),
        "low", "high", "usual")


STORED_PRICE_DISAGREEMENTS_SQL = f"""
with h as (select {sql_trim('isin')} as isin, report_date, nav from holdings where isfinite(nav)),
p as (select isin, report_date, nav, count(*) as n from h group by all),
r as (select *, row_number() over (partition by isin, report_date order by n desc, nav) as rk from p)
select isin, report_date, count(*) as n_prices, sum(n)::bigint as n_rows, min(nav) as low,
       max(nav) as high, max(case when rk = 1 then nav end) as usual
from r group by isin, report_date having count(*) > 1
"""


def classification_drift(spark: SparkSession, root: str) -> DataFrame:
    """Instruments whose stored target kind or class type changed over time.

    kinds / classes = distinct non-blank trimmed values; first and last dates
    bound the rows that carry a value.
    """
    h = holdings(spark, root).select(key_text("isin").alias("isin"), "report_date",
                                     clean_text("target_kind").alias("kind"),
                                     clean_text("class_type").alias("cls"))
    agg = h.groupBy("isin").agg(
        F.countDistinct("kind").alias("kinds"), F.countDistinct("cls").alias("classes"),
        F.min(F.when(F.col("kind").isNotNull() | F.col("cls").isNotNull(),
                     F.col("report_date"))).alias("first_date"),
        F.max(F.when(F.col("kind").isNotNull() | F.col("cls").isNotNull(),
                     F.col("report_date"))).alias("last_date"))
    return agg.where((F.col("kinds") > 1) | (F.col("classes") > 1)).select(
        "isin", F.col("kinds").cast("bigint"), F.col("classes").cast("bigint"), "first_date",
        "last_date")


CLASSIFICATION_DRIFT_SQL = f"""
with h as (select {sql_trim('isin')} as isin, report_date,
                  nullif({sql_trim('target_kind')}, '') as kind, nullif({sql_trim('class_type')}, '') as cls
           from holdings)
select isin, count(distinct kind) as kinds, count(distinct cls) as classes,
       min(case when kind is not null or cls is not null then report_date end) as first_date,
       max(case when kind is not null or cls is not null then report_date end) as last_date
from h group by isin having count(distinct kind) > 1 or count(distinct cls) > 1
"""


def price_outliers(spark: SparkSession, root: str, tolerance: float = 0.005) -> DataFrame:
    """Stored prices further than ``tolerance`` from the usual price of their instrument and date.

    The usual price is the most frequent one, ties to the smallest. Missing
    and non-finite prices don't count. Prices are counted per value first, so
    a widely held instrument is combined before the shuffle.
    """
    nav = F.col("nav")
    priced = holdings(spark, root).where(nav.isNotNull() & ~F.isnan(nav) & (F.abs(nav) < float("inf")))
    per_price = priced.groupBy("isin", "report_date", "nav").agg(F.count("*").alias("n"))
    usual = (per_price.groupBy("isin", "report_date")
             .agg(F.min(F.struct((-F.col("n")).alias("n"), "nav")).alias("best"), F.sum("n").alias("priced_rows"),
                  F.count("*").alias("prices"))
             .where("prices > 1")
             .select("isin", "report_date", F.col("best.nav").alias("usual_nav"), (-F.col("best.n")).alias("usual_rows"),
                     "priced_rows"))
    gap = nav - F.col("usual_nav")
    return (priced.join(usual, ["isin", "report_date"])
            .where(F.abs(gap) > tolerance * F.abs("usual_nav"))
            .select("isin", "report_date", "account_code", "nav", "usual_nav",
                    F.try_divide(gap, F.col("usual_nav")).alias("deviation"), "usual_rows", "priced_rows"))


PRICE_OUTLIERS_SQL = """
with priced as (select * from holdings where nav is not null and isfinite(nav)),
per_price as (select isin, report_date, nav, count(*) as n from priced group by all),
usual as (select isin, report_date, first(nav order by n desc, nav) as usual_nav,
                 first(n order by n desc, nav) as usual_rows, cast(sum(n) as bigint) as priced_rows
          from per_price group by all)
select isin, report_date, account_code, nav, usual_nav,
       case when usual_nav <> 0 then (nav - usual_nav) / usual_nav end as deviation, usual_rows, priced_rows
from priced join usual using (isin, report_date)
where abs(nav - usual_nav) > 0.005 * abs(usual_nav)
"""
