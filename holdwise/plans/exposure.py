"""What accounts own: splits by class, combined ownership of instruments, and how their prices did."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdwise.functions.numbers import finite_or_null
from holdwise.functions.text import clean_text, key_text
from holdwise.operators.analytics import mode_by
from holdwise.operators.backfill import newest_classification
from holdwise.plans.common import holdings, sql_trim
from holdwise.plans.store import NEWEST_CLASSIFICATION_SQL

UNCLASSIFIED = "unclassified"


def class_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Market value of every account report by class type, and each class's share of it.

    A row without a class takes the instrument's newest one, even from a later
    report. Only such rows are joined with the newest classes. Classes worth
    nothing are left out; rows without a value count as positions.
    """
    stored = holdings(spark, root)
    rows = stored.select("account_code", "report_date", key_text("isin").alias("isin"),
                         clean_text("class_type").alias("class_type"),
                         F.coalesce(finite_or_null("mv_account"), F.lit(0.0)).alias("value"))
    newest = newest_classification(stored).select("isin", F.col("class_type").alias("newest"))
    completed = (rows.where("class_type is null").join(newest, "isin", "left")
                 .withColumn("class_type", F.coalesce("newest", F.lit(UNCLASSIFIED))).select(*rows.columns))
    report = ["account_code", "report_date"]
    classes = (rows.where("class_type is not null").unionByName(completed).groupBy(*report, "class_type")
               .agg(F.sum("value").alias("value"), F.count("*").alias("positions")).where("value > 0"))
    return classes.withColumn("share", F.col("value") / F.sum("value").over(Window.partitionBy(*report)))


CLASS_ALLOCATION_SQL = f"""
with n as ({NEWEST_CLASSIFICATION_SQL}),
r as (select h.account_code, h.report_date,
             coalesce(nullif({sql_trim('h.class_type')}, ''), n.class_type, '{UNCLASSIFIED}') as class_type,
             case when isfinite(h.mv_account) then h.mv_account else 0 end as v
      from holdings h left join n on n.isin = {sql_trim('h.isin')}),
g as (select account_code, report_date, class_type, sum(v) as value, count(*) as positions
      from r group by all having sum(v) > 0)
select *, value / sum(value) over (partition by account_code, report_date) as share from g
"""


def combined_ownership(spark: SparkSession, root: str) -> DataFrame:
    """How many accounts hold each instrument, and how much of it together, whenever one of them reports.

    A holding lasts from its report until the account's next one. Starts and
    ends are summed for each instrument and date, so what follows the running
    totals is at most one row a day, however many accounts hold an instrument.
    """
    accounts = Window.partitionBy("account_code").orderBy("report_date")
    rows = (holdings(spark, root).where("report_date is not null")
            .select("account_code", "report_date", "isin", F.coalesce(finite_or_null("asset_ratio"), F.lit(0.0))
                    .cast("decimal(38,12)").alias("ratio")))
    reports = (rows.select("account_code", "report_date").distinct()
               .select(F.col("account_code").alias("account"), F.col("report_date").alias("day"),
                       F.lead("report_date").over(accounts).alias("until")))
    held = (rows.groupBy("account_code", "report_date", "isin").agg(F.sum("ratio").alias("ratio"))
            .join(reports, F.col("account_code").eqNullSafe(F.col("account")) & (F.col("report_date") == F.col("day"))))
    forever = F.lit("9999-12-31").cast("date")
    changes = held.select("isin", F.inline(F.array(
        F.struct(F.col("day"), F.lit(1).alias("holders"), F.col("ratio"), F.coalesce("until", forever).alias("last_end")),
        F.struct(F.col("until").alias("day"), F.lit(-1).alias("holders"), (-F.col("ratio")).alias("ratio"),
                 F.lit(None).cast("date").alias("last_end"))))).where("day is not null")
    by_day = Window.partitionBy("isin").orderBy("day")
    days = (changes.groupBy("isin", "day")
            .agg(F.sum("holders").alias("holders"), F.sum("ratio").alias("ratio"), F.max("last_end").alias("last_end"))
            # Reports of a day are the oldest from the end of all earlier ones until their own.
            .withColumn("oldest_from", F.greatest("day", F.max("last_end").over(
                by_day.rowsBetween(Window.unboundedPreceding, -1)))))
    marks = days.select("isin", F.inline(F.array(
        F.struct(F.col("day"), F.col("holders"), F.col("ratio"), F.lit(None).cast("date").alias("oldest")),
        F.struct(F.when(F.col("oldest_from") < F.col("last_end"), F.col("oldest_from")).alias("day"),
                 F.lit(None).cast("long").alias("holders"), F.lit(None).cast(days.schema["ratio"].dataType).alias("ratio"),
                 F.col("day").alias("oldest"))))).where("day is not null")
    total = marks.select("isin", F.col("day").alias("report_date"), F.col("holders").alias("changed"),
                         F.sum("holders").over(by_day).alias("holders"),
                         F.round(F.sum("ratio").over(by_day), 6).cast("double").alias("total_ratio"),
                         F.last("oldest", ignorenulls=True).over(by_day).alias("oldest"))
    return total.where("changed is not null").select(
        "isin", "report_date", "holders", "total_ratio", F.when(F.col("holders") > 0, F.col("oldest")).alias("oldest_report"))


COMBINED_OWNERSHIP_SQL = """
with r as (select account_code, report_date, lead(report_date) over (partition by account_code order by report_date) as until
           from (select distinct account_code, report_date from holdings)),
h as (select h.isin, h.account_code, h.report_date, r.until,
             case when isfinite(h.asset_ratio) then h.asset_ratio else 0 end as ratio
      from holdings h join r on h.account_code is not distinct from r.account_code and h.report_date = r.report_date),
d as (select isin, report_date as day from h union select isin, until from h where until is not null)
select d.isin, d.day as report_date, count(distinct h.account_code) as holders,
       round(coalesce(sum(h.ratio), 0), 6) as total_ratio, min(h.report_date) as oldest_report
from d left join h on h.isin = d.isin and h.report_date <= d.day and (h.until is null or h.until > d.day)
group by d.isin, d.day
"""


def instrument_returns(spark: SparkSession, root: str) -> DataFrame:
    """Every instrument's last price of each month, its change, and its distance from the highest price so far.

    The price of a date is the one that most accounts report. Prices are
    reduced to months before their order matters.
    """
    prices = holdings(spark, root).select("isin", "report_date", finite_or_null("nav").alias("nav")).where("nav is not null")
    months = (mode_by(prices, ["isin", "report_date"], "nav")
              .groupBy("isin", F.trunc("report_date", "month").alias("month"))
              .agg(F.max(F.struct("report_date", "value")).alias("last"), F.max("value").alias("high")))
    so_far = Window.partitionBy("isin").orderBy("month")
    price, before, high = F.col("last.value"), F.lag("last.value").over(so_far), F.max("high").over(so_far)
    return months.select("isin", "month", F.col("last.report_date").alias("price_date"), price.alias("price"),
                         F.when(before != 0, F.try_divide(price, before) - 1).alias("change"),
                         F.when(high > 0, F.try_divide(price, high) - 1).alias("below_high"))


INSTRUMENT_RETURNS_SQL = """
with p as (select isin, report_date, nav from (
             select isin, report_date, nav, row_number() over (partition by isin, report_date order by count(*) desc, nav) as rk
             from holdings where isfinite(nav) group by isin, report_date, nav) where rk = 1),
d as (select *, max(nav) over (partition by isin order by report_date) as high,
             row_number() over (partition by isin, date_trunc('month', report_date) order by report_date desc) as back from p),
m as (select *, lag(nav) over (partition by isin order by report_date) as before from d where back = 1)
select isin, date_trunc('month', report_date)::date as month, report_date as price_date, nav as price,
       case when before <> 0 then nav / before - 1 end as change, case when high > 0 then nav / high - 1 end as below_high
from m
"""
