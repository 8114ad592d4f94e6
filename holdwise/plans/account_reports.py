"""Each account report compared with the account's previous one.

A report is the set of an account's rows of one date. Both queries bring the
rows of one account and instrument together once and look at the neighbouring
date there, so no report is joined with another row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdwise.functions.numbers import finite_or_null
from holdwise.plans.common import holdings

REPORT = ["account_code", "report_date"]


def account_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Instruments held, added, dropped and kept since the account's previous report, to spot incomplete uploads."""
    by_date = Window.partitionBy("account_code").orderBy("report_date")
    by_instrument = Window.partitionBy("account_code", "isin").orderBy("report_date")
    held = (holdings(spark, root).select(*REPORT, "isin").repartition("account_code", "isin").distinct()
            .withColumn("last_held", F.lag("report_date").over(by_instrument)))
    seen = held.groupBy(*REPORT, "last_held").agg(F.count("*").alias("n"))
    reports = (seen.groupBy(*REPORT).agg(F.sum("n").alias("held"))
               .withColumn("previous_date", F.lag("report_date").over(by_date))
               .withColumn("previous_held", F.coalesce(F.lag("held").over(by_date), F.lit(0))))
    kept = seen.select(*REPORT, F.col("last_held").alias("previous_date"), F.col("n").alias("kept"))
    return (reports.join(kept, [*REPORT, "previous_date"], "left").fillna(0, subset=["kept"])
            .select(*REPORT, "previous_date", "held", (F.col("held") - F.col("kept")).alias("added"),
                    (F.col("previous_held") - F.col("kept")).alias("dropped"), "kept"))


ACCOUNT_COVERAGE_SQL = """
with h as (select distinct account_code, report_date, isin from holdings),
r as (select account_code, report_date, count(*) as held,
             lag(report_date) over (partition by account_code order by report_date) as previous_date,
             lag(count(*)) over (partition by account_code order by report_date) as previous_held
      from h group by account_code, report_date),
k as (select r.account_code, r.report_date, count(*) as kept
      from r join h a on a.account_code = r.account_code and a.report_date = r.report_date
             join h b on b.account_code = a.account_code and b.isin = a.isin and b.report_date = r.previous_date
      group by all)
select account_code, report_date, previous_date, held, held - coalesce(kept, 0) as added,
       coalesce(previous_held, 0) - coalesce(kept, 0) as dropped, coalesce(kept, 0) as kept
from r left join k using (account_code, report_date)
"""


def value_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Why an account's market value moved since its previous report: positions, quantities and prices.

    A missing or non-finite value counts as 0. For an instrument in both
    reports, the change splits into the quantity at the old price and the
    price at the new quantity; where units or values don't allow that, it is
    ``other``. Amounts are rounded to two decimals.
    """
    row_dates = Window.partitionBy("account_code").orderBy("report_date")
    instrument = Window.partitionBy("account_code", "isin").orderBy("report_date")
    h = holdings(spark, root).select(*REPORT, "isin", finite_or_null("mv_account").alias("mv"),
                                     finite_or_null("units").alias("units"))
    reports = (h.select(*REPORT).distinct()
               .withColumn("previous_date", F.lag("report_date").over(row_dates))
               .withColumn("next_date", F.lead("report_date").over(row_dates)))
    price = F.when(F.col("units") != 0, F.col("mv") / F.col("units"))
    rows = (h.repartition("account_code", "isin").dropDuplicates([*REPORT, "isin"])
            .withColumn("value", F.coalesce("mv", F.lit(0.0))).withColumn("price", price)
            .withColumn("old", F.lag(F.struct("report_date", "value", "units", "price")).over(instrument))
            .withColumn("next_held", F.lead("report_date").over(instrument))
            .join(reports, REPORT))
    both = F.coalesce(F.col("old.report_date") == F.col("previous_date"), F.lit(False))
    split = both & F.col("price").isNotNull() & F.col("old.price").isNotNull()
    change = F.col("value") - F.col("old.value")

    def part(condition, amount):
        return F.when(condition, amount).otherwise(F.lit(0.0))

    now = rows.where("previous_date is not null").select(
        *REPORT, F.lit(0.0).alias("value_before"), F.col("value").alias("value_after"),
        part(~both, F.col("value")).alias("opened"), F.lit(0.0).alias("closed"),
        part(split, (F.col("units") - F.col("old.units")) * F.col("old.price")).alias("quantity"),
        part(split, F.col("units") * (F.col("price") - F.col("old.price"))).alias("price"),
        part(both & ~split, change).alias("other"))
    gone = ~F.coalesce(F.col("next_held") == F.col("next_date"), F.lit(False))
    before = rows.where("next_date is not null").select(
        "account_code", F.col("next_date").alias("report_date"), F.col("value").alias("value_before"),
        *[F.lit(0.0).alias(c) for c in ("value_after", "opened")], part(gone, -F.col("value")).alias("closed"),
        *[F.lit(0.0).alias(c) for c in ("quantity", "price", "other")])
    amounts = ["value_before", "value_after", "opened", "closed", "quantity", "price", "other"]
    totals = now.unionByName(before).groupBy(*REPORT).agg(*[F.round(F.sum(c), 2).alias(c) for c in amounts])
    return totals.join(reports, REPORT).select(*REPORT, "previous_date", *amounts)


VALUE_CHANGE_DRIVERS_SQL = """
with h as (select account_code, report_date, isin, case when isfinite(mv_account) then mv_account else 0 end as v,
                  case when isfinite(mv_account) and isfinite(units) and units <> 0 then units end as u from holdings),
r as (select * from (select account_code, report_date,
                            lag(report_date) over (partition by account_code order by report_date) as previous_date
                     from (select distinct account_code, report_date from h)) where previous_date is not null),
a as (select r.*, h.isin, h.v, h.u from r join h using (account_code, report_date)),
b as (select r.*, h.isin, h.v, h.u from r join h on h.account_code = r.account_code and h.report_date = r.previous_date),
j as (select account_code, report_date, previous_date, a.v as v1, a.u as u1, b.v as v0, b.u as u0
      from a full join b using (account_code, report_date, previous_date, isin))
select account_code, report_date, previous_date, round(sum(coalesce(v0, 0)), 2) as value_before,
       round(sum(coalesce(v1, 0)), 2) as value_after,
       round(sum(case when v0 is null then v1 else 0 end), 2) as opened,
       round(sum(case when v1 is null then -v0 else 0 end), 2) as closed,
       round(sum(coalesce((u1 - u0) * (v0 / u0), 0)), 2) as quantity,
       round(sum(coalesce(u1 * (v1 / u1 - v0 / u0), 0)), 2) as price,
       round(sum(case when v0 is not null and v1 is not null and (u0 is null or u1 is null) then v1 - v0 else 0 end), 2) as other
from j group by all
"""
