"""Price-conflict queries of staged batches against the stored holdings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdwise.functions.dates import display_date
from holdwise.functions.labels import number_texts
from holdwise.operators import conflicts as C
from holdwise.operators.staging import selected_valid
from holdwise.plans.common import holdings
from holdwise.plans.staging import Upload
from holdwise.session import ship_package


def _conflicts(spark: SparkSession, root: str, up: Upload | None = None) -> DataFrame:
    up = up or Upload(spark, root)
    return C.nav_conflicts(holdings(spark, root), up.observations())


def nav_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Incoming prices that disagree with stored prices or other files of the same batch."""
    return _conflicts(spark, root)


def observation_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows of every (isin, date) the selected staged files mention."""
    obs = Upload(spark, root).observations()
    stored = C.stored_observations(holdings(spark, root), obs)
    return stored.select("isin", "report_date", "account_code", "nav", "issue_size")


def conflict_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: instruments in conflict, conflicting observations, files with conflicts."""
    return C.conflict_summary(_conflicts(spark, root))


def conflict_review_plan(spark: SparkSession, root: str) -> DataFrame:
    """First review pass: files written at once versus held for conflict review."""
    up = Upload(spark, root)
    return C.review_plan(selected_valid(up.staged), _conflicts(spark, root, up))


def conflict_signature(spark: SparkSession, root: str) -> DataFrame:
    """Order-independent fingerprint of each batch's conflict set."""
    return C.conflict_signature(_conflicts(spark, root))


def staging_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per batch review summary: file counts by state plus conflict counts."""
    up = Upload(spark, root)
    staged = up.staged
    counts = staged.groupBy("batch_id").agg(
        F.count_if(F.col("valid") & F.col("selected")).cast("bigint").alias("valid_selected"),
        F.count_if(F.col("valid") & ~F.col("selected")).cast("bigint").alias("valid_unselected"),
        F.count_if(~F.col("valid")).cast("bigint").alias("invalid"))
    summary = C.conflict_summary(_conflicts(spark, root, up)).select(
        "batch_id", "affected_isins", "differences")
    return counts.join(summary, "batch_id", "left").fillna(
        0, subset=["affected_isins", "differences"])


def conflict_review_list(spark: SparkSession, root: str) -> DataFrame:
    """The price conflicts of every batch as users read them before they confirm it, in reading order."""
    ship_package(spark)
    up = Upload(spark, root)
    found = _conflicts(spark, root, up).join(up.report_files.select("file_id", "file_seq"), "file_id")
    index = F.substring_index("observation_id", ":", -1).cast("int")
    order = Window.partitionBy("batch_id").orderBy("report_date", "isin", "filename", "file_seq", "file_id", index)
    shown = found.withColumn("texts", number_texts(F.concat(F.array("incoming_value"), F.col("existing_values"))))
    accounts = F.when(F.size("existing_accounts") > 0, F.array_join("existing_accounts", "、")).otherwise("—")
    return shown.select("observation_id", "batch_id", F.row_number().over(order).alias("pos"), "isin",
                        display_date("report_date").alias("shown_date"), "filename", F.get("texts", F.lit(0)).alias("incoming"),
                        F.array_join(F.slice("texts", 2, F.size("existing_values")), "、").alias("existing"), accounts.alias("accounts"))


def _conflicts_sql() -> str:
    from holdwise.plans.common import sql_trim
    from holdwise.plans.staging import OBSERVATIONS_SQL, STAGED_SQL
    return f"""
with {STAGED_SQL}, {OBSERVATIONS_SQL},
cp as (
  select o.observation_id, h.nav as value, coalesce({sql_trim('h.account_code')}, '') as account,
         'database' as source
  from obs o join holdings h on h.isin = o.isin and h.report_date = o.report_date
  where o.nav is not null and isfinite(h.nav) and h.nav <> o.nav
  union all
  select o.observation_id, p.nav, p.account, p.filename
  from obs o join obs p on p.batch_id = o.batch_id and p.isin = o.isin and p.report_date = o.report_date
  where o.nav is not null and p.nav is not null and p.nav <> o.nav),
r as (select *, row_number() over (partition by observation_id order by value, account, source) as rn
      from cp),
va as (select observation_id, list(value order by value) as existing_values
       from (select distinct observation_id, value from r) group by observation_id),
ac as (select observation_id, list(account order by pos) as existing_accounts
       from (select observation_id, account, min(rn) as pos from r where account <> ''
             group by observation_id, account) group by observation_id),
so as (select observation_id, list(source order by pos) as sources
       from (select observation_id, source, min(rn) as pos from r where coalesce(source, '') <> ''
             group by observation_id, source) group by observation_id)
select o.observation_id, o.file_id, o.batch_id, o.filename, o.isin, o.report_date, o.nav as incoming_value,
       va.existing_values, coalesce(ac.existing_accounts, []) as existing_accounts,
       coalesce(so.sources, []) as sources
from obs o join va using (observation_id) left join ac using (observation_id)
     left join so using (observation_id)
"""


NAV_CONFLICTS_SQL = _conflicts_sql()

CONFLICT_SUMMARY_SQL = f"""
with c as ({NAV_CONFLICTS_SQL})
select batch_id, count(distinct isin) as affected_isins, count(*) as differences,
       count(distinct file_id) as files from c group by batch_id
"""


def _with_conflicts(select: str) -> str:
    """SQL over the staged files (``staged``) and the conflict rows (``c``)."""
    from holdwise.plans.staging import STAGED_SQL
    return f"""
with c as ({NAV_CONFLICTS_SQL}), {STAGED_SQL}
{select}
"""


def _observation_lookup_sql() -> str:
    from holdwise.plans.staging import OBSERVATIONS_SQL, STAGED_SQL
    return f"""
with {STAGED_SQL}, {OBSERVATIONS_SQL},
k as (select distinct isin, report_date from obs)
select h.isin, h.report_date, h.account_code, h.nav, h.issue_size
from holdings h where exists (select 1 from k where k.isin = h.isin and k.report_date = h.report_date)
"""


OBSERVATION_LOOKUP_SQL = _observation_lookup_sql()

CONFLICT_REVIEW_PLAN_SQL = _with_conflicts("""
select s.file_id, s.batch_id,
       case when coalesce(n.k, 0) > 0 then 'hold' else 'write' end as action, coalesce(n.k, 0) as conflicts
from staged s left join (select file_id, count(*) as k from c group by file_id) n using (file_id)
where s.selected and s.valid
""")

STAGING_SUMMARY_SQL = _with_conflicts("""
select s.batch_id,
       count(*) filter (where s.valid and s.selected) as valid_selected,
       count(*) filter (where s.valid and not s.selected) as valid_unselected,
       count(*) filter (where not s.valid) as invalid,
       coalesce(max(x.affected_isins), 0) as affected_isins, coalesce(max(x.differences), 0) as differences
from staged s left join (select batch_id, count(distinct isin) as affected_isins, count(*) as differences
                         from c group by batch_id) x using (batch_id)
group by s.batch_id
""")
