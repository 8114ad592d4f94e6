"""Store queries: last-wins, backfill, keyed upsert, schema growth, re-keying, impact.

Each writing query imports the stored holdings into a fresh date-partitioned
store below the session's checkpoint folder, applies the staged files and
returns the table as read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.operators import conflicts as C
from holdwise.operators.backfill import (backfill_from_stored, newest_classification,
                                         sequential_fill)
from holdwise.operators.merge import KEY_COLUMNS, LACKS, last_wins, with_key
from holdwise.operators.staging import observations, rejected_files, selected_valid
from holdwise.plans.staging import Upload, WholeUpload, file_results
from holdwise.schema import STORED_COLUMNS
from holdwise.session import checkpoint_root, scratch_dir
from holdwise.sources.store import REJECTED, RESULTS, HoldingsStore
from holdwise.sources.tables import read_table, table_path

REVIEWED = "reviewed"


def import_holdings(spark: SparkSession, root: str, label: str, derived=None) -> HoldingsStore:
    """A new store below the checkpoint folder that takes over the folder's stored holdings."""
    return HoldingsStore.take_over(spark, scratch_dir(spark, label), table_path(root, "holdings"), derived)


def apply_files(store: HoldingsStore, incoming: DataFrame, backfill: bool = True, extra: list[str] | None = None, **write) -> None:
    """Store incoming rows: exact sequential backfill (optional), last file wins, keyed upsert (``write``: its options)."""
    if backfill:
        checkpoint_root(store.spark)
        incoming = incoming.checkpoint(eager=True)  # the fill reads them several times
        incoming = sequential_fill(incoming, store.read(write.get("onto")))
    lacks = [LACKS] if LACKS in incoming.columns else []
    store.upsert(last_wins(incoming).select(*STORED_COLUMNS, *(extra or []), *lacks), **write)


def upsert_merge(spark: SparkSession, root: str) -> DataFrame:
    """Incoming rows upserted by key, every incoming column overwriting (no backfill)."""
    up = Upload(spark, root)
    store = import_holdings(spark, root, "upsert")
    apply_files(store, up.incoming(), backfill=False, notes={REJECTED: rejected_files(up.staged, up.key_check)})
    return store.read().select(*STORED_COLUMNS)


def batch_last_wins(spark: SparkSession, root: str) -> DataFrame:
    """Per key sent by incoming files: the row of the latest file and how many files sent it."""
    return last_wins(Upload(spark, root).incoming()).select(*KEY_COLUMNS, "file_id", "row_no",
                                                            "files")


def newest_classification_query(spark: SparkSession, root: str) -> DataFrame:
    """Per instrument: newest non-blank stored target kind and class type with their dates."""
    return newest_classification(read_table(spark, root, "holdings"))


def classification_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Incoming rows' blank classifications filled from the stored table only."""
    filled = backfill_from_stored(Upload(spark, root).incoming(), read_table(spark, root, "holdings"))
    return filled.select("file_id", "row_no", "isin", "target_kind", "class_type",
                         "kind_filled", "class_filled")


def sequential_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The final table after storing incoming files one by one, each backfilled from the table."""
    up = Upload(spark, root)
    store = import_holdings(spark, root, "sequential")
    apply_files(store, up.incoming(), notes={REJECTED: rejected_files(up.staged, up.key_check)})
    return store.read().select(*STORED_COLUMNS)


def held_or_done(results: DataFrame, plan: DataFrame) -> DataFrame:
    """Results of a store run, where files that the plan holds for review are ``held`` unless they failed."""
    held = plan.where("action = 'hold'").select("file_id", F.lit(True).alias("_held"))
    waits = F.col("_held").isNotNull() & (F.col("status") == "completed")
    return (results.join(held, "file_id", "left")
            .withColumn("imported_rows", F.when(waits, F.lit(0)).otherwise(F.col("imported_rows")))
            .withColumn("status", F.when(waits, F.lit("held")).otherwise(F.col("status"))).drop("_held"))


def first_pass(up: Upload, store: HoldingsStore, stored: DataFrame) -> DataFrame:
    """Store every batch's files without price conflicts; returns the plan (file_id, batch_id, action, conflicts).

    Held files stay staged. The store keeps the result of every selected file, the
    rejected files with their error, and the fingerprint of each batch's conflicts, by which
    a later confirmation knows what was reviewed.
    """
    observed = up.observations().checkpoint(eager=True)  # the conflicts read them several times
    conflicts = C.nav_conflicts(stored, observed).checkpoint(eager=True)
    plan = C.review_plan(selected_valid(up.staged), conflicts).checkpoint(eager=True)
    writes = plan.where(F.col("action") == "write").select("file_id")
    apply_files(store, up.incoming().join(writes, "file_id", "left_semi"), notes={
        REJECTED: rejected_files(up.staged, up.key_check), RESULTS: held_or_done(file_results(up), plan),
        REVIEWED: C.conflict_signature(conflicts)})
    return plan


def store_batch(spark: SparkSession, root: str) -> DataFrame:
    """First review pass of every batch: clean files stored, conflicted files held."""
    store = import_holdings(spark, root, "batch")
    first_pass(Upload(spark, root), store, read_table(spark, root, "holdings"))
    return store.read().select(*STORED_COLUMNS)


def import_batches(spark: SparkSession, root: str) -> DataFrame:
    """Every upload batch imported whole, raw workbooks and delivered rows together.

    The rules are those of ``store_batch``. Sheets that gave no rows for an error
    are kept in the store's notes as ``failed_sheets``.
    """
    up = WholeUpload(spark, root)
    store = import_holdings(spark, root, "import")
    first_pass(up, store, read_table(spark, root, "holdings"))
    store.note(failed_sheets=up.sheet_report.where("error is not null"))
    return store.read().select(*STORED_COLUMNS)


def confirm_held(store: HoldingsStore, up: Upload, plan: DataFrame) -> None:
    """Second confirmation of every batch with held files.

    The conflicts of the held files are found again in the table as it stands. A batch whose
    conflicts are those that were reviewed is stored, as a whole, despite them;
    any other goes back to review, and the store notes its new conflicts as ``reopened``.
    """
    held = up.staged.join(plan.where("action = 'hold'"), "file_id", "left_semi")
    observed = observations(held, up.rows).checkpoint(eager=True)
    found = C.nav_conflicts(store.read(), observed).checkpoint(eager=True)
    same = store.noted(REVIEWED).join(C.conflict_signature(found), ["batch_id", "signature"], "left_semi")
    confirmed = held.join(same, "batch_id", "left_semi").select("file_id")
    reopened = held.join(same, "batch_id", "left_anti").select("batch_id").distinct().join(found, "batch_id", "left")
    apply_files(store, up.incoming().join(confirmed, "file_id", "left_semi"), notes={
        RESULTS: file_results(up).join(confirmed, "file_id", "left_semi"), "reopened": reopened})


def confirm_held_files(spark: SparkSession, root: str) -> DataFrame:
    """The table after held files are confirmed, each batch unless its conflicts have changed since the review."""
    up = Upload(spark, root)
    store = import_holdings(spark, root, "confirm")
    confirm_held(store, up, first_pass(up, store, read_table(spark, root, "holdings")))
    return store.read().select(*STORED_COLUMNS)


def schema_evolution(spark: SparkSession, root: str) -> DataFrame:
    """Upsert rows carrying a column the table lacks (layout): the table gains it."""
    up = Upload(spark, root)
    store = import_holdings(spark, root, "evolve")
    apply_files(store, up.incoming(), backfill=False, extra=["layout"])
    return store.read().select(*KEY_COLUMNS, "layout")


def rekey(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key (rows lacking a key part dropped), the first by ``order``, with n_source."""
    have = rows.dropna(subset=keys)
    others = [c for c in rows.columns if c not in keys]
    agg = have.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_source"),
        F.min(F.struct(*[F.col(c) for c in order],
                       *[F.col(c).alias(f"_v_{c}") for c in others])).alias("_r"))
    return agg.select(*keys, "n_source", *[F.col(f"_r._v_{c}").alias(c) for c in others])


def rekey_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """Delivered rows migrated into a table keyed by (isin, report_date, account_code).

    The old rows stay readable under another name beside the new table, without a copy.
    """
    folder = scratch_dir(spark, "rekeyed")
    old = HoldingsStore.take_over(spark, f"{folder}/delivered_before_rekey", table_path(root, "upload_rows"))
    new = HoldingsStore.create(spark, f"{folder}/delivered", rekey(old.read(), KEY_COLUMNS, ["file_id", "row_no"]))
    return new.read().select(*KEY_COLUMNS, "n_source", "file_id", "nav")


def upsert_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per touched date: keys inserted, keys overwritten, keys really changed, stored rows."""
    up = Upload(spark, root)
    holdings = read_table(spark, root, "holdings")
    latest = last_wins(up.incoming()).select(*STORED_COLUMNS)
    dates = latest.select("report_date").distinct()
    stored = with_key(holdings.join(dates, "report_date", "left_semi"))
    compare = [c for c in STORED_COLUMNS if c not in KEY_COLUMNS]
    st = stored.select("_k_isin", "report_date", "_k_account", F.lit(True).alias("_present"),
                       *[F.col(c).alias(f"_s_{c}") for c in compare])
    joined = with_key(latest).join(st, ["_k_isin", "report_date", "_k_account"], "left")
    differs = F.lit(False)
    for c in compare:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_s_{c}"))
    present = F.coalesce(F.col("_present"), F.lit(False))
    per_date = joined.groupBy("report_date").agg(
        F.count_if(~present).alias("inserted"), F.count_if(present).alias("updated"),
        F.count_if(present & differs).alias("changed"))
    stored_rows = stored.groupBy("report_date").agg(F.count(F.lit(1)).alias("stored_rows"))
    return per_date.join(stored_rows, "report_date", "left").select(
        "report_date", F.col("inserted").cast("bigint"), F.col("updated").cast("bigint"),
        F.col("changed").cast("bigint"),
        F.coalesce(F.col("stored_rows"), F.lit(0)).cast("bigint").alias("stored_rows"))


# ---------------------------------------------------------------- SQL statements
def _incoming_sql() -> str:
    """CTEs ending in ``inc`` (incoming rows at effective dates) and ``lw`` (last file per key)."""
    from holdwise.plans.staging import KEY_VALIDATION_SQL, STAGED_SQL, _normalized_columns
    cols = ", ".join(f"n.{c}" for c in ["file_id", "row_no", "layout"]) + ", e.effective_date as report_date, " + \
        ", ".join(f"n.{c}" for c in STORED_COLUMNS if c not in ("report_date",))
    return f"""
{STAGED_SQL},
kv as ({KEY_VALIDATION_SQL}),
inc as (select {cols}, e.uploaded_at, e.file_seq
        from (select {_normalized_columns()} from fr) n join eff e using (file_id) join kv using (file_id)
        where e.selected and e.valid and kv.error is null),
lw as (select * exclude (rn) from (
         select *, row_number() over (partition by isin, report_date, account_code
                                      order by uploaded_at desc, file_seq desc, file_id desc) as rn,
                count(*) over (partition by isin, report_date, account_code) as files from inc)
       where rn = 1)"""


def _trim(expr: str) -> str:
    from holdwise.plans.common import sql_trim
    return sql_trim(expr)


_STORED = ", ".join(STORED_COLUMNS)
_KEPT = f"""(select * from holdings h where not exists (
    select 1 from lw where lw.isin = {_trim('h.isin')} and lw.report_date = h.report_date
                       and lw.account_code = {_trim('h.account_code')}))"""

BATCH_LAST_WINS_SQL = f"""
with {_incoming_sql()}
select isin, report_date, account_code, file_id, row_no, files from lw
"""

UPSERT_MERGE_SQL = f"""
with {_incoming_sql()}
select {_STORED} from {_KEPT}
union all
select {_STORED} from lw
"""

SCHEMA_EVOLUTION_SQL = f"""
with {_incoming_sql()}
select isin, report_date, account_code, null::varchar as layout from {_KEPT}
union all
select isin, report_date, account_code, layout from lw
"""

NEWEST_CLASSIFICATION_SQL = f"""
with h as (select {_trim('isin')} as isin, report_date, account_code,
                  nullif({_trim('target_kind')}, '') as k, nullif({_trim('class_type')}, '') as c from holdings),
kk as (select isin, k, report_date as kind_date from (
         select *, row_number() over (partition by isin order by report_date desc, account_code) as rn
         from h where k is not null) where rn = 1),
cc as (select isin, c, report_date as class_date from (
         select *, row_number() over (partition by isin order by report_date desc, account_code) as rn
         from h where c is not null) where rn = 1)
select i.isin, kk.k as target_kind, kk.kind_date, cc.c as class_type, cc.class_date
from (select distinct isin from h) i left join kk using (isin) left join cc using (isin)
"""

CLASSIFICATION_BACKFILL_SQL = f"""
with {_incoming_sql()},
nc as ({NEWEST_CLASSIFICATION_SQL})
select inc.file_id, inc.row_no, inc.isin,
       coalesce(inc.target_kind, nc.target_kind) as target_kind,
       coalesce(inc.class_type, nc.class_type) as class_type,
       inc.target_kind is null and nc.target_kind is not null as kind_filled,
       inc.class_type is null and nc.class_type is not null as class_filled
from inc left join nc on nc.isin = inc.isin
"""

UPSERT_IMPACT_SQL = f"""
with {_incoming_sql()},
st as (select *, {_trim('isin')} as ki, {_trim('account_code')} as ka from holdings),
j as (select lw.report_date, st.ki is not null as present,
             {" or ".join(f"lw.{c} is distinct from st.{c}" for c in STORED_COLUMNS
                          if c not in ("isin", "report_date", "account_code"))} as differs
      from lw left join st on st.ki = lw.isin and st.report_date = lw.report_date and st.ka = lw.account_code)
select j.report_date, count(*) filter (where not present) as inserted, count(*) filter (where present) as updated,
       count(*) filter (where present and differs) as changed,
       coalesce(max(s.n), 0) as stored_rows
from j left join (select report_date, count(*) as n from holdings group by report_date) s using (report_date)
group by j.report_date
"""

REKEY_DEDUPE_SQL = """
select isin, report_date, account_code, n_source, file_id, nav from (
  select *, row_number() over (partition by isin, report_date, account_code order by file_id, row_no) as rn,
         count(*) over (partition by isin, report_date, account_code) as n_source
  from upload_rows where isin is not null and report_date is not null and account_code is not null)
where rn = 1
"""
