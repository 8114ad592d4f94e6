"""Streaming queries: incremental ingest, staged-file status and price alerts.

Each reads ``upload_rows`` as a file stream, runs until every landed file is
consumed (available-now trigger) and returns the final state it maintains.
Stream checkpoints and outputs live in new folders below the session's
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdwise.operators.analytics import all_trends
from holdwise.plans.store import import_holdings
from holdwise.schema import STORED_COLUMNS
from holdwise.session import checkpoint_root, scratch_dir
from holdwise.sources.tables import read_table, read_table_stream
from holdwise.streaming.alerts import PriceAlerts
from holdwise.streaming.ingest import HoldingsIngest, start_ingest
from holdwise.streaming.status import start_status, status_view


def run_ingest(spark: SparkSession, stream: DataFrame, root: str, label: str = "ingest", derived=None):
    """Ingest ``stream`` into a store imported from ``root``'s holdings; returns the store.

    Every micro-batch applies its reports, and later ones again, to all dates they touch. A
    stream that takes all files landed so far at once therefore does that work
    once, while a limit on files per micro-batch repeats it for each.
    """
    checkpoint_root(spark)
    store = import_holdings(spark, root, label, derived)
    ingest = HoldingsIngest(spark, store, read_table(spark, root, "report_files"),
                            read_table(spark, root, "sheet_cells").select("file_id").distinct())
    start_ingest(stream, ingest, scratch_dir(spark, f"{label}-checkpoint")).awaitTermination()
    return store


def stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows ingested as a stream: validated, backfilled and upserted in upload order."""
    store = run_ingest(spark, read_table_stream(spark, root, "upload_rows"), root)
    return store.read().select(*STORED_COLUMNS)


def stream_trends(spark: SparkSession, root: str) -> DataFrame:
    """Trend series of every account and instrument, kept current while reports stream in.

    The series of a date are written with its rows, in the same version of the table.
    """
    store = run_ingest(spark, read_table_stream(spark, root, "upload_rows"), root, "trends", {"trends": all_trends})
    return store.read_derived("trends").select("mode", "selection", "metric", "report_date", "value")


def stream_stage_files(spark: SparkSession, root: str) -> DataFrame:
    """Status of staged files maintained while their rows stream in."""
    checkpoint_root(spark)
    folder = scratch_dir(spark, "status")
    start_status(read_table_stream(spark, root, "upload_rows"), folder,
                 scratch_dir(spark, "status-checkpoint")).awaitTermination()
    return status_view(spark, folder, read_table(spark, root, "report_files"),
                       read_table(spark, root, "sheet_cells").select("file_id").distinct())


def stream_conflict_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Observations that disagree with stored prices or with any other observation, as rows arrive."""
    checkpoint_root(spark)
    alerts = PriceAlerts(spark, scratch_dir(spark, "alerts"), read_table(spark, root, "holdings"),
                         read_table(spark, root, "report_files"),
                         read_table(spark, root, "sheet_cells").select("file_id").distinct())
    alerts.start(read_table_stream(spark, root, "upload_rows"),
                 scratch_dir(spark, "alerts-checkpoint")).awaitTermination()
    return alerts.current()


def _sql():
    from holdwise.plans.common import sql_trim
    from holdwise.plans.staging import STAGED_SQL
    status = f"""
with {STAGED_SQL}
select file_id, layout, report_date, valid, error, n_rows from staged
where file_id in (select file_id from upload_rows)
"""
    alerts = f"""
with {STAGED_SQL},
o as (select fr.file_id, fr.row_no, {sql_trim('fr.isin')} as isin, e.effective_date as report_date, fr.nav
      from fr join eff e using (file_id) where e.selected and e.effective_date is not null and isfinite(fr.nav)),
k as (select distinct isin, report_date from o),
v as (select isin, report_date, nav from o
      union all
      select h.isin, h.report_date, h.nav from holdings h join k using (isin, report_date) where isfinite(h.nav)),
n as (select isin, report_date, count(distinct nav) as n from v group by isin, report_date)
select o.file_id, o.row_no, o.isin, o.report_date, o.nav, n.n - 1 as n_values
from o join n using (isin, report_date) where n.n > 1
"""
    return status, alerts


STREAM_STAGE_FILES_SQL, STREAM_CONFLICT_ALERTS_SQL = _sql()
