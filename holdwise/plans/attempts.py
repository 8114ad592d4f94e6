"""Queries over the store-attempt log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdwise.operators import attempts as A
from holdwise.sources.tables import read_table


def merge_results(spark: SparkSession, root: str) -> DataFrame:
    """Latest store result per file, with attempt count and first-seen time."""
    return A.merge_results(read_table(spark, root, "process_attempts"))


def batch_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per upload batch: processed, completed, failed files, imported rows, completion rate."""
    return A.batch_summary(A.merge_results(read_table(spark, root, "process_attempts")))


def remaining_files(spark: SparkSession, root: str) -> DataFrame:
    """Staged files still waiting: no completed latest attempt."""
    merged = A.merge_results(read_table(spark, root, "process_attempts"))
    return A.remaining_files(read_table(spark, root, "report_files"), merged)


LATEST_ATTEMPT_SQL = """
latest as (select * from (select *, row_number() over (partition by file_id
                                   order by attempted_at desc, attempt_id desc) as rn
                          from process_attempts) where rn = 1),
stats as (select file_id, count(*) as attempts, min(attempted_at) as first_attempt_at
          from process_attempts group by file_id)
"""

MERGE_RESULTS_SQL = f"""
with {LATEST_ATTEMPT_SQL}
select l.file_id, l.batch_id, l.status, l.detail, l.imported_rows, s.attempts, s.first_attempt_at
from latest l join stats s using (file_id)
"""

BATCH_SUMMARY_SQL = f"""
with {LATEST_ATTEMPT_SQL}
select batch_id, count(*) as processed, count(*) filter (where status = 'completed') as completed,
       count(*) - count(*) filter (where status = 'completed') as failed,
       cast(coalesce(sum(case when status = 'completed' then coalesce(imported_rows, 0) else 0 end), 0)
            as bigint) as imported_rows,
       cast(count(*) filter (where status = 'completed') as double) / count(*) as completion_rate
from latest group by batch_id
"""

REMAINING_FILES_SQL = f"""
with {LATEST_ATTEMPT_SQL}
select f.file_id, f.batch_id, f.file_seq, f.filename, l.status as last_status
from report_files f left join latest l using (file_id)
where l.status is null or l.status <> 'completed'
"""
