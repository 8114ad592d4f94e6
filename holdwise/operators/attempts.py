"""Store-attempt log: latest result per file, batch summaries, files still waiting.

The latest attempt of a file is chosen with ``max_by`` over
(attempted_at, attempt_id) -- a hash aggregate, so late-written log rows are
handled without sorting and without a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_results(attempts: DataFrame) -> DataFrame:
    """One row per file: the latest attempt's result, attempt count and first-seen time."""
    latest = F.max_by(F.struct("batch_id", "status", "detail", "imported_rows"),
                      F.struct("attempted_at", "attempt_id"))
    agg = attempts.groupBy("file_id").agg(
        latest.alias("_l"), F.count(F.lit(1)).alias("attempts"),
        F.min("attempted_at").alias("first_attempt_at"))
    return agg.select("file_id", "_l.batch_id", "_l.status", "_l.detail", "_l.imported_rows",
                      "attempts", "first_attempt_at")


def batch_summary(merged: DataFrame) -> DataFrame:
    """Processed, completed and failed files, imported rows and completion rate per batch."""
    done = F.col("status") == "completed"
    agg = merged.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("processed"), F.count_if(done).alias("completed"),
        F.sum(F.when(done, F.coalesce(F.col("imported_rows"), F.lit(0))).otherwise(0)).alias(
            "imported_rows"))
    return agg.select("batch_id", "processed", F.col("completed").cast("bigint").alias("completed"),
                      (F.col("processed") - F.col("completed")).cast("bigint").alias("failed"),
                      F.col("imported_rows").cast("bigint").alias("imported_rows"),
                      (F.col("completed") / F.col("processed")).cast("double").alias("completion_rate"))


def remaining_files(report_files: DataFrame, merged: DataFrame) -> DataFrame:
    """Files whose latest attempt did not complete, or that were never attempted."""
    last = merged.select("file_id", F.col("status").alias("last_status"))
    joined = report_files.join(last, "file_id", "left")
    return joined.where(F.col("last_status").isNull() | (F.col("last_status") != "completed")).select(
        "file_id", "batch_id", "file_seq", "filename", "last_status")
