"""Staged-file status kept up to date while the files' rows stream in.

Per file the stream keeps, in Structured Streaming state, the distinct row
numbers of its holdings rows and its first row (lowest row number), so rows
arriving in any order or delivered twice give the same status. The state of
one file is bounded by that file's rows. Each micro-batch's updated file
summaries are written to their own folder (rewritten whole on a replay);
the status view takes each file's latest summary and applies the same rules
as batch staging.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from holdwise.functions.text import is_blank
from holdwise.operators.staging import accepted_suffix, assign_date
from holdwise.session import ship_package
from holdwise.sources.store import path_exists

SUMMARY_SCHEMA = "file_id long, n_rows long, first_row int, layout string, first_date date"
STATE_SCHEMA = "rows array<int>, first_row int, layout string, first_date date"


def _summarise(key, batches, state):
    rows = set(state.get[0]) if state.exists else set()
    first = state.get[1:] if state.exists else (None, None, None)
    for pdf in batches:
        kept = pdf[pdf["keep"]]
        rows.update(int(r) for r in kept["row_no"])
        if len(kept):
            top = kept.loc[kept["row_no"].idxmin()]
            if first[0] is None or int(top["row_no"]) < first[0]:
                first = (int(top["row_no"]), top["layout"], top["report_date"])
    state.update((sorted(rows), *first))
    yield pd.DataFrame({"file_id": [key[0]], "n_rows": [len(rows)], "first_row": [first[0]],
                        "layout": [first[1]], "first_date": [first[2]]})


def file_summaries(stream: DataFrame) -> DataFrame:
    """Streaming per-file summary: distinct holdings rows and the first row's layout and date."""
    ship_package(stream.sparkSession)
    slim = stream.select("file_id", "row_no", "layout", "report_date",
                         (~is_blank("isin")).alias("keep"))
    return slim.groupBy("file_id").applyInPandasWithState(
        _summarise, SUMMARY_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)


def start_status(stream: DataFrame, folder: str, checkpoint: str):
    """Run the summary stream, each batch's updates into ``folder/epoch=<id>``."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.withColumn("epoch", F.lit(epoch_id)).write.mode("overwrite").parquet(
            f"{folder}/epoch={epoch_id}")
    return (file_summaries(stream).writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def status_view(spark: SparkSession, folder: str, report_files: DataFrame,
                sheet_files: DataFrame | None = None) -> DataFrame:
    """Current status per listed file from its latest summary.

    Files whose content arrived as sheet grids (``sheet_files``) are staged
    from their grids instead and left out here.
    """
    if not path_exists(spark, folder):
        return spark.createDataFrame([], "file_id long, layout string, report_date date, "
                                         "valid boolean, error string, n_rows bigint")
    summaries = spark.read.parquet(folder)
    latest = summaries.groupBy("file_id").agg(
        F.max_by(F.struct("n_rows", "layout", "first_date"), F.col("epoch")).alias("s"))
    joined = latest.join(report_files.select("file_id", "filename"), "file_id")
    if sheet_files is not None:
        joined = joined.join(sheet_files.select("file_id"), "file_id", "left_anti")
    error = (F.when(~accepted_suffix("filename"), F.lit("unsupported"))
             .when(F.col("s.n_rows") == 0, F.lit("no holdings"))
             .when(F.col("s.first_date").isNull(), F.lit("missing date")))
    return joined.select(
        "file_id", F.col("s.layout").alias("layout"),
        F.when(error.isNull(), assign_date(F.col("s.layout"), F.col("s.first_date"))).alias(
            "report_date"),
        error.isNull().alias("valid"), error.alias("error"),
        F.col("s.n_rows").cast("bigint").alias("n_rows"))
