"""Incremental ingest of staged report rows into the holdings store.

Staged rows arrive as a file stream. Every micro-batch lands its rows and
brings them into the table, so the table and its summaries are usable after each.
The result is always that of storing all report files one by one in upload order,
though a report's rows may be spread over micro-batches and reports may arrive late:

* reports that follow all stored ones are applied to the latest version;
* a report that belongs before stored ones, or brings further rows, goes back
  to the version from before its place, and the reports after it are applied again.

A version lists the files that went into it, so it and they are published in one
step. A micro-batch that is replayed after a crash lands copies, which count
once, and finds its files applied or applies them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.operators import staging as S
from holdwise.sources.store import REJECTED, HoldingsStore, Version

APPLIED = "applied"


def _place(files: DataFrame) -> Column:
    """Upload order of report files as numbers: time, position in the batch, id."""
    return F.struct(F.unix_micros(F.col("uploaded_at").cast("timestamp")).alias("t"),
                    F.col("file_seq").cast("long").alias("n"), F.col("file_id").cast("long").alias("f"))


class HoldingsIngest:
    """The work of the incremental ingest into one store.

    ``on_step`` is called with "landed" when a micro-batch's rows are kept and with
    "staged" once a new version is complete and about to be published; an exception
    from it stops the ingest there.
    """

    def __init__(self, spark: SparkSession, store: HoldingsStore, report_files: DataFrame,
                 sheet_cells: DataFrame | None = None, on_step: Callable[[str], None] | None = None):
        self.spark = spark
        self.store = store
        self.report_files = report_files.withColumn("_place", _place(report_files))
        self.sheet_cells = sheet_cells if sheet_cells is not None else spark.createDataFrame([], "file_id long")
        self.on_step = on_step or (lambda step: None)

    def process_batch(self, batch: DataFrame, epoch_id: int) -> None:
        landing = uuid.uuid4().hex
        batch.write.parquet(f"{self.store.path}/_landed/landing={landing}")
        rows = self.spark.read.schema(batch.schema).parquet(f"{self.store.path}/_landed/landing={landing}")
        files = rows.select("file_id").distinct()
        files.write.parquet(f"{self.store.path}/_landed_files/landing={landing}")
        self.on_step("landed")
        self._apply(self.spark.read.schema("file_id long").parquet(f"{self.store.path}/_landed_files/landing={landing}"), batch.schema)

    def _landed(self, files: DataFrame, schema) -> DataFrame:
        """All rows of the given files; only landings that hold some are opened."""
        index = self.spark.read.schema("file_id long, landing string").parquet(f"{self.store.path}/_landed_files")
        landings = [r[0] for r in index.join(files, "file_id", "left_semi").select("landing").distinct().collect()]
        if not landings:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).parquet(*[f"{self.store.path}/_landed/landing={n}" for n in landings])
        return rows.join(files, "file_id", "left_semi")

    def _counts(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy("file_id").agg(F.countDistinct("row_no").alias("rows"))

    def _base(self, first: list[int]) -> Version:
        """The latest version without any file from the place ``first`` on."""
        version = self.store.version()
        while version.label is not None and version.label >= first:
            version = self.store.version(version.parent)
        return version

    def _apply(self, arrived: DataFrame, schema) -> None:
        """Bring the arrived files into the table; nothing happens if their rows are all known."""
        arrived = self._counts(self._landed(arrived, schema))
        applied = self.store.noted(APPLIED)
        if applied is not None:
            arrived = arrived.join(applied, ["file_id", "rows"], "left_anti")
        first = self.report_files.join(arrived, "file_id", "left_semi").agg(F.min("_place")).first()[0]
        if first is None:
            return
        base = self._base(list(first))
        files = self.report_files
        if base.label is not None:
            files = files.where(F.col("_place") > F.struct(*[F.lit(v).cast("long") for v in base.label]))
        index = self.spark.read.schema("file_id long").parquet(f"{self.store.path}/_landed_files")
        files = files.join(index, "file_id", "left_semi").checkpoint(eager=True)
        landed = self._landed(files.select("file_id"), schema).checkpoint(eager=True)
        rows = S.file_rows(landed).checkpoint(eager=True)
        staged = S.stage_files(files, rows, self.sheet_cells).checkpoint(eager=True)
        keys = S.validate_keys(staged, rows).checkpoint(eager=True)
        from holdwise.plans.store import apply_files
        apply_files(self.store, S.incoming_rows(staged, rows, keys), onto=base.number,
                    before_publish=lambda: self.on_step("staged"), label=list(files.agg(F.max("_place")).first()[0]),
                    notes={REJECTED: S.rejected_files(staged, keys), APPLIED: self._counts(landed)})


def start_ingest(stream: DataFrame, ingest: HoldingsIngest, checkpoint: str,
                 available_now: bool = True):
    """Start bringing a stream of staged rows into the store."""
    writer = (stream.writeStream.foreachBatch(ingest.process_batch)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
