"""Streaming price check of staged rows against stored prices and each other.

An observation is a priced row (finite nav, non-blank trimmed isin) of a
selected file, at the file's effective date. It alerts when a stored row of
the same (isin, date) has a different finite nav, or when any other
observation of that key, from any batch, has a different nav. Because its
own value is one of the key's values, an observation's number of distinct
disagreeing values is the key's number of distinct values minus one.

A file's first row decides its date, and the rows of a file may arrive in
several micro-batches. So each micro-batch keeps its rows as they are (one
folder per batch, rewritten whole on a replay), and dates come from all rows
of a file that have arrived. A batch writes the alerts of the keys it touches;
``current`` gives those of everything that has arrived, whatever its order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.functions.numbers import finite_or_null
from holdwise.functions.text import key_text
from holdwise.operators import staging as S
from holdwise.sources.store import path_exists

KEY = ["isin", "report_date"]
NEEDED = ["file_id", "row_no", "layout", "report_date", "isin", "nav"]


class PriceAlerts:
    def __init__(self, spark: SparkSession, folder: str, holdings: DataFrame,
                 report_files: DataFrame, sheet_cells: DataFrame | None = None):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.holdings, self.report_files, self.sheet_cells = holdings, report_files, sheet_cells

    def arrived(self) -> DataFrame:
        """Rows of all micro-batches so far."""
        path = f"{self.folder}/rows"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame(
                [], "file_id long, row_no int, layout string, report_date date, isin string, nav double")
        return self.spark.read.parquet(path).select(*NEEDED)

    def observations(self) -> DataFrame:
        rows = S.file_rows(self.arrived())
        cells = (self.sheet_cells if self.sheet_cells is not None
                 else self.spark.createDataFrame([], "file_id long"))
        staged = S.with_effective_date(S.stage_files(self.report_files, rows, cells))
        chosen = staged.where(F.col("selected") & F.col("effective_date").isNotNull()).select(
            "file_id", "effective_date")
        obs = rows.join(chosen, "file_id").select(
            "file_id", "row_no", key_text("isin").alias("isin"),
            F.col("effective_date").alias("report_date"), finite_or_null("nav").alias("nav"))
        return obs.where(F.col("nav").isNotNull())

    def alerts(self, obs: DataFrame) -> DataFrame:
        """One row per observation that disagrees, with its number of distinct disagreeing values."""
        stored = (self.holdings.select(*KEY, finite_or_null("nav").alias("nav"))
                  .where(F.col("nav").isNotNull()).join(obs.select(*KEY).distinct(), KEY, "left_semi"))
        values = obs.select(*KEY, "nav").unionByName(stored).groupBy(*KEY).agg(
            F.countDistinct("nav").alias("n_distinct"))
        return obs.join(values.where(F.col("n_distinct") > 1), KEY).select(
            "file_id", "row_no", *KEY, "nav", (F.col("n_distinct") - 1).alias("n_values"))

    def process_batch(self, batch: DataFrame, epoch_id: int) -> None:
        batch.select(*NEEDED).write.mode("overwrite").parquet(f"{self.folder}/rows/epoch={epoch_id}")
        files = self.spark.read.parquet(f"{self.folder}/rows/epoch={epoch_id}").select("file_id").distinct()
        obs = self.observations()
        keys = obs.join(files, "file_id", "left_semi").select(*KEY).distinct()
        self.alerts(obs.join(keys, KEY, "left_semi")).write.mode("overwrite").parquet(
            f"{self.folder}/alerts/epoch={epoch_id}")

    def current(self) -> DataFrame:
        """The alerts of everything that has arrived."""
        return self.alerts(self.observations())

    def start(self, stream: DataFrame, checkpoint: str):
        return (stream.writeStream.foreachBatch(self.process_batch)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
