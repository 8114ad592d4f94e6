"""Reading and writing the tables that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.session import scratch_dir
from holdwise.sources.tables import read_table


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def written(df: DataFrame, label: str, group_rows: int | None = None) -> DataFrame:
    """``df`` written as parquet below the shared checkpoint folder and read back.

    Cuts the lineage: later steps, and retries after a lost executor, read the
    files instead of running the plan again. Readers hold up to a row group in
    memory at once; for tables with large rows ``group_rows`` limits its rows.
    """
    path = scratch_dir(df.sparkSession, label)
    limits = {"parquet.block.row.count.limit": str(group_rows)} if group_rows else {}
    df.write.options(**limits).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and ``text`` (null text reads as empty), whatever else the table holds."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """crc32 of the id written in decimal, modulo ``divisor``: a fixed, even split of documents.

    A document without an id falls into remainder 0.
    """
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % divisor, F.lit(0))
