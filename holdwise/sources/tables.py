"""Reading the service's tables from a folder of parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdwise.schema import STORED_SCHEMA

TABLES = ["holdings", "upload_rows", "sheet_cells", "report_files",
          "archive_entries", "process_attempts"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the folder ``root`` (a parquet file or folder named ``name.parquet``)."""
    return spark.read.parquet(table_path(root, name))


def empty_store(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], STORED_SCHEMA)


def read_table_stream(spark: SparkSession, root: str, name: str, **options) -> DataFrame:
    """One table of ``root`` read as a file stream (new files are picked up as they land).

    A table stored as a folder streams that folder; a table stored as one
    parquet file streams through a glob matching exactly that file.
    """
    from holdwise.sources.store import path_exists
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if path_exists(spark, path) and not fs.getFileStatus(fs_path).isDirectory():
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.parquet(path)
