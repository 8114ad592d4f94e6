"""Queries over the raw bytes of report files: workbooks, zip archives and mail messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.operators import sheets as SH
from holdwise.session import checkpoint_root
from holdwise.sources.mailed import report_workbooks
from holdwise.sources.tables import read_table
from holdwise.sources.workbooks import read_workbooks

# What custodians encrypt their archives with, unless a caller names another password.
ARCHIVE_PASSWORD = "harbor-lantern-26"
WORKBOOK = ["source", "source_id", "archive_no", "entry_no"]
NO_DATE_ERROR = "no report date"


def _suffix(*suffixes: str) -> Column:
    return F.lower("filename").rlike(rf"\.({'|'.join(suffixes)})$")


def workbook_cells(spark: SparkSession, root: str) -> DataFrame:
    """Cell grids of all sheets of the uploaded workbooks; damaged files are listed with an error."""
    return read_workbooks(read_table(spark, root, "workbook_files").where(_suffix("xlsx", "xls")))


def archive_workbooks(spark: SparkSession, root: str, password: str = ARCHIVE_PASSWORD) -> DataFrame:
    """Report workbooks out of archives, uploaded or mailed; archives and messages that fail are listed with an error."""
    return report_workbooks(read_table(spark, root, "archive_blobs"),
                            read_table(spark, root, "workbook_files").where(_suffix("msg")), password)


def _read_reports(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Parsed rows of every workbook, and a status row for every workbook, archive and message."""
    checkpoint_root(spark)
    uploaded = read_table(spark, root, "workbook_files").where(_suffix("xlsx", "xls")).select(
        F.lit("file").alias("source"), F.col("file_id").alias("source_id"), F.lit(-1).alias("archive_no"), F.lit(-1).alias("entry_no"),
        F.col("filename").alias("label"), "content", F.lit(None).cast("string").alias("error"))
    books = uploaded.unionByName(archive_workbooks(spark, root)).withColumn("file_id", F.concat_ws("/", *WORKBOOK))
    # Unpacking and decrypting is the dear part, so each workbook is read once, into its cells.
    cells = read_workbooks(books.where("error is null")).checkpoint(eager=True)
    good = cells.where("error is null").drop("error")
    info = SH.sheet_info(good).checkpoint(eager=True)
    parsed = SH.parse_sheets(good, info).checkpoint(eager=True)
    status = SH.workbook_status(info, parsed)
    damaged = cells.where("error is not null").select("file_id", F.col("error").alias("damage"))
    error = F.coalesce("unpacked", "damage", "book_error", F.when(F.col("layout").isNull(), "no recognized holdings table"),
                       F.when(F.col("report_date").isNull(), NO_DATE_ERROR))
    listed = (books.select(*WORKBOOK, "label", "file_id", F.col("error").alias("unpacked")).join(damaged, "file_id", "left")
              .join(status.withColumnRenamed("error", "book_error"), "file_id", "left")
              .select(*WORKBOOK, "label", "file_id", "layout", "report_date", F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
                      error.alias("error")))
    return parsed, listed


def read_report_files(spark: SparkSession, root: str) -> DataFrame:
    """Holdings rows of every readable report, uploaded, zipped or mailed, under the date of their workbook."""
    parsed, listed = _read_reports(spark, root)
    good = listed.where("error is null").select("file_id", *WORKBOOK, "report_date")
    values = [c for c in SH.PARSED_COLUMNS if c not in ("file_id", "sheet_idx", "row_idx", "isin", "report_date")]
    return parsed.drop("report_date").join(good, "file_id").select(
        *WORKBOOK, "sheet_idx", "row_idx", "layout", "isin", "report_date", *values)


def report_file_status(spark: SparkSession, root: str) -> DataFrame:
    """What became of every report workbook, and every archive and message that gave none: rows read, or the error."""
    return _read_reports(spark, root)[1].drop("file_id")
