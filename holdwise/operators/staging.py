"""Staging of delivered report files: status, dates, key checks, observations.

Delivered rows (``upload_rows``) are clustered by ``file_id`` once; the
de-duplication of repeated rows, every per-file aggregate and the per-file
row numbering then reuse that one hash partitioning. A file is one report,
so a per-file group stays bounded however large the data set grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdwise.functions.dates import previous_weekday
from holdwise.functions.numbers import finite_or_null
from holdwise.functions.text import clean_text, is_blank, key_text
from holdwise.schema import ACCEPTED_SUFFIXES, CANONICAL_COLUMNS, DOUBLE_COLUMNS, STORED_COLUMNS


def file_suffix(name: Column | str) -> Column:
    """Lower-cased text after the last '.', '' when there is none."""
    c = F.col(name) if isinstance(name, str) else name
    return F.lower(F.regexp_extract(c, r"\.([^.]*)$", 1))


def accepted_suffix(name: Column | str) -> Column:
    return file_suffix(name).isin(ACCEPTED_SUFFIXES)


def delivered_rows(upload_rows: DataFrame) -> DataFrame:
    """Delivered rows clustered by file, exact repeats of (file_id, row_no) once."""
    return upload_rows.repartition("file_id").dropDuplicates(["file_id", "row_no"])


def file_rows(upload_rows: DataFrame) -> DataFrame:
    """Holdings rows of each file: repeats once, rows with a blank ISIN dropped."""
    return delivered_rows(upload_rows).where(~is_blank("isin"))


def normalize_rows(rows: DataFrame) -> DataFrame:
    """Trimmed text (blanks to null) and finite-or-null doubles; other columns unchanged."""
    out = []
    for name, dtype in rows.dtypes:
        if name == "layout":
            out.append(F.col(name))
        elif dtype == "string":
            out.append(clean_text(name).alias(name))
        elif name in DOUBLE_COLUMNS:
            out.append(finite_or_null(name).alias(name))
        else:
            out.append(F.col(name))
    return rows.select(*out)


def canonical_projection(rows: DataFrame) -> DataFrame:
    """The fifteen canonical columns in fixed order; absent ones as typed nulls."""
    from holdwise.schema import CANONICAL_TYPES
    return rows.select(*[F.col(c) if c in rows.columns else F.lit(None).cast(CANONICAL_TYPES[c]).alias(c)
                         for c in CANONICAL_COLUMNS])


def _count_distinct_with_null(c: str) -> Column:
    return F.countDistinct(c) + F.max(F.col(c).isNull().cast("int"))


def file_summary(rows: DataFrame) -> DataFrame:
    """Per file: row count, first row's layout and date, number of dates (null counts)."""
    first = F.min_by(F.struct("layout", "report_date"), F.col("row_no"))
    return rows.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_rows"), first.alias("_first"),
        _count_distinct_with_null("report_date").alias("n_dates")).select(
        "file_id", "n_rows", "n_dates", F.col("_first.layout").alias("layout"),
        F.col("_first.report_date").alias("first_date"))


def assign_date(layout: Column, first_date: Column) -> Column:
    """The data date of a file: metadata-layout check dates move back one weekday."""
    return F.when(layout == "cathay", previous_weekday(first_date)).otherwise(first_date)


def sheet_file_ids(sheet_cells: DataFrame) -> DataFrame:
    return sheet_cells.select("file_id").distinct()


def stage_files(report_files: DataFrame, rows: DataFrame, sheet_cells: DataFrame) -> DataFrame:
    """One status row per staged file whose content arrived as delivered rows (or none).

    ``rows`` are the files' holdings rows (``file_rows``). Nothing is
    written; bad files stay listed with their error.
    """
    files = report_files.join(sheet_file_ids(sheet_cells), "file_id", "left_anti")
    summary = file_summary(rows)
    joined = files.join(summary, "file_id", "left")
    error = (F.when(~accepted_suffix("filename"), F.lit("unsupported"))
             .when(F.coalesce(F.col("n_rows"), F.lit(0)) == 0, F.lit("no holdings"))
             .when(F.col("first_date").isNull(), F.lit("missing date")))
    staged = joined.withColumn("error", error).withColumn("valid", F.col("error").isNull())
    return staged.select(
        "file_id", "batch_id", "file_seq", "filename", "layout",
        F.when(F.col("valid"), assign_date(F.col("layout"), F.col("first_date"))).alias("report_date"),
        "valid", "error", F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        "selected", "override_date", "uploaded_at", "archive_id")


def stage_workbooks(report_files: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Status rows like those of ``stage_files`` for raw workbooks, from their parse status."""
    joined = report_files.join(workbooks.withColumnRenamed("error", "parse_error"), "file_id")
    error = (F.when(~accepted_suffix("filename"), F.lit("unsupported")).when(F.col("parse_error").isNotNull(), F.col("parse_error"))
             .when(F.col("report_date").isNull(), F.lit("missing date")))
    return joined.withColumn("error", error).select(
        "file_id", "batch_id", "file_seq", "filename", "layout", F.when(error.isNull(), F.col("report_date")).alias("report_date"),
        error.isNull().alias("valid"), "error", "n_rows", "selected", "override_date", "uploaded_at", "archive_id")


def with_effective_date(staged: DataFrame) -> DataFrame:
    """Effective date: the batch override for selected valid files, else the staged date."""
    use = F.col("selected") & F.col("valid") & F.col("override_date").isNotNull()
    return staged.withColumn("overridden", F.coalesce(use, F.lit(False))).withColumn(
        "effective_date", F.when(use, F.col("override_date")).otherwise(F.col("report_date")))


def selected_valid(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("selected") & F.col("valid"))


def keyed_rows(staged: DataFrame, rows: DataFrame) -> DataFrame:
    """File rows of the given staged files with their key (trimmed isin, effective date, trimmed account)."""
    eff = with_effective_date(staged).select("file_id", "effective_date")
    return rows.join(eff, "file_id").withColumn("k_isin", key_text("isin")).withColumn(
        "k_account", key_text("account_code"))


def validate_keys(staged: DataFrame, rows: DataFrame) -> DataFrame:
    """Per selected valid file: rows, blank keys, repeated keys, and the verdict.

    One aggregation per (file, key) and one per file; both keyed by file, so
    they share the rows' file clustering.
    """
    chosen = selected_valid(staged)
    keyed = keyed_rows(chosen, rows)
    blank = (F.col("k_isin") == "") | (F.col("k_account") == "") | F.col("effective_date").isNull()
    per_key = keyed.groupBy("file_id", "k_isin", "effective_date", "k_account").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(blank.cast("int")).alias("_blank"))
    per_file = per_key.groupBy("file_id").agg(
        F.sum("_n").alias("rows"), F.sum("_blank").alias("blank_keys"),
        F.count_if(F.col("_n") > 1).alias("duplicate_keys"))
    out = chosen.select("file_id").join(per_file, "file_id", "left").fillna(
        0, subset=["rows", "blank_keys", "duplicate_keys"])
    error = (F.when(F.col("rows") == 0, F.lit("no data rows"))
             .when(F.col("blank_keys") > 0, F.lit("blank key"))
             .when(F.col("duplicate_keys") > 0, F.lit("duplicate key")))
    return out.select("file_id", F.col("rows").cast("bigint").alias("rows"),
                      F.col("blank_keys").cast("bigint").alias("blank_keys"),
                      F.col("duplicate_keys").cast("bigint").alias("duplicate_keys"),
                      error.isNull().alias("valid"), error.alias("error"))


def rejected_files(staged: DataFrame, key_check: DataFrame) -> DataFrame:
    """Selected files that cannot be stored, with their error (staging or key checks)."""
    chosen = staged.where("selected").select("file_id", "batch_id", "filename", "valid", F.col("error").alias("stage_error"))
    joined = chosen.join(key_check.select("file_id", F.col("error").alias("key_error")), "file_id", "left")
    error = F.when(~F.col("valid"), F.col("stage_error")).otherwise(F.col("key_error"))
    return joined.where(error.isNotNull()).select("file_id", "batch_id", "filename", error.alias("error"))


def observations(staged: DataFrame, rows: DataFrame) -> DataFrame:
    """Price observations of selected valid files: one per file row, numbered within the file."""
    chosen = with_effective_date(selected_valid(staged)).select(
        "file_id", "batch_id", "filename", "effective_date")
    w = Window.partitionBy("file_id").orderBy("row_no")
    obs = rows.join(chosen, "file_id").withColumn(
        "obs_index", (F.row_number().over(w) - 1).cast("int"))
    return obs.select(
        F.concat_ws(":", F.col("file_id").cast("string"), F.col("obs_index").cast("string")).alias(
            "observation_id"),
        "file_id", "batch_id", "filename", "obs_index", key_text("isin").alias("isin"),
        key_text("account_code").alias("account"), F.col("effective_date").alias("report_date"),
        finite_or_null("nav").alias("nav"), "row_no")


def incoming_rows(staged: DataFrame, rows: DataFrame, key_check: DataFrame) -> DataFrame:
    """Rows to store: normalized rows of selected, valid, key-valid files at their effective date.

    Carries the file order (uploaded_at, file_seq, file_id) for last-wins.
    """
    ok = key_check.where("valid").select("file_id")
    files = with_effective_date(selected_valid(staged)).join(ok, "file_id", "left_semi").select(
        "file_id", "effective_date", "uploaded_at", "file_seq", "batch_id")
    norm = normalize_rows(rows)
    return norm.join(files, "file_id").withColumn("report_date", F.col("effective_date")).drop(
        "effective_date")


def stored_projection(df: DataFrame) -> DataFrame:
    """Rows in the stored table's column order (absent columns as typed nulls)."""
    from holdwise.schema import CANONICAL_TYPES
    from pyspark.sql import types as T
    return df.select(*[F.col(c) if c in df.columns else
                       F.lit(None).cast(CANONICAL_TYPES.get(c, T.StringType())).alias(c)
                       for c in STORED_COLUMNS])
