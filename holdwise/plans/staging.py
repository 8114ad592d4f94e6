"""Queries over staged uploads: acceptance, status, dates, key checks, observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdwise.functions.dates import display_date, iso_weekday, previous_weekday
from holdwise.functions.labels import layout_label
from holdwise.operators import sheets as SH
from holdwise.operators import staging as S
from holdwise.operators.merge import LACKS
from holdwise.session import checkpoint_root
from holdwise.sources.tables import read_table


class Upload:
    """The staged-upload tables of one folder, with the derived frames kept per instance.

    The de-duplicated file rows and the per-file status feed every later
    step (key checks, observations, conflicts, backfill, upsert), so each is
    computed once and checkpointed into the session's checkpoint folder:
    later steps read the written copy instead of re-running the staging
    plan, and a lost executor recomputes nothing before that point.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.report_files = read_table(spark, root, "report_files")
        self.upload_rows = read_table(spark, root, "upload_rows")
        self.sheet_cells = read_table(spark, root, "sheet_cells")
        self._rows = None
        self._staged = None
        self._keys = None

    @property
    def rows(self) -> DataFrame:
        if self._rows is None:
            checkpoint_root(self.spark)
            self._rows = S.file_rows(self.upload_rows).checkpoint(eager=True)
        return self._rows

    @property
    def staged(self) -> DataFrame:
        if self._staged is None:
            checkpoint_root(self.spark)
            self._staged = S.stage_files(self.report_files, self.rows,
                                         self.sheet_cells).checkpoint(eager=True)
        return self._staged

    @property
    def key_check(self) -> DataFrame:
        if self._keys is None:
            self._keys = S.validate_keys(self.staged, self.rows).checkpoint(eager=True)
        return self._keys

    def incoming(self) -> DataFrame:
        return S.incoming_rows(self.staged, self.rows, self.key_check)

    def observations(self) -> DataFrame:
        return S.observations(self.staged, self.rows)


class WholeUpload(Upload):
    """All staged files: those with delivered rows and the raw workbooks, whose parsed rows join them."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        checkpoint_root(spark)
        info = SH.sheet_info(self.sheet_cells).checkpoint(eager=True)
        parsed = SH.parse_sheets(self.sheet_cells, info).checkpoint(eager=True)
        self.workbooks = SH.workbook_status(info, parsed).checkpoint(eager=True)
        self.sheet_report = SH.sheet_report(info, parsed)
        self.parsed = parsed

    @property
    def rows(self) -> DataFrame:
        """Rows of either kind; those of workbooks have no remark column and say so in ``lacks``."""
        if self._rows is None:
            workbooks = S.sheet_file_ids(self.sheet_cells)
            delivered = S.file_rows(self.upload_rows.join(workbooks, "file_id", "left_anti"))
            delivered = delivered.withColumn(LACKS, F.lit(None).cast("array<string>"))
            place = F.row_number().over(Window.partitionBy("file_id").orderBy("sheet_idx", "row_idx")) - 1
            parsed = self.parsed.join(self.workbooks.where("valid"), "file_id", "left_semi").withColumn("row_no", place)
            parsed = parsed.withColumn("remark", F.lit(None).cast("string")).withColumn(LACKS, F.array(F.lit("remark")))
            self._rows = delivered.unionByName(parsed.select(*delivered.columns)).checkpoint(eager=True)
        return self._rows

    @property
    def staged(self) -> DataFrame:
        if self._staged is None:
            delivered = S.stage_files(self.report_files, self.rows, self.sheet_cells)
            self._staged = delivered.unionByName(S.stage_workbooks(self.report_files, self.workbooks)).checkpoint(eager=True)
        return self._staged


def file_acceptance(spark: SparkSession, root: str) -> DataFrame:
    """Suffix check of every staged file; unsupported files stay listed with an error."""
    files = read_table(spark, root, "report_files")
    ok = S.accepted_suffix("filename")
    return files.select("file_id", "filename", S.file_suffix("filename").alias("suffix"),
                        ok.alias("accepted"),
                        F.when(~ok, F.lit("unsupported")).alias("error"))


FILE_ACCEPTANCE_SQL = """
select file_id, filename, lower(coalesce(regexp_extract(filename, '\\.([^.]*)$', 1), '')) as suffix,
       lower(regexp_extract(filename, '\\.([^.]*)$', 1)) in ('xlsx', 'xls', 'msg') as accepted,
       case when lower(regexp_extract(filename, '\\.([^.]*)$', 1)) in ('xlsx', 'xls', 'msg')
            then null else 'unsupported' end as error
from report_files
"""


def stage_batch(spark: SparkSession, root: str) -> DataFrame:
    """Status of every staged file with delivered rows: validity, error, layout, date, rows."""
    return Upload(spark, root).staged.select(
        "file_id", "batch_id", "file_seq", "filename", "layout", "report_date", "valid", "error",
        "n_rows")


def display_date_query(spark: SparkSession, root: str) -> DataFrame:
    """Staged files' dates as yyyy/MM/dd, an em dash when there is none."""
    return Upload(spark, root).staged.select("file_id", display_date("report_date").alias("shown"))


def layout_labels(spark: SparkSession, root: str) -> DataFrame:
    """Custodian label of each staged file's layout."""
    return Upload(spark, root).staged.select("file_id", "layout", layout_label("layout").alias("label"))


def assign_report_date(spark: SparkSession, root: str) -> DataFrame:
    """Each delivered file's date from its first holdings row (check dates one weekday back)."""
    rows = S.file_rows(read_table(spark, root, "upload_rows"))
    summary = S.file_summary(rows)
    return summary.select("file_id", "layout", "first_date", "n_dates",
                          S.assign_date(F.col("layout"), F.col("first_date")).alias("assigned"))


def date_override(spark: SparkSession, root: str) -> DataFrame:
    """Batch date override applied to selected valid files; others keep their date."""
    staged = S.with_effective_date(Upload(spark, root).staged)
    return staged.select("file_id", "batch_id", "report_date", "effective_date", "overridden")


def key_validation(spark: SparkSession, root: str) -> DataFrame:
    """Blank and repeated holdings keys per selected valid file; such files are rejected."""
    return Upload(spark, root).key_check


def incoming_observations(spark: SparkSession, root: str) -> DataFrame:
    """Price observations that conflict checks compare (selected valid files, effective dates)."""
    return Upload(spark, root).observations().drop("row_no")


def selection_date_state(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: do the selected valid files share one date, several, or are there none."""
    staged = Upload(spark, root).staged
    chosen = F.col("selected") & F.col("valid")
    per_batch = staged.groupBy("batch_id").agg(
        F.count_if(chosen).alias("files"),
        F.countDistinct(F.when(chosen, F.col("report_date"))).alias("_dates"),
        F.max(F.when(chosen, F.col("report_date").isNull().cast("int"))).alias("_null"),
        F.min(F.when(chosen, F.col("report_date"))).alias("_date"))
    n_dates = F.col("_dates") + F.coalesce(F.col("_null"), F.lit(0))
    state = (F.when(F.col("files") == 0, F.lit("none"))
             .when(n_dates > 1, F.lit("mixed")).otherwise(F.lit("single")))
    return per_batch.select("batch_id", state.alias("state"),
                            F.when(state == "single", F.col("_date")).alias("report_date"),
                            F.col("files").cast("bigint").alias("files"))


def process_results(spark: SparkSession, root: str) -> DataFrame:
    """Result of a store run per selected staged file: completed or failed, error, rows."""
    return file_results(Upload(spark, root))


def file_results(up: Upload) -> DataFrame:
    """(file_id, batch_id, status, error, imported_rows) of every selected file, conflicts aside."""
    chosen = up.staged.where("selected")
    keys = up.key_check.select("file_id", F.col("error").alias("key_error"))
    joined = chosen.join(keys, "file_id", "left")
    error = F.when(~F.col("valid"), F.col("error")).otherwise(F.col("key_error"))
    status = F.when(error.isNull(), F.lit("completed")).otherwise(F.lit("failed"))
    return joined.select("file_id", "batch_id", status.alias("status"), error.alias("error"),
                         F.when(error.isNull(), F.col("n_rows")).otherwise(F.lit(0)).cast(
                             "bigint").alias("imported_rows"))


def normalize_canonical(spark: SparkSession, root: str) -> DataFrame:
    """Delivered rows cleaned: trimmed text, blanks to null, non-finite numbers to null."""
    rows = S.delivered_rows(read_table(spark, root, "upload_rows"))
    return S.normalize_rows(rows)


def canonical_projection(spark: SparkSession, root: str) -> DataFrame:
    """Delivered rows projected onto the fifteen canonical columns in fixed order."""
    return S.canonical_projection(read_table(spark, root, "upload_rows"))


CANONICAL_PROJECTION_SQL = """
select report_date, account_code, account_name, isin, target_name, target_kind, class_type, units, nav,
       currency, mv_account, mv_target, issue_size, nav_ratio, asset_ratio from upload_rows
"""


def previous_weekday_query(spark: SparkSession, root: str) -> DataFrame:
    """Each delivered check date with the previous business weekday and its ISO weekday."""
    dates = read_table(spark, root, "upload_rows").select("report_date").where(
        F.col("report_date").isNotNull()).distinct()
    return dates.select("report_date", previous_weekday("report_date").alias("previous"),
                        iso_weekday("report_date").cast("int").alias("weekday"))


PREVIOUS_WEEKDAY_SQL = """
select report_date,
       cast(report_date - case isodow(report_date) when 1 then 3 when 7 then 2 else 1 end as date) as previous,
       cast(isodow(report_date) as integer) as weekday
from (select distinct report_date from upload_rows where report_date is not null)
"""



# SQL statement of the staged-file status, shared by the SQL of the staging
# queries: files without sheet grids, their deduplicated non-blank rows, the
# first row's layout and date, the error and the assigned date.
def _trim(expr: str) -> str:
    from holdwise.plans.common import sql_trim
    return sql_trim(expr)


STAGED_SQL = f"""
sheet_ids as (select distinct file_id from sheet_cells),
files as (select * from report_files where file_id not in (select file_id from sheet_ids)),
dedup as (select * exclude (rn) from (select *, row_number() over (partition by file_id, row_no) as rn
                                      from upload_rows) where rn = 1),
fr as (select * from dedup where coalesce({_trim('isin')}, '') <> ''),
summ as (select file_id, count(*) as n_rows, first(layout order by row_no) as layout,
                first(report_date order by row_no) as first_date from fr group by file_id),
st0 as (select f.*, s.layout, coalesce(s.n_rows, 0) as n_rows, s.first_date,
           case when lower(regexp_extract(filename, '\\.([^.]*)$', 1)) not in ('xlsx', 'xls', 'msg')
                then 'unsupported'
                when coalesce(s.n_rows, 0) = 0 then 'no holdings'
                when s.first_date is null then 'missing date' end as error
        from files f left join summ s using (file_id)),
staged as (select *, error is null as valid,
             case when error is null then
               case when layout = 'cathay' then cast(first_date - case isodow(first_date) when 1 then 3
                    when 7 then 2 else 1 end as date) else first_date end end as report_date
           from st0),
eff as (select *, case when selected and valid and override_date is not null then override_date
                       else report_date end as effective_date from staged)
"""

STAGE_BATCH_SQL = f"""
with {STAGED_SQL}
select file_id, batch_id, file_seq, filename, layout, report_date, valid, error, n_rows from staged
"""

KEY_VALIDATION_SQL = f"""
with {STAGED_SQL},
k as (select fr.file_id, coalesce({_trim('fr.isin')}, '') as ki, e.effective_date as kd,
             coalesce({_trim('fr.account_code')}, '') as ka
      from fr join eff e using (file_id) where e.selected and e.valid),
pk as (select file_id, ki, kd, ka, count(*) as n,
              sum(case when ki = '' or ka = '' or kd is null then 1 else 0 end) as b
       from k group by all),
pf as (select file_id, sum(n) as rows, sum(b) as blank_keys,
              count(*) filter (where n > 1) as duplicate_keys from pk group by file_id),
v as (select e.file_id, coalesce(rows, 0) as rows, coalesce(blank_keys, 0) as blank_keys,
             coalesce(duplicate_keys, 0) as duplicate_keys
      from eff e left join pf using (file_id) where e.selected and e.valid)
select file_id, cast(rows as bigint) as rows, cast(blank_keys as bigint) as blank_keys,
       cast(duplicate_keys as bigint) as duplicate_keys,
       not (rows = 0 or blank_keys > 0 or duplicate_keys > 0) as valid,
       case when rows = 0 then 'no data rows' when blank_keys > 0 then 'blank key'
            when duplicate_keys > 0 then 'duplicate key' end as error
from v
"""

OBSERVATIONS_SQL = f"""
obs as (select cast(fr.file_id as varchar) || ':' ||
               cast(row_number() over (partition by fr.file_id order by fr.row_no) - 1 as varchar)
                 as observation_id,
               fr.file_id, e.batch_id, e.filename,
               cast(row_number() over (partition by fr.file_id order by fr.row_no) - 1 as integer) as obs_index,
               coalesce({_trim('fr.isin')}, '') as isin, coalesce({_trim('fr.account_code')}, '') as account,
               e.effective_date as report_date,
               case when isfinite(fr.nav) then fr.nav end as nav
        from fr join eff e using (file_id) where e.selected and e.valid)
"""

INCOMING_OBSERVATIONS_SQL = f"""
with {STAGED_SQL}, {OBSERVATIONS_SQL}
select * from obs
"""

DATE_OVERRIDE_SQL = f"""
with {STAGED_SQL}
select file_id, batch_id, report_date, effective_date,
       coalesce(selected and valid and override_date is not null, false) as overridden from eff
"""

PROCESS_RESULTS_SQL = f"""
with kv as ({KEY_VALIDATION_SQL}), {STAGED_SQL}
select s.file_id, s.batch_id,
       case when not s.valid or kv.error is not null then 'failed' else 'completed' end as status,
       case when not s.valid then s.error else kv.error end as error,
       cast(case when s.valid and kv.error is null then s.n_rows else 0 end as bigint) as imported_rows
from staged s left join kv using (file_id) where s.selected
"""

DISPLAY_DATE_SQL = f"""
with {STAGED_SQL}
select file_id, coalesce(strftime(report_date, '%Y/%m/%d'), '—') as shown from staged
"""

LAYOUT_LABELS_SQL = f"""
with {STAGED_SQL}
select file_id, layout, case layout when 'cathay' then '國泰世華' when 'ctbc' then '中信'
                             else '無法辨識' end as label from staged
"""

ASSIGN_REPORT_DATE_SQL = f"""
with {STAGED_SQL},
a as (select file_id, first(layout order by row_no) as layout, first(report_date order by row_no) as first_date,
             count(distinct report_date) + max(case when report_date is null then 1 else 0 end) as n_dates
      from fr group by file_id)
select file_id, layout, first_date, n_dates,
       case when layout = 'cathay' then cast(first_date - case isodow(first_date) when 1 then 3 when 7 then 2
                                                             else 1 end as date)
            else first_date end as assigned
from a
"""

SELECTION_DATE_STATE_SQL = f"""
with {STAGED_SQL},
c as (select batch_id,
             count(*) filter (where selected and valid) as files,
             count(distinct report_date) filter (where selected and valid)
               + coalesce(max(case when selected and valid and report_date is null then 1 end), 0) as n_dates,
             min(report_date) filter (where selected and valid) as d
      from staged group by batch_id)
select batch_id, case when files = 0 then 'none' when n_dates > 1 then 'mixed' else 'single' end as state,
       case when files > 0 and n_dates <= 1 then d end as report_date, files
from c
"""


def _normalized_columns(prefix: str = "") -> str:
    from holdwise.plans.common import sql_trim
    text = ["account_code", "account_name", "isin", "target_name", "target_kind", "class_type",
            "currency", "remark"]
    doubles = ["units", "nav", "mv_account", "mv_target", "nav_ratio", "asset_ratio"]
    cols = []
    for c in ["file_id", "row_no", "layout", "report_date", "account_code", "account_name", "isin",
              "target_name", "target_kind", "class_type", "units", "nav", "currency", "mv_account",
              "mv_target", "issue_size", "nav_ratio", "asset_ratio", "remark"]:
        if c in text:
            cols.append(f"nullif({sql_trim(prefix + c)}, '') as {c}")
        elif c in doubles:
            cols.append(f"case when isfinite({prefix}{c}) then {prefix}{c} end as {c}")
        else:
            cols.append(f"{prefix}{c} as {c}")
    return ", ".join(cols)


NORMALIZE_CANONICAL_SQL = f"""
with dedup as (select * exclude (rn) from (select *, row_number() over (partition by file_id, row_no) as rn
                                           from upload_rows) where rn = 1)
select {_normalized_columns()} from dedup
"""
