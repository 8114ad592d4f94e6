"""Keyed upsert, last-wins, classification backfill and the date-partitioned store."""

import contextlib
import datetime as dt
import io
import random

import pytest

from builders import files_df, no_cells, upload_df, upload_row
from holdwise.operators import staging as S
from holdwise.plans.store import rekey

D1, D2, D3 = dt.date(2025, 1, 1), dt.date(2025, 2, 1), dt.date(2025, 3, 1)


def staged_incoming(spark, files, rows):
    file_rows = S.file_rows(upload_df(spark, rows))
    staged = S.stage_files(files_df(spark, files), file_rows, no_cells(spark))
    keys = S.validate_keys(staged, file_rows)
    return staged, keys, S.incoming_rows(staged, file_rows, keys)


def table(store):
    return sorted((r.isin, r.report_date, r.account_code, r.nav, r.target_kind, r.class_type)
                  for r in store.read().collect())


def test_key_validation_errors(spark):
    files = [(1, 1, 0, "a.xlsx", 0, True, None), (2, 1, 1, "b.xlsx", 0, True, None),
             (3, 1, 2, "c.xls", 0, True, None), (4, 1, 3, "d.msg", 0, True, None)]
    rows = [upload_row(1, 0, "F1", D1, "A1"), upload_row(1, 1, "F2", D1, "  "),
            upload_row(2, 0, "F1", D1, "A1"), upload_row(2, 1, " F1", D1, "A1 "),
            upload_row(3, 0, "F1", D1, "A1"), upload_row(3, 1, "F2", D1, "A1"),
            upload_row(4, 0, "  ", D1, "A1")]
    staged, keys, _ = staged_incoming(spark, files, rows)
    got = {r.file_id: (r.error, r.rows, r.blank_keys, r.duplicate_keys) for r in keys.collect()}
    assert got == {1: ("blank key", 2, 1, 0), 2: ("duplicate key", 2, 0, 1), 3: (None, 2, 0, 0)}
    status = {r.file_id: r.error for r in staged.collect()}
    assert status[4] == "no holdings"


def test_staging_status_dates_and_errors(spark):
    files = [(1, 1, 0, "a.XLSX", 0, True, None), (2, 1, 1, "b.pdf", 0, True, None),
             (3, 1, 2, "c.xls", 0, True, None), (4, 1, 3, "d.xls", 0, False, D1)]
    rows = [upload_row(1, 0, "F1", dt.date(2026, 8, 3), "A1", layout="cathay"),
            upload_row(2, 0, "F1", D1, "A1"), upload_row(3, 0, "F1", None, "A1"),
            upload_row(3, 1, "F1", D1, "A1"), upload_row(4, 0, "F1", dt.date(2026, 8, 2), "A1"),
            upload_row(4, 0, "F1", dt.date(2026, 8, 2), "A1")]
    staged, _, _ = staged_incoming(spark, files, rows)
    got = {r.file_id: (r.valid, r.error, r.report_date, r.n_rows) for r in staged.collect()}
    assert got == {1: (True, None, dt.date(2026, 7, 31), 1), 2: (False, "unsupported", None, 1),
                   3: (False, "missing date", None, 2), 4: (True, None, dt.date(2026, 8, 2), 1)}
    eff = {r.file_id: (r.effective_date, r.overridden)
           for r in S.with_effective_date(staged).collect()}
    assert eff[4] == (dt.date(2026, 8, 2), False)  # unselected files keep their date


def _simulate(stored, files):
    """Store files one by one in plain Python: the definition of the sequential backfill."""
    def blank(v):
        return v is None or v.strip() == ""

    table = {(r["isin"].strip(), r["report_date"], r["account_code"].strip()): dict(r)
             for r in stored}
    for rows in files:
        newest = {}
        for (isin, day, account), r in table.items():
            for col in ("target_kind", "class_type"):
                if not blank(r[col]):
                    cand = (-day.toordinal(), account, r[col].strip())
                    if (isin, col) not in newest or cand < newest[(isin, col)]:
                        newest[(isin, col)] = cand
        filled = []
        for r in rows:
            r = dict(r)
            for col in ("target_kind", "class_type"):
                if blank(r[col]):
                    best = newest.get((r["isin"], col))
                    r[col] = best[2] if best else None
            filled.append(r)
        for r in filled:
            table[(r["isin"], r["report_date"], r["account_code"])] = r
    return sorted((k[0], k[1], k[2], r["nav"], r["target_kind"], r["class_type"])
                  for k, r in table.items())


def test_rekey_keeps_one_row_per_key(spark):
    rows = upload_df(spark, [upload_row(2, 0, "F1", D1, "A"), upload_row(1, 5, "F1", D1, "A"),
                             upload_row(1, 6, None, D1, "A"), upload_row(1, 7, "F2", None, "A")])
    got = rekey(rows, ["isin", "report_date", "account_code"], ["file_id", "row_no"]).collect()
    assert [(r.isin, r.n_source, r.file_id, r.row_no) for r in got] == [("F1", 2, 1, 5)]


def test_held_files_are_listed_unless_they_failed(spark):
    from holdwise.plans.store import held_or_done
    results = spark.createDataFrame([(1, 9, "completed", None, 4), (2, 9, "completed", None, 5), (3, 9, "failed", "blank key", 0)],
                                    "file_id long, batch_id long, status string, error string, imported_rows long")
    plan = spark.createDataFrame([(1, "write"), (2, "hold"), (3, "hold")], "file_id long, action string")
    got = sorted((r.file_id, r.status, r.imported_rows) for r in held_or_done(results, plan).collect())
    assert got == [(1, "completed", 4), (2, "held", 0), (3, "failed", 0)]


def plan_of(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()
