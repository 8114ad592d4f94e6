"""Small staged-upload and holdings frames built by the tests (all values made up)."""

import datetime as dt

UPLOAD_SCHEMA = ("file_id long, row_no int, layout string, report_date date, account_code string, "
                 "account_name string, isin string, target_name string, target_kind string, "
                 "class_type string, units double, nav double, currency string, mv_account double, "
                 "mv_target double, issue_size long, nav_ratio double, asset_ratio double, "
                 "remark string")
FILES_SCHEMA = ("file_id long, batch_id long, file_seq int, filename string, archive_id long, "
                "uploaded_at timestamp_ntz, selected boolean, override_date date")
HOLDINGS_SCHEMA = ("isin string, report_date date, account_code string, account_name string, "
                   "target_name string, target_kind string, class_type string, units double, "
                   "nav double, currency string, mv_account double, mv_target double, "
                   "issue_size long, nav_ratio double, asset_ratio double, remark string")
CELLS_SCHEMA = "file_id long, sheet_name string, sheet_idx int, row_idx int, cells array<string>"

BASE_TIME = dt.datetime(2026, 1, 1, 9, 0, 0)


def holding(isin, day, account, nav=10.0, kind=None, cls=None, **extra):
    row = dict(isin=isin, report_date=day, account_code=account, account_name=f"acct {account}",
               target_name=f"name {isin}", target_kind=kind, class_type=cls, units=1.0, nav=nav,
               currency="USD", mv_account=nav, mv_target=nav, issue_size=100, nav_ratio=1.0,
               asset_ratio=0.1, remark=None)
    row.update(extra)
    return row


def holdings_df(spark, rows):
    cols = [c.split()[0] for c in HOLDINGS_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], HOLDINGS_SCHEMA)


def upload_row(file_id, row_no, isin, day, account, nav=10.0, kind=None, cls=None,
               layout="ctbc", **extra):
    row = holding(isin, day, account, nav, kind, cls, **extra)
    row.update(file_id=file_id, row_no=row_no, layout=layout)
    return row


def upload_df(spark, rows):
    cols = [c.split()[0] for c in UPLOAD_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], UPLOAD_SCHEMA)


def files_df(spark, files):
    """files: (file_id, batch_id, file_seq, filename, minutes_after_base, selected, override)."""
    rows = [(f, b, s, name, None, BASE_TIME + dt.timedelta(minutes=m), sel, ov)
            for f, b, s, name, m, sel, ov in files]
    return spark.createDataFrame(rows, FILES_SCHEMA)


def no_cells(spark):
    return spark.createDataFrame([], CELLS_SCHEMA)
