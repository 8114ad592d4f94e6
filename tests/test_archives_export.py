"""Archive listings, CSV export and the store-attempt log (inputs made up for the tests)."""

import datetime as dt
import os
from holdwise.operators import attempts as AT

ENTRY_SCHEMA = ("archive_id long, message_name string, archive_name string, entry_no int, "
                "entry_name_raw binary, utf8_flag boolean, is_dir boolean, encrypted boolean, "
                "size_bytes long, open_error string")


def entries(spark):
    def e(aid, archive, no, name, utf8=True, is_dir=False, error=None, raw=None):
        raw = raw if raw is not None else (None if name is None else
                                           bytearray(name.encode("utf-8" if utf8 else "cp950")))
        return (aid, "mail.msg", archive, no, raw, utf8, is_dir, False, 10, error)
    rows = [e(1, "國壽越權報表_20260626.zip", 0, "DC029_20260626.xlsx"),
            e(1, "國壽越權報表_20260626.zip", 1, "nested/DC030_20260626.xlsx"),
            e(1, "國壽越權報表_20260626.zip", 2, "ignore.txt"),
            e(2, "in/20260708_reports.zip", 0, "越權檢核115-7-8.xls", utf8=False),
            e(2, "in/20260708_reports.zip", 1, "DC029_20260626.xlsx"),
            e(3, "other.zip", 0, "DC029_20260626.xlsx"),
            (4, "mail.msg", "國壽越權報表.zip", None, None, None, None, None, None, "bad password"),
            e(5, "C:\\up\\20260708x.ZIP", 0, "dc031_20260708.XLS"),
            e(5, "C:\\up\\20260708x.ZIP", 1, "越權檢核115-7-8.xls"),
            e(6, "國壽越權報表_1.zip", 0, "folder", is_dir=True),
            e(7, "國壽越權報表_2.zip", 0, None, utf8=False, raw=bytearray(b"\x81\x30dc.txt"))]
    return spark.createDataFrame(rows, ENTRY_SCHEMA)


def export_frame(spark, rows):
    return spark.createDataFrame(rows, "account_code string, target_name string, units double, "
                                       "issue_size long")


ATTEMPTS = ("attempt_id long, file_id long, batch_id long, attempted_at timestamp_ntz, "
            "status string, detail string, imported_rows int")


def test_latest_attempt_replaces_earlier_ones(spark):
    t = dt.datetime(2026, 1, 1, 9)
    rows = [(1, 10, 1, t, "failed", "no", None), (2, 10, 2, t + dt.timedelta(hours=1), "completed", "ok", 5),
            (3, 11, 1, t, "completed", "ok", 3), (4, 11, 1, t, "failed", "late", None),
            (5, 12, 1, t + dt.timedelta(hours=2), "failed", "x", None),
            (6, 12, 1, t - dt.timedelta(hours=2), "completed", "written late", 9)]
    merged = AT.merge_results(spark.createDataFrame(rows, ATTEMPTS))
    got = {r.file_id: (r.batch_id, r.status, r.detail, r.imported_rows, r.attempts, r.first_attempt_at)
           for r in merged.collect()}
    assert got[10] == (2, "completed", "ok", 5, 2, t)
    assert got[11] == (1, "failed", "late", None, 2, t)
    assert got[12] == (1, "failed", "x", None, 2, t - dt.timedelta(hours=2))
    summary = {r.batch_id: (r.processed, r.completed, r.failed, r.imported_rows, r.completion_rate)
               for r in AT.batch_summary(merged).collect()}
    assert summary == {1: (2, 0, 2, 0, 0.0), 2: (1, 1, 0, 5, 1.0)}
    files = spark.createDataFrame([(10, 2, 0, "a.xlsx"), (11, 1, 0, "b.xlsx"), (13, 1, 1, "c.xlsx")],
                                  "file_id long, batch_id long, file_seq int, filename string")
    waiting = sorted((r.file_id, r.last_status) for r in AT.remaining_files(files, merged).collect())
    assert waiting == [(11, "failed"), (13, None)]
