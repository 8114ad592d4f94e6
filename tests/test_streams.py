"""Streaming ingest, staged-file status and price alerts over a small table folder.

The tables are written by the test into a scratch folder, with upload rows
landed as several files so the streams run several micro-batches; all
values are made up.
"""

import datetime as dt
import os

import pytest

from builders import (files_df, holding, holdings_df, no_cells, upload_df, upload_row)
from holdwise.operators.analytics import all_trends
from holdwise.plans import staging, store, streams

D1, D2, D3 = dt.date(2026, 3, 2), dt.date(2026, 3, 3), dt.date(2026, 3, 4)

FILES = [(1, 1, 0, "a.xlsx", 0, True, None), (2, 1, 1, "b.xls", 1, True, None),
         (3, 2, 0, "c.xlsx", 2, True, D3), (4, 2, 1, "d.pdf", 3, True, None),
         (5, 3, 0, "e.xlsx", 4, False, None), (6, 3, 1, "f.xlsx", 5, True, None),
         (7, 3, 2, "g.xlsx", 6, True, None)]


def upload_rows():
    return {
        1: [upload_row(1, 0, "F1", D1, "A", nav=10.0), upload_row(1, 1, "F2", D1, "A", nav=5.0, kind="k2"),
            upload_row(1, 2, "　", D1, "A")],
        2: [upload_row(2, 0, "F1", D1, "B", nav=11.0), upload_row(2, 1, "F3", D1, "B", nav=7.0)],
        3: [upload_row(3, 0, "F1", D2, "A", nav=10.0), upload_row(3, 1, "F2", D2, "A", nav=6.0)],
        4: [upload_row(4, 0, "F1", D1, "C", nav=99.0)],
        5: [upload_row(5, 0, "F1", D1, "D", nav=1.0)],
        6: [upload_row(6, 0, "F1", D2, "Q", nav=12.0), upload_row(6, 1, "F1", D2, "Q", nav=13.0)],
        7: [upload_row(7, 0, "F2", None, "A", nav=6.0)],
    }


def write_root(spark, folder, landings):
    """Tables of one service folder; ``landings`` = lists of file ids per landed upload file."""
    holdings_df(spark, [holding("F1", D1, "A", nav=10.0, kind="k1", cls="c1"),
                        holding("F2", D1, "S", nav=5.5, kind="old")]).write.parquet(
        f"{folder}/holdings.parquet")
    files_df(spark, FILES).write.parquet(f"{folder}/report_files.parquet")
    no_cells(spark).write.parquet(f"{folder}/sheet_cells.parquet")
    rows = upload_rows()
    os.makedirs(f"{folder}/upload_rows.parquet")
    for i, landing in enumerate(landings):
        part = [r for spec in landing for r in (rows[spec] if isinstance(spec, int) else [spec])]
        tmp = f"{folder}/_landing-{i:02d}"
        upload_df(spark, part).coalesce(1).write.parquet(tmp)
        name = [f for f in os.listdir(tmp) if f.startswith("part-")][0]
        os.rename(f"{tmp}/{name}", f"{folder}/upload_rows.parquet/land-{i:02d}.parquet")
    return folder


@pytest.fixture()
def whole_files_root(spark, folder):
    return write_root(spark, folder, [[1, 2], [3, 4], [5, 6, 7]])


def table(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_ingest_equals_sequential_backfill(spark, whole_files_root):
    streamed = streams.stream_ingest(spark, whole_files_root)
    batch = store.sequential_backfill(spark, whole_files_root)
    assert table(streamed) == table(batch)
    got = {(r.isin, r.report_date, r.account_code): (r.nav, r.target_kind) for r in streamed.collect()}
    assert got[("F1", D1, "A")] == (10.0, "k1")
    assert got[("F1", D3, "A")] == (10.0, "k1")   # override date, backfilled
    assert ("F1", D2, "Q") not in got              # repeated key: file rejected
    assert ("F1", D1, "D") not in got              # unselected


def test_split_reports_landing_out_of_order_lose_nothing(spark, folder):
    rows = upload_rows()
    root = write_root(spark, folder, [[3, rows[1][2]], [rows[1][1], 4, rows[2][0]],
                                      [5, 6, 7, rows[2][1]], [rows[1][0]]])
    streamed = streams.stream_ingest(spark, root)
    assert table(streamed) == table(store.sequential_backfill(spark, root))


def test_files_that_have_landed_are_applied_together(spark, folder, monkeypatch):
    seen = []

    class Counted(streams.HoldingsIngest):
        def process_batch(self, batch, epoch_id):
            seen.append(epoch_id)
            super().process_batch(batch, epoch_id)

    monkeypatch.setattr(streams, "HoldingsIngest", Counted)
    root = write_root(spark, folder, [[5, 6, 7], [3, 4], [1, 2]])
    want = table(store.sequential_backfill(spark, root))
    assert table(streams.stream_ingest(spark, root)) == want and seen == [0]
    one_by_one = streams.read_table_stream(spark, root, "upload_rows", maxFilesPerTrigger=1)
    trends = {"trends": all_trends}
    after = streams.run_ingest(spark, one_by_one, root, "single", trends)
    assert table(after.read()) == want and seen == [0, 0, 1, 2]
    assert table(after.read_derived("trends").select("mode", "selection", "metric", "report_date", "value")) == table(all_trends(after.read()))


def test_trends_follow_corrections_in_any_split(spark, folder):
    rows = upload_rows()
    root = write_root(spark, folder, [[3], [rows[1][1], 4, rows[2][0]], [5, 6, 7, rows[2][1]], [rows[1][0], rows[1][2]]])
    want = all_trends(store.sequential_backfill(spark, root))
    got = table(streams.stream_trends(spark, root))
    assert got == table(want) and len(got) > 20


def test_stream_status_ignores_order_and_repeats(spark, folder):
    rows = upload_rows()
    landings = [[rows[1][2], rows[1][1]], [2, rows[1][0], rows[1][1]], [3, 4, 5, 6, 7]]
    root = write_root(spark, folder, landings)
    streamed = streams.stream_stage_files(spark, root)
    batch = staging.stage_batch(spark, root).select(*streamed.columns)
    assert table(streamed) == table(batch)
    got = {r.file_id: (r.n_rows, r.error) for r in streamed.collect()}
    assert got[1] == (2, None) and got[4] == (1, "unsupported") and got[7] == (1, "missing date")


def _expected_alerts(spark, root):
    staged = {r.file_id: r for r in staging.date_override(spark, root).collect()}
    selected = {f[0] for f in FILES if f[5]}
    obs = []
    for f, rows in upload_rows().items():
        eff = staged[f].effective_date if f in staged else None
        if f not in selected or eff is None:
            continue
        for r in rows:
            if r["isin"].strip() and r["nav"] is not None:
                obs.append((f, r["row_no"], r["isin"].strip(), eff, r["nav"]))
    stored = [("F1", D1, 10.0), ("F2", D1, 5.5)]
    out = []
    for f, n, isin, day, nav in obs:
        values = {v for _, _, i, d, v in obs if (i, d) == (isin, day)}
        values |= {v for i, d, v in stored if (i, d) == (isin, day)}
        if len(values) > 1:
            out.append((f, n, isin, day, nav, len(values) - 1))
    return sorted(out)


def test_stream_alerts_match_all_pairs(spark, whole_files_root):
    got = table(streams.stream_conflict_alerts(spark, whole_files_root))
    assert got == _expected_alerts(spark, whole_files_root)
    assert any(r[0] == 2 and r[2] == "F1" for r in got)


def test_alerts_do_not_depend_on_how_files_are_split(spark, whole_files_root, folder):
    from holdwise.sources.tables import read_table
    from holdwise.streaming.alerts import PriceAlerts
    rows = spark.read.parquet(f"{whole_files_root}/upload_rows.parquet")
    alerts = PriceAlerts(spark, folder, read_table(spark, whole_files_root, "holdings"),
                         read_table(spark, whole_files_root, "report_files"))
    for epoch, part in enumerate(("row_no % 2 = 0", "row_no % 2 = 1")):
        alerts.process_batch(rows.where(part), epoch)
    assert table(alerts.current()) == _expected_alerts(spark, whole_files_root)


def test_ingest_checkpoint_skips_applied_files(spark, whole_files_root):
    first = streams.run_ingest(spark, streams.read_table_stream(spark, whole_files_root, "upload_rows"),
                               whole_files_root, "again")
    before = table(first.read())
    from holdwise.sources.tables import read_table
    from holdwise.streaming.ingest import HoldingsIngest
    replay = HoldingsIngest(spark, first, read_table(spark, whole_files_root, "report_files"))
    replay.process_batch(spark.read.parquet(f"{whole_files_root}/upload_rows.parquet"), 99)
    assert table(first.read()) == before
    assert first.quarantined().count() == len({r.file_id for r in first.quarantined().collect()})
    assert first.versions() == [0, 1]
