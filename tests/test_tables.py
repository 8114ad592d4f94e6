"""Each query over the sf0.01 tables against a SQL statement of its result (DuckDB)."""

import pytest

from conftest import data_dir, rows_of
from holdwise.plans import (attempts,
                            store, streams)


def test_upsert_twice_equals_once(spark):
    root = data_dir("sf0.001")
    from holdwise.plans.staging import Upload
    from holdwise.plans.store import apply_files, import_holdings
    once = import_holdings(spark, root, "once")
    apply_files(once, Upload(spark, root).incoming(), backfill=False)
    twice = import_holdings(spark, root, "twice")
    up = Upload(spark, root)
    apply_files(twice, up.incoming(), backfill=False)
    apply_files(twice, up.incoming(), backfill=False)
    assert rows_of(once.read()) == rows_of(twice.read())


def test_stream_ingest_equals_sequential_backfill(spark):
    from holdwise.plans import streams
    root = data_dir("sf0.001")
    assert rows_of(streams.stream_ingest(spark, root)) == rows_of(store.sequential_backfill(spark, root))
