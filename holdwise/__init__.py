"""Spark-native engine for custodian investment-holdings reports.

The package turns raw report sheets and delivered report rows into one
canonical holdings table, checks incoming fund prices for disagreement,
validates, backfills and upserts them into date-partitioned storage, and
answers one-day distribution and multi-day trend questions.

Layout:

* ``functions``  column expressions (text, numbers, dates, labels)
* ``sources``    table loading, archive listings, workbook cells, CSV export
* ``operators``  reusable DataFrame -> DataFrame building blocks
* ``plans``      one function per named query, ``(spark, root) -> DataFrame``
* ``streaming``  Structured Streaming ingest and price alerts
"""

from holdwise.session import build_session, scratch_dir

__all__ = ["build_session", "scratch_dir"]
