"""Distribution and trend analytics over the holdings table.

All reductions are hash aggregations with map-side partial aggregation, so a
hot account or instrument never concentrates raw rows in one task. The
non-additive 'mode' (most frequent value, ties to the smallest) is computed
in two levels -- count per (group, value), then the best (count, value)
pair per group -- so no per-group value map is ever built.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from holdwise.functions.text import clean_text
from holdwise.schema import (DEFAULT_METRIC, DEFAULT_MODE, DISTRIBUTION_METRICS, METRICS,
                             MODE_COLUMNS, SUMMARY_SERIES)


def most_frequent_name(df: DataFrame, column: str) -> str | None:
    """The non-null value of ``column`` with the most rows (ties: smallest by code point)."""
    row = (df.where(F.col(column).isNotNull()).groupBy(column).count()
           .orderBy(F.desc("count"), F.asc(column)).limit(1).collect())
    return row[0][0] if row else None


def latest_date(df: DataFrame) -> dt.date | None:
    """Greatest non-null report_date of ``df`` (a one-row aggregate)."""
    return df.agg(F.max("report_date")).collect()[0][0]


def normalize_range(start: dt.date | None, end: dt.date | None):
    """Inclusive bounds, swapped when both are given in reverse order."""
    if start is not None and end is not None and start > end:
        return end, start
    return start, end


def date_range_filter(df: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Rows inside the inclusive range; literal bounds let the scan prune partitions."""
    start, end = normalize_range(start, end)
    if start is not None:
        df = df.where(F.col("report_date") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("report_date") <= F.lit(end))
    return df


def mode_by(df: DataFrame, keys: list[str], value: str, weight: str | None = None) -> DataFrame:
    """Most frequent ``value`` per ``keys`` (ties to the smallest); columns keys, value, n.

    A row counts as often as its ``weight`` says, by default once.
    """
    counted = df.groupBy(*keys, value).agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("_n"))
    best = F.min(F.struct((-F.col("_n")).alias("neg_n"), F.col(value).alias("v")))
    return (counted.groupBy(*keys).agg(best.alias("_b"))
            .select(*keys, F.col("_b.v").alias("value"), (-F.col("_b.neg_n")).alias("n")))


def reduce_by(df: DataFrame, keys: list[str], metric: str, reduction: str, weight: str | None = None) -> DataFrame:
    """Sum or mode of ``metric`` per ``keys`` as a double ``value``; ``weight`` as in ``mode_by``, sums take rows as they are."""
    if reduction == "sum":
        return df.groupBy(*keys).agg(F.sum(F.col(metric).cast("double")).alias("value"))
    return mode_by(df, keys, metric, weight).select(*keys, F.col("value").cast("double").alias("value"))


def resolve_mode(mode: str | None) -> str:
    return mode if mode in METRICS else DEFAULT_MODE


def resolve_metric(mode: str, metric: str | None) -> str:
    return metric if metric in METRICS[mode] else DEFAULT_METRIC[mode]


def selected_rows(df: DataFrame, mode: str, selection: str | None, metric: str,
                  start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Rows of the selection with a non-null metric, optionally within a date range."""
    sel_col, _ = MODE_COLUMNS[mode]
    df = date_range_filter(df, start, end)
    return df.where((F.col(sel_col) == F.lit(selection)) & F.col(metric).isNotNull())


TREND_SCHEMA = T.StructType([
    T.StructField("report_date", T.DateType()), T.StructField("series", T.StringType()),
    T.StructField("is_summary", T.BooleanType()), T.StructField("value", T.DoubleType())])


def trend(df: DataFrame, mode: str, selection: str | None, metric: str,
          start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Per-component series plus the summary series of one selection.

    Unknown modes or metrics give an empty result. Rows with a null component
    count in the summary but form no series; points exist only on dates with
    data (no gap filling).
    """
    if mode not in METRICS or metric not in METRICS[mode]:
        return df.sparkSession.createDataFrame([], TREND_SCHEMA)
    reduction = METRICS[mode][metric]
    _, comp_col = MODE_COLUMNS[mode]
    rows = selected_rows(df, mode, selection, metric, start, end).select(
        "report_date", comp_col, metric)
    summary = reduce_by(rows, ["report_date"], metric, reduction).select(
        "report_date", F.lit(SUMMARY_SERIES[reduction]).alias("series"),
        F.lit(True).alias("is_summary"), "value")
    components = reduce_by(rows.where(F.col(comp_col).isNotNull()), ["report_date", comp_col],
                           metric, reduction).select(
        "report_date", F.col(comp_col).alias("series"), F.lit(False).alias("is_summary"), "value")
    return components.unionByName(summary)


def all_trends(df: DataFrame) -> DataFrame:
    """The summary series of every account and instrument: mode, selection, metric, report_date, value.

    A point needs rows with that metric on that date only, so the series of a
    date follow from the rows of the date. Rows are first combined to one per selection
    and date (and value, for a mode). Only those few are moved, to lie by date, before
    they become a row for each metric; so the result can be written by date as it is,
    and the selections of a large date are spread over several tasks.
    """
    parts = []
    for reduction in ("sum", "mode"):
        combined = []
        for mode, metrics in METRICS.items():
            names = [m for m, r in metrics.items() if r == reduction]
            if not names:
                continue
            name = F.col(MODE_COLUMNS[mode][0])
            named = df.where(name.isNotNull()).select(
                F.lit(mode).alias("mode"), name.alias("selection"), "report_date", *[F.col(m).cast("double").alias(m) for m in names])
            if reduction == "sum":
                rows = named.groupBy("mode", "selection", "report_date").agg(*[F.sum(m).alias(m) for m in names], F.lit(1).alias("rows"))
            else:
                rows = named.groupBy("mode", "selection", "report_date", *names).agg(F.count(F.lit(1)).alias("rows"))
            combined.append(rows)
        placed = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), combined).repartitionByRange("report_date", "selection")
        keys = ["mode", "selection", "report_date"]
        values = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("v")) for m in placed.columns if m not in [*keys, "rows"]])
        points = placed.select(*keys, "rows", F.inline(values)).where(F.col("v").isNotNull())
        parts.append(reduce_by(points, ["mode", "selection", "metric", "report_date"], "v", reduction, "rows"))
    return reduce(DataFrame.unionByName, parts)


def metric_matrix(df: DataFrame, selections: dict[str, str | None]) -> DataFrame:
    """Summary series of every registered (mode, metric) in one pass over the data.

    The metrics of each reduction are unpivoted into (mode, metric, value)
    rows, then each reduction is one aggregation keyed by (mode, metric, date).
    """
    parts = []
    for mode, metrics in METRICS.items():
        sel_col, _ = MODE_COLUMNS[mode]
        rows = df.where(F.col(sel_col) == F.lit(selections.get(mode)))
        for reduction in ("sum", "mode"):
            names = [m for m, r in metrics.items() if r == reduction]
            if not names:
                continue
            stacked = rows.select("report_date", F.inline(F.array(*[
                F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v"))
                for m in names]))).where(F.col("v").isNotNull())
            stacked = stacked.withColumn("mode", F.lit(mode))
            parts.append(reduce_by(stacked, ["mode", "metric", "report_date"], "v", reduction))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("mode", "metric", "report_date", "value")


def selector_options(df: DataFrame, start: dt.date | None = None,
                     end: dt.date | None = None) -> DataFrame:
    """Distinct trimmed names per mode with their 1-based code-point rank."""
    df = date_range_filter(df, start, end)
    parts = [df.select(F.lit(mode).alias("mode"), clean_text(sel_col).alias("value"))
             for mode, (sel_col, _) in MODE_COLUMNS.items()]
    opts = parts[0].unionByName(parts[1]).where(F.col("value").isNotNull()).distinct()
    # Ranking needs a total order per mode; the option lists are small (one
    # row per distinct name) after the distinct above.
    w = Window.partitionBy("mode").orderBy("value")
    return opts.withColumn("rank", F.row_number().over(w).cast("int"))


def resolve_requests(requests: DataFrame, options: DataFrame) -> DataFrame:
    """Resolve (request_id, mode, selection, metric) controls against the options.

    mode falls back to the default, the selection to the first option when not
    offered, and the metric to the mode's default when not registered.
    """
    mode_ok = F.col("mode").isin(list(METRICS))
    req = requests.withColumn("mode", F.when(mode_ok, F.col("mode")).otherwise(F.lit(DEFAULT_MODE)))
    first = options.where(F.col("rank") == 1).select(F.col("mode").alias("_m"),
                                                     F.col("value").alias("_first"))
    offered = options.select(F.col("mode").alias("_m2"), F.col("value").alias("_v"))
    joined = (req.join(first, req["mode"] == first["_m"], "left")
              .join(offered, (F.col("mode") == F.col("_m2")) & (F.col("selection") == F.col("_v")),
                    "left"))
    metric_ok = F.lit(False)
    for mode, metrics in METRICS.items():
        metric_ok = metric_ok | ((F.col("mode") == mode) & F.col("metric").isin(list(metrics)))
    default_metric = F.create_map(*[F.lit(x) for kv in DEFAULT_METRIC.items() for x in kv])
    return joined.select(
        "request_id", "mode",
        F.when(F.col("_v").isNotNull(), F.col("selection")).otherwise(F.col("_first")).alias("selection"),
        F.when(metric_ok, F.col("metric")).otherwise(default_metric[F.col("mode")]).alias("metric"))


def distribution(df: DataFrame, mode: str, selection: str | None, metric: str,
                 day: dt.date | None) -> DataFrame:
    """One day's positive sums per counterpart, with a 1-based rank (largest first)."""
    _, comp_col = MODE_COLUMNS[mode]
    schema = T.StructType([T.StructField(comp_col, T.StringType()),
                           T.StructField("value", T.DoubleType()), T.StructField("rank", T.IntegerType())])
    if metric not in DISTRIBUTION_METRICS.get(mode, []) or day is None:
        return df.sparkSession.createDataFrame([], schema)
    rows = selected_rows(df.where(F.col("report_date") == F.lit(day)), mode, selection, metric)
    groups = rows.groupBy(comp_col).agg(F.sum(F.col(metric).cast("double")).alias("value"))
    groups = groups.where(F.col("value") > 0)
    # The groups of one selection on one day are few (one per counterpart);
    # ranking them in one partition is bounded by that count.
    w = Window.orderBy(F.desc("value"), F.asc_nulls_first(comp_col))
    return groups.withColumn("rank", F.row_number().over(w).cast("int"))


def with_share(groups: DataFrame) -> DataFrame:
    """Share of each group in the total of the groups.

    The total is one number, read once and applied as a literal, so no
    single-partition window or join is needed.
    """
    total = groups.agg(F.sum("value")).collect()[0][0]
    return groups.withColumn("share", F.col("value") / F.lit(total))


def page(df: DataFrame, order: list[Column], page_no: int, page_size: int) -> DataFrame:
    """Rows of 1-based page ``page_no`` with their 1-based position in the full order.

    Only the first page_no * page_size rows are ever materialised
    (``TakeOrderedAndProject``), whatever the size of ``df``.
    """
    upto = page_no * page_size
    top = df.orderBy(*order).limit(upto)
    w = Window.orderBy(*order)
    return top.withColumn("pos", F.row_number().over(w).cast("int")).where(
        F.col("pos") > (page_no - 1) * page_size)
