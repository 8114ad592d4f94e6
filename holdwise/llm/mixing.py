"""Mixing sources to target weights by entropy balancing, in DataFrame operations only.

Every source gets a target number of words. Within a source, document rates
stay as close to one copy each (in relative entropy) as the target allows:
the solution tilts them exponentially with the document's size, and Newton
steps on the convex dual find the tilt. The rates are then rounded to whole
copies so that the words taken meet the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdwise.llm.tables import written

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
NEWTON_ROUNDS = 20
STEPS_WRITTEN = 3  # Newton steps between two written states
CLOSE = 1e-6      # share of a target that the rates may miss
FIXES = 5
DOCS_PER_RANKING = 20_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[int] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to (source, source_size): shares of all words by weight, none above ``most`` times its source.

    ``weights`` repeat over the sources in code-point order, null last. A
    source at its bound keeps it, and the others share the rest by weight: in
    order of bound per weight, a source is bound if its bound is below its
    share of what the earlier ones left. One row per source, so the windows
    run over few rows.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weight = F.element_at(cycle, (F.row_number().over(order) - 1) % len(weights) + 1)
    everything = Window.partitionBy()
    tight = Window.orderBy(F.col("bound") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = tight.rowsBetween(Window.unboundedPreceding, -1)
    later = tight.rowsBetween(0, Window.unboundedFollowing)
    left = (F.sum("source_size").over(everything) - F.coalesce(F.sum("bound").over(earlier), F.lit(0.0)))
    return (sources.withColumn("weight", weight)
            .withColumn("bound", F.col("source_size") * F.lit(float(most)))
            .withColumn("is_bound", F.col("bound") * F.sum("weight").over(later) <= left * F.col("weight"))
            .withColumn("rest", F.sum("source_size").over(everything)
                        - F.coalesce(F.sum(F.when(F.col("is_bound"), F.col("bound"))).over(everything), F.lit(0.0)))
            .withColumn("share", F.col("weight") / F.sum(F.when(~F.col("is_bound"), F.col("weight"))).over(everything))
            .withColumn("target", F.when(F.col("is_bound"), F.col("bound")).otherwise(F.col("rest") * F.col("share")))
            .select("source", "source_size", "target"))


def _rate(tilt: Column, size: Column, mean: Column, most: int) -> Column:
    power = F.coalesce(tilt * F.try_divide(size.cast("double"), mean), F.lit(0.0))
    return F.least(F.exp(F.least(power, F.lit(50.0))), F.lit(float(most)))


def _newton_step(classes: DataFrame, state: DataFrame, most: int) -> DataFrame:
    """The next tilt of every source; a step that leaves the bracket of the root halves it instead.

    Sums are exact decimals, so the order in which tasks add them up never shows.
    """
    rate = _rate(F.col("tilt"), F.col("size"), F.col("mean"), most)
    words = F.col("size") * F.col("n")
    slope = F.when(rate < most, words * rate * F.try_divide(F.col("size").cast("double"), F.col("mean"))).otherwise(0.0)
    exact = lambda c: F.sum(c.cast("decimal(30,4)")).cast("double")
    sums = (classes.join(state, F.col("source").eqNullSafe(F.col("of")))
            .groupBy(*state.columns).agg(exact(words * rate).alias("taken"), exact(slope).alias("slope")))
    gap = F.col("taken") - F.col("target")
    return (sums.withColumns({"low": F.when(gap <= 0, F.col("tilt")).otherwise(F.col("low")),
                              "high": F.when(gap > 0, F.col("tilt")).otherwise(F.col("high")),
                              "next": F.col("tilt") - F.try_divide(gap, F.col("slope")),
                              "gap": F.try_divide(F.abs(gap), F.col("target"))})
            .withColumn("tilt", F.when(F.col("gap") <= CLOSE, F.col("tilt"))
                        .when((F.col("next") > F.col("low")) & (F.col("next") < F.col("high")), F.col("next"))
                        .otherwise((F.col("low") + F.col("high")) / 2))
            .select(*state.columns))


def tilted_rates(classes: DataFrame, targets: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """(source, size, n, source_size, target, rate): rate = min(most, exp(tilt * size)), so that sources meet their targets.

    ``classes`` counts the documents of every source and size. Each Newton
    step sums over them before the shuffle and keeps one row per source. A
    source whose target is its bound takes every document ``most`` times.
    """
    mean = classes.groupBy(F.col("source").alias("of")).agg(
        (F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean"))
    state = (targets.join(mean, F.col("source").eqNullSafe(F.col("of")))
             .select("of", "source_size", "target", "mean", F.lit(0.0).alias("tilt"), F.lit(-1e5).alias("low"),
                     F.lit(1e5).alias("high"), F.lit(1.0).alias("gap")))
    state = written(state, "tilts")
    full = F.col("target") >= F.col("source_size") * F.lit(float(most) * (1 - 1e-12))
    for _ in range(NEWTON_ROUNDS):
        for _ in range(STEPS_WRITTEN):
            state = _newton_step(classes, state, most)
        state = written(state, "tilts")
        if not state.where(~full & (F.col("gap") > F.lit(CLOSE))).limit(1).count():
            break
    rate = F.when(full, F.lit(float(most))).otherwise(_rate(F.col("tilt"), F.col("size"), F.col("mean"), most))
    return (classes.join(state, F.col("source").eqNullSafe(F.col("of")))
            .select(*classes.columns, "source_size", "target", rate.alias("rate")))


def rounded_copies(classes: DataFrame, most: int = MOST_COPIES, fixes: int = FIXES) -> DataFrame:
    """Add ``copies``, the whole number of copies that all documents of one source and size get together.

    Running sums are rounded, so errors cancel along the sizes. What is still
    missing or too much is then settled with ever smaller documents.
    """
    ordered = Window.partitionBy("source").orderBy(F.col("size").desc())
    running = ordered.rowsBetween(Window.unboundedPreceding, 0)
    source = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    due = F.round(F.sum(F.col("n") * F.col("rate")).over(running)).cast("long")
    df = (classes.withColumn("due", due)
          .withColumn("copies", F.greatest(F.lit(0), F.least(F.col("n") * most, F.col("due") - F.coalesce(F.lag("due").over(ordered), F.lit(0))))))
    for _ in range(fixes):
        room = F.when(F.col("gap") > 0, F.col("n") * most - F.col("copies")).otherwise(F.col("copies"))
        fits = (F.col("size") > 0) & (F.col("size") <= F.abs("gap")) & (F.col("room") > 0)
        change = F.least(F.col("room"), F.floor(F.abs("gap") / F.greatest("size", F.lit(1))))
        df = (df.withColumn("gap", F.round("target").cast("long") - F.sum(F.col("copies") * F.col("size")).over(source))
              .withColumn("room", room)
              .withColumn("pick", F.max(F.when(fits, F.col("size"))).over(source))
              .withColumn("copies", F.when(F.col("size") == F.col("pick"), F.col("copies") + F.signum("gap").cast("long") * change)
                          .otherwise(F.col("copies"))))
    return df.select(*classes.columns, "copies")


def document_copies(docs: DataFrame, weights: Sequence[int] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Per row of ``docs`` (doc_id, source, text): doc_id, source, size, source_size, target, copies.

    Null and empty texts have size 0. Documents of one source and size share
    their copies evenly; a hash of the id says who gets one more, so reruns
    agree. Very many documents of one size (copies of a text) are ranked in
    bounded buckets. Null is a source of its own.
    """
    sized = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    classes = written(sized.groupBy("source", "size").agg(F.count("*").alias("n")), "document-classes")
    sources = classes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = source_targets(sources, weights, most)
    plan = written(rounded_copies(tilted_rates(classes, targets, most), most), "mixture")
    plan = plan.select(F.col("source").alias("plan_source"), F.col("size").alias("plan_size"), "n", "source_size", "target", "copies")
    ticket = F.xxhash64("doc_id", "size")
    placed = (sized.join(plan, F.col("source").eqNullSafe(F.col("plan_source")) & (F.col("size") == F.col("plan_size")))
              .withColumn("extra", F.col("copies") % F.col("n"))
              .withColumn("each", F.floor(F.col("copies") / F.col("n")))
              .withColumn("ticket", ticket)
              .withColumn("bucket", F.pmod(F.col("ticket"), F.ceil(F.col("n") / DOCS_PER_RANKING))))
    keys = ["source", "size", "bucket"]
    before = Window.partitionBy("source", "size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.where("extra > 0 and n > %d" % DOCS_PER_RANKING).groupBy(*keys).agg(F.count("*").alias("many"))
              .withColumn("start", F.coalesce(F.sum("many").over(before), F.lit(0)))
              .select(F.col("source").alias("start_source"), F.col("size").alias("start_size"), F.col("bucket").alias("start_bucket"), "start"))
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("ticket", "doc_id"))
    return (placed.withColumn("rank", rank)
            .join(starts, F.col("source").eqNullSafe(F.col("start_source")) & (F.col("size") == F.col("start_size"))
                  & (F.col("bucket") == F.col("start_bucket")), "left")
            .withColumn("copies", F.col("each") + F.when(F.col("rank") + F.coalesce("start", F.lit(0)) <= F.col("extra"), 1).otherwise(0))
            .select("doc_id", "source", "size", "source_size", "target", F.col("copies").cast("long").alias("copies")))


def mixed(docs: DataFrame, weights: Sequence[int] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``docs`` with each row repeated as often as the mixture takes it (0 times: left out).

    Rows that repeat a doc_id all follow the largest number of copies any of
    them got. Rows without an id stay once.
    """
    copies = (document_copies(docs, weights, most).where("doc_id is not null and copies <> 1")
              .groupBy(F.col("doc_id").alias("copied_id")).agg(F.max("copies").cast("int").alias("copies")))
    return (docs.join(copies, docs.doc_id == copies.copied_id, "left")
            .withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.coalesce("copies", F.lit(1)))))
            .select(*[docs[c] for c in docs.columns]))
