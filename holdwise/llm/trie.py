"""Prefix trie of conversations: which openings are shared, and what storing them once would save.

A node is one sequence of opening turns; its members are the conversations that
start with it. Prefixes are known by 128-bit digests, so texts are read once and
never shuffled. A count-min sketch of the digests comes first: an estimate of
one proves that a single conversation holds the prefix, and its node is made
where the row lies. Only prefixes that may be shared are grouped exactly.
"""

from __future__ import annotations

import hashlib
import math
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdwise.llm.tables import written
from holdwise.session import ship_package

TURNS_PER_BLOCK = 1000       # a long conversation is numbered in ranges of so many turn numbers
IDS_PER_PIECE = 4096         # conversation ids are joined in ranges of so many ids
SLICES = 64                  # the sketch is merged by so many tasks
SLICE_CELLS = (1 << 6, 1 << 15)
SKETCH_ROWS = 2
NO_IDS = hashlib.sha256(b"").hexdigest()


def _running(rows: DataFrame, order: list[Column], sums: dict[str, tuple[Callable, Callable, Column]]) -> DataFrame:
    """``rows`` (conv_id, block, ...) with running totals of each conversation up to and including the row.

    ``sums`` names each total: (aggregate, how two totals combine, column). Blocks are summed by
    themselves and then among each other, so one long conversation is many tasks' work.
    """
    inside = Window.partitionBy("conv_id", "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv_id", "block").agg(*[total(column).alias(f"{name}_block") for name, (total, _, column) in sums.items()])
    blocks = blocks.select("conv_id", "block", *[F.coalesce(total(f"{name}_block").over(earlier), F.lit(0)).alias(f"{name}_before")
                                                 for name, (total, _, _) in sums.items()])
    joined = rows.join(blocks, ["conv_id", "block"])
    return joined.select(*rows.columns, *[combine(F.col(f"{name}_before"), total(column).over(inside)).alias(name)
                                          for name, (total, combine, column) in sums.items()])


def in_order(turns: DataFrame, tie: Column) -> DataFrame:
    """``turns`` with ``block`` and ``position``, counted from 1 in the order of ``turn`` (null first), then ``tie``."""
    rows = turns.withColumn("tie", tie).withColumn("block", F.coalesce(F.floor(F.col("turn") / TURNS_PER_BLOCK), F.lit(-2**62)))
    return _running(rows, [F.col("turn").asc_nulls_first(), F.col("tie")],
                    {"position": (F.sum, lambda a, b: a + b, F.lit(1))}).drop("tie")


def prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn: conv_id, depth, n_turns, words, words_before, node and parent (digests of the turns so far)."""
    said = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    hashed = said.select("conv_id", "turn", F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit(1), "text", "role").alias("b"),
                         F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    placed = in_order(hashed, F.struct("a", "b")).withColumnRenamed("position", "depth")
    placed = placed.withColumn("own_a", F.xxhash64("depth", "a")).withColumn("own_b", F.xxhash64("depth", "b"))
    together = lambda a, b: a.bitwiseXOR(b)
    summed = _running(placed, [F.col("depth")], {"all_a": (F.bit_xor, together, F.col("own_a")), "all_b": (F.bit_xor, together, F.col("own_b")),
                                                 "all_words": (F.sum, lambda a, b: a + b, F.col("words"))})
    lengths = placed.groupBy("conv_id").agg(F.max("depth").alias("n_turns"))
    return summed.join(lengths, "conv_id").select(
        "conv_id", "depth", "n_turns", "words", (F.col("all_words") - F.col("words")).alias("words_before"),
        F.struct("depth", F.col("all_a").alias("a"), F.col("all_b").alias("b")).alias("node"),
        F.struct((F.col("depth") - 1).alias("depth"), together(F.col("all_a"), F.col("own_a")).alias("a"),
                 together(F.col("all_b"), F.col("own_b")).alias("b")).alias("parent"))


class CountMin:
    """Counts that are never too low, read from the sketches of Spark's ``count_min_sketch``, one per slice of the digests."""

    def __init__(self, sketches: dict[int, bytes]):
        self.slices = {}
        for key, raw in sketches.items():
            _, _, rows, width = struct.unpack(">iqii", raw[:20])
            factors = np.frombuffer(raw, ">i8", rows, 20).astype(np.int64)
            counts = np.frombuffer(raw, ">i8", rows * width, 20 + 8 * rows).reshape(rows, width)
            self.slices[key] = factors, np.minimum(counts, 2).astype(np.int8)

    def at_most_one(self, digests: np.ndarray) -> np.ndarray:
        once = np.zeros(len(digests), bool)
        slices = digests % SLICES
        for key in np.unique(slices):
            mine = slices == key
            factors, counts = self.slices.get(int(key), (np.zeros(0, np.int64), None))
            for factor, row in zip(factors, range(len(factors))):
                spread = factor * digests[mine]
                cell = (spread + (spread >> 32) & 0x7FFFFFFF) % counts.shape[1]
                once[mine] |= counts[row][cell] <= 1
        return once


def screen(rows: DataFrame) -> Callable[[Column], Column]:
    """A test for digests (``node.a``): true proves that one row of ``rows`` holds it.

    The sketch has four cells per row of ``rows`` up to 2 million; beyond that more
    prefixes pass as possibly shared, which costs time and changes no result.
    """
    ship_package(rows.sparkSession)
    width = 1 << max(math.ceil(math.log2(4 * max(rows.count(), 1) / SLICES)), 0)
    width = min(max(width, SLICE_CELLS[0]), SLICE_CELLS[1])
    digest = F.col("node.a")
    sketches = rows.groupBy(F.pmod(digest, F.lit(SLICES)).alias("slice")).agg(
        F.count_min_sketch(digest, F.lit(2 / width), F.lit(1 - 2.0 ** -SKETCH_ROWS), F.lit(7)).alias("sketch"))
    counts = CountMin({r["slice"]: bytes(r["sketch"]) for r in sketches.collect()})
    shared = rows.sparkSession.sparkContext.broadcast(counts)

    @F.pandas_udf("boolean")
    def held_once(digests: pd.Series) -> pd.Series:
        return pd.Series(shared.value.at_most_one(digests.to_numpy()))

    return held_once


def id_list_digests(members: DataFrame) -> DataFrame:
    """(conv_id, depth, ends_sha256): SHA-256 of the ascending ``member`` ids of each node, joined by commas.

    Ids are first joined in ranges; the ranges then stream through the hash, so
    a node where very many conversations end needs no more memory than others.
    """
    pieces = (members.groupBy("conv_id", "depth", F.floor(F.col("member") / IDS_PER_PIECE).alias("piece"))
              .agg(F.array_join(F.sort_array(F.collect_list("member")).cast("array<string>"), ",").alias("ids")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for conv_id, depth, ids in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "depth", "ids"))):
                if node == (conv_id, depth):
                    digest.update(b",")
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (conv_id, depth), hashlib.sha256()
                digest.update(ids.encode())
            yield _digest_rows(done)
        if node:
            yield _digest_rows([(*node, digest.hexdigest())])

    return (pieces.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "piece")
            .select("conv_id", "depth", "ids").mapInArrow(run, "conv_id long, depth long, ends_sha256 string"))


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    conv_id, depth, digest = zip(*rows) if rows else ((), (), ())
    return pa.record_batch([pa.array(conv_id, pa.int64()), pa.array(depth, pa.int64()), pa.array(digest, pa.string())],
                           ["conv_id", "depth", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the trie of ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) lists the conversations, for those without any turn; by default
    they are those of ``turns``. Turns go by ``turn``, null first, equal numbers in an order that
    their contents fix; a repeated row is a repeated turn. Null role or text reads as empty, and
    turns without a conv_id are left out. No conversations give no nodes. Other columns are ignored.

    Per node: conv_id, its smallest member, which together with depth names the node;
    parent_conv_id, the parent's conv_id (null for the root at depth 0); n_convs, members;
    n_children; n_leaves, nodes without children below it or itself; saved_tokens, words that
    need not be stored again if each node of its subtree is stored once; ends_sha256, of the ids
    of members that end here.

    Subtree sums need no walk through the levels. A conversation that is a node's smallest member
    is so in all deeper ones; up to there its words repeat an earlier conversation. So every
    conversation brings one number, and each node adds up those of its members.
    """
    ids = (turns if conversations is None else conversations).where("conv_id is not null").select("conv_id").distinct()
    rows = written(prefixes(turns), "prefixes")
    held_once = screen(rows)
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).first()
    rows = rows.withColumn("alone", held_once("node.a")).withColumn("parent_alone", held_once("parent.a") & (F.col("depth") > 1))

    shared = rows.where("not alone")
    groups = written(shared.groupBy("node").agg(
        F.min("conv_id").alias("first"), F.count("*").alias("n_convs"), F.min("parent").alias("parent"),
        F.min("words_before").alias("words_before"), F.max("n_turns").alias("reach")), "shared-prefixes")
    held = written(shared.join(groups.select("node", "first", "reach"), "node").select(
        "conv_id", "node", "first", (F.col("words_before") + F.col("words")).alias("words"), (F.col("conv_id") != F.col("first")).alias("later"),
        (F.col("depth") == F.col("n_turns")).alias("ends"), (F.col("reach") > F.col("depth")).alias("goes_on")), "prefix-members")
    repeats = held.groupBy("conv_id").agg(
        F.coalesce(F.max(F.when(F.col("later"), F.col("words"))), F.lit(0)).alias("repeated"),
        F.max((F.col("ends") & (F.col("later") | F.col("goes_on"))).cast("long")).alias("no_leaf"))
    sums = (held.select("conv_id", "node", "later").join(repeats, "conv_id").groupBy("node")
            .agg(F.sum("repeated").alias("repeated"), F.sum(1 - F.col("no_leaf")).alias("n_leaves"),
                 F.sum(F.when(~F.col("later"), F.col("repeated")).otherwise(0)).alias("own")))

    heads = rows.where("alone and not parent_alone")
    children = (groups.select("parent").union(heads.select("parent"))
                .groupBy("parent").agg(F.count("*").alias("n_children")))
    below_root = children.where("parent.depth = 0").agg(F.sum("n_children")).first()[0] or 0
    owners = groups.select(F.col("node").alias("parent"), F.col("first").alias("parent_conv_id"))
    parent_of = lambda own: F.when(F.col("node.depth") == 1, F.lit(root["conv_id"])).otherwise(F.coalesce("parent_conv_id", own))

    ends = held.where("ends").select(F.col("first").alias("conv_id"), "node.depth", F.col("conv_id").alias("member"))
    silent = ids.join(turns.select("conv_id").distinct(), "conv_id", "left_anti")
    ends = ends.union(silent.select(F.lit(root["conv_id"]).cast("long"), F.lit(0).cast("long"), "conv_id"))
    digests = written(id_list_digests(ends), "ends")

    nodes = (groups.join(sums, "node").join(children.withColumnRenamed("parent", "node"), "node", "left")
             .join(owners, "parent", "left")
             .select(F.col("first").alias("conv_id"), "node.depth", parent_of(F.col("first")).alias("parent_conv_id"), "n_convs",
                     F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
                     (F.col("repeated") - F.col("own") - (F.col("n_convs") - 1) * F.col("words_before")).alias("saved_tokens")))
    total = repeats.agg(F.coalesce(F.sum("repeated"), F.lit(0)).alias("repeated"), F.coalesce(F.sum("no_leaf"), F.lit(0)).alias("no_leaf")).first()
    speaking = root["n_convs"] - silent.count()
    top = rows.sparkSession.range(1 if root["n_convs"] else 0).select(
        F.lit(root["conv_id"]).cast("long"), F.lit(0).cast("long"), F.lit(None).cast("long"), F.lit(root["n_convs"]), F.lit(below_root).cast("long"),
        F.lit(speaking - total["no_leaf"] if speaking else 1).cast("long"), F.lit(total["repeated"]).cast("long"))
    nodes = (nodes.union(top).join(digests, ["conv_id", "depth"], "left")
             .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_IDS))))

    end_here = F.when(F.col("depth") == F.col("n_turns"), F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)).otherwise(NO_IDS)
    columns = ["n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]

    def tail(part: DataFrame, parent: Column) -> DataFrame:
        return part.select("conv_id", "depth", parent.alias("parent_conv_id"), F.lit(1).cast("long").alias("n_convs"),
                           (F.col("depth") < F.col("n_turns")).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
                           F.lit(0).cast("long").alias("saved_tokens"), end_here.alias("ends_sha256"))

    return (nodes.select("conv_id", "depth", "parent_conv_id", *columns)
            .union(tail(heads.join(owners, "parent", "left"), parent_of(F.col("conv_id"))))
            .union(tail(rows.where("alone and parent_alone"), F.col("conv_id"))))
