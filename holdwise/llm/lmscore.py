"""Log-likelihood of whole documents under a recurrent language model and full corpus counts.

The recurrent part (see ``recurrent``) predicts frequent words and, for all
other words, the bucket of their ending. Within a bucket a word has its share
of the counts over the whole training part of the corpus; words never seen
there share the weight of the words seen once. Counts stay in a table: only a
fixed number of frequent words is broadcast, the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdwise.llm import recurrent
from holdwise.llm.tables import written
from holdwise.llm.wordscan import RangeHasher, Words, find_words, lower, text_slices
from holdwise.session import ship_package

OWN_UNITS = 1000         # frequent words that the recurrent part tells apart
BUCKETS = 256            # endings that stand for all other words
FREQUENT = 200_000       # words whose counts are broadcast
ROUNDS = 3               # shares of the training texts after which the partitions' weights are averaged
RATE = 0.03
SCORED_BYTES = 8 << 20
END = np.uint64(0x8000000000000001)


@dataclass
class Vocabulary:
    """Frequent words, sorted by hash: count and unit of each; and count and unseen weight of each bucket."""

    word: np.ndarray
    count: np.ndarray
    unit: np.ndarray
    bucket_count: np.ndarray
    bucket_unseen: np.ndarray
    bucket_unit: np.ndarray
    tokens: int
    distinct: int


def tokens_of(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """(words, hash, bucket, first token of each text): every word, and one end token after each text."""
    small = lower(data)
    w = find_words(small, offsets)
    ending = small[w.end - 1].astype(np.int64) * 31 + np.where(w.end - w.start > 1, small[w.end - 2], 0)
    first = w.first + np.arange(len(w.first))
    place = np.arange(len(w.start)) + np.repeat(np.arange(len(offsets) - 1), w.per_text)
    hashes, buckets = np.full(first[-1], END, np.uint64), np.zeros(first[-1], np.int64)
    hashes[place] = RangeHasher(small)(w.start, w.end)
    buckets[place] = ending * 0x9E37 % 65521 % BUCKETS
    return w, hashes, buckets, first


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, bucket, n): occurrences of every word hash in all texts, added up within tasks before the shuffle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def merged() -> tuple[np.ndarray, ...]:
            word, bucket, n = map(np.concatenate, zip(*held))
            found, at, back = np.unique(word, return_index=True, return_inverse=True)
            return found, bucket[at], np.bincount(back, n, len(found)).astype(np.int64)

        def rows(word, bucket, n):
            return pa.record_batch([pa.array(word.view(np.int64)), pa.array(bucket.astype(np.int32)), pa.array(n)], ["word", "bucket", "n"])

        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column("text")):
                _, hashes, buckets, _ = tokens_of(data, offsets)
                found, at, n = np.unique(hashes, return_index=True, return_counts=True)
                held.append((found, buckets[at], n))
            if sum(len(x[0]) for x in held) > 2_000_000:
                held = [merged()]
                if len(held[0][0]) > 1_000_000:
                    yield rows(*held.pop())
        if held:
            yield rows(*merged())

    return (docs.select("text").mapInArrow(run, "word long, bucket int, n long")
            .groupBy("word").agg(F.first("bucket").alias("bucket"), F.sum("n").alias("n")))


def vocabulary(counts: DataFrame) -> Vocabulary:
    """The bounded part of the counts that every worker needs: frequent words, sums by bucket, totals.

    How many words reach a count is known from a histogram in steps of a few
    percent, so the frequent words are found by a filter instead of a sort.
    """
    level = F.floor(F.log2(F.col("n").cast("double")) * 16)
    levels = counts.groupBy(level.alias("level")).count().orderBy(F.col("level").desc()).collect()
    many, least = 0, float("inf")
    for row in levels:
        many += row["count"]
        if many > FREQUENT:
            break
        least = row["level"]
    top = counts.where(level >= least).toPandas().sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    word = top["word"].to_numpy(np.int64).view(np.uint64)
    own = np.zeros(len(top), bool)
    own[:OWN_UNITS] = True
    own |= word == END
    sums = counts.groupBy("bucket").agg(F.sum("n").alias("n"), F.count_if(F.col("n") == 1).alias("once"), F.count("*").alias("words")).toPandas()
    count, unseen = np.zeros(BUCKETS), np.ones(BUCKETS)
    count[sums["bucket"]] = sums["n"]
    unseen[sums["bucket"]] += sums["once"]
    np.subtract.at(count, top["bucket"].to_numpy(int)[own], top["n"].to_numpy(float)[own])
    weight = np.concatenate([top["n"].to_numpy(float)[own], count + unseen])
    rank = np.empty(len(weight), np.int64)
    rank[np.argsort(-weight, kind="stable")] = np.arange(len(weight))  # units in order of frequency
    unit = np.full(len(top), -1)
    unit[own] = rank[:own.sum()]
    order = np.argsort(word)
    return Vocabulary(word[order], top["n"].to_numpy(np.int64)[order], unit[order], count, unseen, rank[own.sum():],
                      int(sums["n"].sum()), int(sums["words"].sum()))


def look_up(v: Vocabulary, hashes: np.ndarray, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(count, unit, whether the unit is the word's own) of each token; count 0 for words outside the frequent ones."""
    if not len(v.word):
        return np.zeros(len(hashes), np.int64), v.bucket_unit[buckets], np.zeros(len(hashes), bool)
    at = np.minimum(np.searchsorted(v.word, hashes), len(v.word) - 1)
    known = v.word[at] == hashes
    own = known & (v.unit[at] >= 0)
    return np.where(known, v.count[at], 0), np.where(own, v.unit[at], v.bucket_unit[buckets]), own


def fit(docs: DataFrame, v: Vocabulary) -> recurrent.RecurrentModel:
    """Train the recurrent part on every text of ``docs``, once.

    In each round, every partition trains on its own texts of one share from the same
    weights; the results are averaged by the units read, in a tree of tasks.
    """
    spark = docs.sparkSession
    weight = np.zeros(len(v.bucket_unit) + int((v.unit >= 0).sum()))
    weight[v.bucket_unit] = v.bucket_count + v.bucket_unseen
    weight[v.unit[v.unit >= 0]] = v.count[v.unit >= 0]
    end = int(v.unit[v.word == END][0]) if (v.word == END).any() else int(v.bucket_unit[0])
    model = recurrent.new_model(weight, end)
    names = list(model.weight)
    for k in range(ROUNDS):
        shared, rate = spark.sparkContext.broadcast((v, model)), RATE * (1 - 0.9 * k / ROUNDS)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            v, start = shared.value
            own = recurrent.RecurrentModel({name: w.copy() for name, w in start.weight.items()}, start.class_size, start.end)
            moments, read = {}, 0
            for batch in batches:
                for _, _, data, offsets in text_slices(batch.column("text")):
                    _, hashes, buckets, first = tokens_of(data, offsets)
                    unit = look_up(v, hashes, buckets)[1]
                    recurrent.train(own, [unit[a:b] for a, b in zip(first[:-1], first[1:])], 1, rate, 0.0, moments)
                    read += len(unit)
            if read:
                flat = np.concatenate([own.weight[name].ravel() for name in names]).astype(np.float32)
                yield pa.record_batch([pa.array([read]), pa.array([flat.tobytes()], pa.binary())], ["read", "weights"])

        share = docs.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == k)
        parts = share.select("text").mapInArrow(run, "read long, weights binary").rdd.map(
            lambda r: (r.read, np.frombuffer(r.weights, np.float32) * np.float64(r.read)))
        read, total = parts.treeAggregate((0, 0.0), _added, _added, depth=3)
        shared.unpersist()
        if not read:
            continue
        at = 0
        for name in names:
            old = model.weight[name]
            model.weight[name] = (total[at:at + old.size] / read).astype(np.float32).reshape(old.shape)
            at += old.size
        model.learned += read
    return model


def _added(one: tuple, two: tuple) -> tuple:
    return one[0] + two[0], one[1] + two[1]


def score(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text), with counts and model from the rows where ``learn_from`` holds.

    Returns doc_id, n_tokens (words, ASCII capitals lowered, and one end),
    n_known (tokens seen in training), train_tokens, base_score (add-one
    unigram) and score (the model), both as log10 probabilities. A word never
    seen in training counts as one event in either. Null and empty texts are
    one end token. Rows that repeat id and text get equal scores.
    """
    spark = docs.sparkSession
    ship_package(spark)
    learned = docs.where(learn_from)
    counts = written(word_counts(learned), "word-counts")
    v = vocabulary(counts)
    shared = spark.sparkContext.broadcast((v, fit(learned, v)))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v, model = shared.value
        spread = np.log10(v.bucket_count + v.bucket_unseen)
        for batch in batches:
            for low, high, data, offsets in text_slices(batch.column("text"), SCORED_BYTES):
                _, hashes, buckets, first = tokens_of(data, offsets)
                count, unit, own = look_up(v, hashes, buckets)
                text = np.repeat(np.arange(high - low), np.diff(first))
                local = np.where(own, 0.0, -spread[buckets]) + np.where(~own & (count > 0), np.log10(np.maximum(count, 1)), 0.0)
                model_score = recurrent.score_texts(model, unit, first) / np.log(10) + np.bincount(text, local, high - low)
                base = np.bincount(text, np.log10(count + 1.0), high - low)
                rare = np.flatnonzero(count == 0)
                borders = np.searchsorted(text[rare], np.arange(high - low + 1)).astype(np.int32)
                words = pa.StructArray.from_arrays([pa.array(hashes[rare].view(np.int64)), pa.array(buckets[rare].astype(np.int32))], ["word", "bucket"])
                whole = RangeHasher(data)(offsets[:-1], offsets[1:])
                yield pa.record_batch([batch.column("doc_id")[low:high], pa.array(whole.view(np.int64)), pa.array(np.diff(first)),
                                       pa.array(np.bincount(text, count > 0, high - low).astype(np.int64)), pa.array(base), pa.array(model_score),
                                       pa.ListArray.from_arrays(pa.array(borders), words)],
                                      ["doc_id", "text_key", "n_tokens", "n_known", "base", "model", "rare"])

    scored = written(docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, text_key long, n_tokens long, n_known long, base double, model double, "
             "rare array<struct<word: long, bucket: int>>"), "partial-scores")
    unseen = F.element_at(F.array(*[F.lit(float(x)) for x in np.log10(v.bucket_unseen)]), F.col("bucket") + 1)
    seen = F.col("n").isNotNull()
    rest = (scored.select("doc_id", "text_key", F.explode("rare").alias("r")).select("doc_id", "text_key", "r.*")
            .join(counts.select("word", "n"), "word", "left")
            .groupBy(F.col("doc_id").alias("rare_id"), F.col("text_key").alias("rare_key"))
            .agg(F.count("n").alias("more_known"), F.count("*").alias("found"),
                 F.sum(F.when(seen, F.log10(F.col("n") + 1.0)).otherwise(0.0)).alias("more_base"),
                 F.sum(F.when(seen, F.log10(F.col("n").cast("double"))).otherwise(unseen)).alias("more_model")))
    each = F.size("rare") / F.col("found")  # rows that repeat id and text are summed together above
    total = float(np.log10(v.tokens + v.distinct + 1))
    return (scored.join(rest, F.col("doc_id").eqNullSafe(F.col("rare_id")) & (F.col("text_key") == F.col("rare_key")), "left")
            .select("doc_id", "n_tokens",
                    (F.col("n_known") + F.coalesce(F.round(F.col("more_known") * each), F.lit(0)).cast("long")).alias("n_known"),
                    F.lit(v.tokens).cast("long").alias("train_tokens"),
                    (F.col("base") + F.coalesce(F.col("more_base") * each, F.lit(0.0)) - F.col("n_tokens") * total).alias("base_score"),
                    (F.col("model") + F.coalesce(F.col("more_model") * each, F.lit(0.0))).alias("score")))
