"""Toxic documents and the sentences that make them toxic, learnt from document labels only.

Multiple-instance learning: a document is a bag of sentences. Each sentence
gets a probability from a linear model of its hashed word beginnings, and
the document's probability is their noisy-or, 1 - prod(1 - p). Training
follows the gradient of that through to the sentences, so labels on whole
documents are enough to find the offending sentence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdwise.llm.wordscan import RangeHasher, find_words, lower, text_slices
from holdwise.session import ship_package

FEATURE_BITS = 18
PREFIX_BYTES = (4, 5, 6)  # word beginnings; a shorter word counts whole
TRAINING_ROWS = 10_000
THRESHOLD = 0.3
_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?"))


@dataclass
class ToxicityModel:
    weight: np.ndarray
    bias: float


@dataclass
class Sentences:
    """Hashed features of each word, and where sentences and texts begin among them."""

    feature: np.ndarray    # words x prefixes
    word: np.ndarray       # sentence s has words word[s]:word[s + 1]
    text: np.ndarray       # text d has sentences text[d]:text[d + 1]
    start: np.ndarray      # byte range of each sentence
    end: np.ndarray


def read_sentences(data: np.ndarray, offsets: np.ndarray) -> Sentences:
    """Split texts into sentences (at line ends and after ``.``, ``!`` and ``?``) and hash their words."""
    small = lower(data)
    w = find_words(small, offsets)
    n = len(w.start)
    lines = np.zeros(len(data) + 1, np.int32)
    np.cumsum(small == 10, out=lines[1:])
    opens = np.ones(n, bool)
    opens[1:] = _ENDS_SENTENCE[small[w.end[:-1] - 1]] | (lines[w.start[1:]] != lines[w.end[:-1]])
    firsts = w.first[:-1]
    opens[firsts[firsts < n]] = True
    word = np.append(np.flatnonzero(opens), n)
    hashes = RangeHasher(small)
    feature = np.empty((n, len(PREFIX_BYTES)), np.int32)
    for k, size in enumerate(PREFIX_BYTES):
        h = hashes(w.start, np.minimum(w.end, w.start + size))
        feature[:, k] = ((h + np.uint64(k)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FEATURE_BITS)
    feature[1:][(h[1:] == h[:-1]) & ~opens[1:]] = 0  # a word repeated at once counts once
    last = w.end[word[1:] - 1] if n else w.end
    return Sentences(feature, word, np.searchsorted(word[:-1], w.first), w.start[word[:-1]], last)


def _sums(values: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Sum of each range of ``values`` (0 for an empty one)."""
    total = np.zeros(len(values) + 1)
    np.cumsum(values, out=total[1:])
    return total[borders[1:]] - total[borders[:-1]]


def sentence_scores(model: ToxicityModel, s: Sentences) -> np.ndarray:
    z = _sums(model.weight[s.feature].sum(axis=1, dtype=np.float64), s.word) + model.bias
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def noisy_or(p: np.ndarray, text: np.ndarray) -> np.ndarray:
    return np.clip(1 - np.exp(_sums(np.log1p(-np.minimum(p, 1 - 1e-12)), text)), 0, 1)


def fit(texts: pa.Array, toxic: np.ndarray, epochs: int = 8, rate: float = 1.0, start: float = 30.0,
        decay: float = 1e-6, texts_per_step: int = 16) -> ToxicityModel:
    """Adaptive gradient descent on the noisy-or likelihood of the document labels."""
    model = ToxicityModel(np.zeros(1 << FEATURE_BITS, np.float32), -6.0)
    seen = np.full(1 << FEATURE_BITS, start, np.float32)
    steps = []
    for at in range(0, len(texts), texts_per_step):
        for low, high, data, offsets in text_slices(texts[at:at + texts_per_step]):
            steps.append((read_sentences(data, offsets), toxic[at + low:at + high]))
    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(steps)):
            s, y = steps[i]
            p = sentence_scores(model, s)
            if not len(p):
                continue
            whole = np.clip(noisy_or(p, s.text), 1e-9, 1)
            pull = np.where(y > 0, -(1 - whole) / whole, 1.0)
            g = p * np.repeat(pull, np.diff(s.text))
            per_word = np.repeat(g, np.diff(s.word))
            keep = np.abs(per_word) > 1e-5
            index = s.feature[keep].ravel()
            slope = np.bincount(index, np.repeat(per_word[keep], len(PREFIX_BYTES)))
            touched = np.flatnonzero(slope)
            touched = touched[touched > 0]
            slope = slope[touched] + decay * model.weight[touched]
            seen[touched] += slope ** 2
            model.weight[touched] -= rate * slope / np.sqrt(seen[touched])
            model.bias -= 0.002 * float(np.clip(g.sum(), -5, 5))
    return model


def training_sample(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """(text, toxic) of at most ``rows`` labelled documents, an even choice by the hash of the id.

    The chosen ids are few by that parameter, so they are broadcast and the
    documents are filtered where they lie.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null")
              .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows))
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "doc_id").select("text", "toxic"))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on a bounded sample of the labelled documents; without labels every score stays near 0."""
    sample = training_sample(docs, labels, rows).toArrow()
    order = np.random.default_rng(3).permutation(len(sample))
    sample = sample.take(pa.array(order))
    return fit(sample["text"].combine_chunks(), sample["toxic"].to_numpy())


def score(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, score, predicted and the offending sentences.

    ``score`` is 0 for null, empty and blank texts. ``offending`` holds the
    sentences that reach ``threshold`` by themselves, in text order. Repeated
    rows are scored each; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_slices(batch.column("text")):
                s = read_sentences(data, offsets)
                p = sentence_scores(shared.value, s)
                found: list[list[str]] = [[] for _ in range(high - low)]
                for i in np.flatnonzero(p >= threshold):
                    text = int(np.searchsorted(s.text, i, "right")) - 1
                    found[text].append(data[s.start[i]:s.end[i]].tobytes().decode("utf-8", "replace"))
                total = noisy_or(p, s.text)
                yield pa.record_batch([batch.column("doc_id")[low:high], pa.array(total),
                                       pa.array((total >= threshold).astype(np.int32)),
                                       pa.array(found, pa.list_(pa.string()))],
                                      ["doc_id", "score", "predicted", "offending"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        score_batches, f"doc_id {kind}, score double, predicted int, offending array<string>")
