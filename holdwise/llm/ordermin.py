"""Document fingerprints by Order MinHash, which notice edits and moved text alike.

For each hash function, the fingerprint takes the few smallest of a text's
k-mers (runs of code points, numbered by occurrence so that repeats differ),
puts them back in text order and hashes that tuple. Two texts agree in a part
if they share those k-mers in the same order, which follows edit distance
more closely than shared k-mers alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdwise.llm.wordscan import RangeHasher, mix, packed_texts, unpacked
from holdwise.session import ship_package

KMER = 16
TUPLE = 2
PARTS = 64
_FACTORS = np.random.default_rng(5).integers(1, 2**32, PARTS, dtype=np.uint32) | np.uint32(1)
_SHIFTS = np.random.default_rng(6).integers(1, 2**32, PARTS, dtype=np.uint32)


def code_points(data: np.ndarray) -> np.ndarray:
    """Where each code point of UTF-8 bytes begins."""
    return np.flatnonzero((data & 0xC0) != 0x80)


def numbered_kmers(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """64-bit hash of each k-mer with its occurrence number; a shorter text is one k-mer, an empty one none."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    ends = np.append(starts, len(data))[min(KMER, len(starts)):]
    kmers = RangeHasher(data)(starts[:len(ends)], ends)
    order = np.argsort(kmers, kind="stable")
    ranked = kmers[order]
    fresh = np.append(True, ranked[1:] != ranked[:-1])
    if not fresh.all():
        first = np.maximum.accumulate(np.where(fresh, np.arange(len(ranked)), 0))
        kmers[order] += (np.arange(len(ranked)) - first).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        kmers = mix(kmers)
    return kmers


def fingerprint(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One 32-bit number for each hash function (all 0 for an empty text)."""
    kmers = numbered_kmers(data, starts)
    if not len(kmers):
        return np.zeros(PARTS, np.uint32)
    short = (kmers >> np.uint64(32)).astype(np.uint32)
    picked = np.empty((PARTS, min(TUPLE, len(kmers))), np.int64)
    step = max(1, (1 << 18) // len(kmers))
    for low in range(0, PARTS, step):
        h = (short[None, :] ^ _SHIFTS[low:low + step, None]) * _FACTORS[low:low + step, None]
        h ^= h >> np.uint32(15)
        h *= np.uint32(0x2C1B3C6D)
        for k in range(picked.shape[1]):
            at = h.argmin(axis=1)
            picked[low:low + step, k] = at
            h[np.arange(len(at)), at] = 0xFFFFFFFF
    picked.sort(axis=1)
    total = np.zeros(PARTS, np.uint64)
    for k in range(picked.shape[1]):
        total = mix(total + kmers[picked[:, k]])
    return (total >> np.uint64(32)).astype(np.uint32)


def _hex(parts: np.ndarray) -> str:
    return parts.astype(">u4").tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of hash functions on which two fingerprints agree."""
    return float((a == b).mean())


def in_id_order(docs: DataFrame) -> DataFrame:
    """(range, guest, doc_id, packed): documents by descending id, in ranges that each end with the next one's first.

    Only the ids decide the ranges (as many as shuffle partitions). The first
    document of each range is added as a guest to the range before it, and the
    very first to the last range, so every document meets its successor
    without a global sort of texts in one task. Null ids come last.
    """
    spark = docs.sparkSession
    ids = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("order_id"))
    many = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted(set(ids.approxQuantile("order_id", [i / many for i in range(1, many)], 0.001)))
    bounds = [int(b) for b in bounds]
    place = F.lit(len(bounds))
    if bounds:
        edges = F.array(*[F.lit(b).cast("long") for b in bounds])
        place = F.size(F.filter(edges, lambda b: b >= F.col("order_id")))
    firsts = sorted(((r[0], r[1]) for r in ids.groupBy(place.alias("range")).agg(F.max("order_id")).collect()))
    placed = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
              .withColumn("order_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)))
              .withColumn("range", place).withColumn("guest", F.lit(0)))
    if not firsts:
        return packed_texts(placed)
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    host = F.create_map(*[F.lit(x).cast("long" if i % 2 == 0 else "int") for pair in before.items() for i, x in enumerate(pair)])
    guests = (placed.where(F.col("order_id").isin(list(before))).groupBy("doc_id", "order_id").agg(F.min("text").alias("text"))
              .withColumn("range", F.element_at(host, F.col("order_id"))).withColumn("guest", F.lit(1)))
    return packed_texts(placed.unionByName(guests))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited form, and how alike they are.

    Input: doc_id and text (null reads as empty). The edited text has its last
    half (rounded down) replaced by as much of the beginning of the next
    document by descending id; the last document is followed by the first.
    Rows that share an id follow each other in text order. Returns doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next (likeness to the edited and to the next text).
    """
    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def read(packed: bytes):
        data = np.frombuffer(unpacked(packed), np.uint8)
        starts = code_points(data)
        return data, starts, fingerprint(data, starts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            rows = []
            for doc_id, part, guest, packed in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "range", "guest", "packed"))):
                text = read(packed)
                if last is not None and last[1] == part:
                    data, starts, own = last[2]
                    after, after_starts, following = text
                    half = len(starts) // 2
                    kept = data[:starts[len(starts) - half]] if half else data
                    taken = after[:after_starts[half]] if half < len(after_starts) else after
                    edited = np.concatenate([kept, taken]) if half else data
                    changed = fingerprint(edited, code_points(edited)) if half else own
                    rows.append((last[0], len(starts), hashlib.sha256(edited.tobytes()).hexdigest(), _hex(own), _hex(changed),
                                 likeness(own, changed), likeness(own, following)))
                last = None if guest else (doc_id, part, text)
            names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
            kinds = [batch.schema.field("doc_id").type, pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    ordered = in_id_order(docs).repartition("range").sortWithinPartitions("range", "guest", F.col("order_id").desc(), "packed")
    return ordered.select("doc_id", "range", "guest", "packed").mapInArrow(
        run, f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")
