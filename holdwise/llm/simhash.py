"""Near-duplicate documents by SimHash, searched with the generalised pigeonhole principle.

Two 64-bit fingerprints at distance <= t must, for any split of the bits into
parts and any part limits that sum to t - parts + 1, agree in at least one
part to within its limit (a limit of -1 leaves a part out). Correlated bits go
into one part, and dynamic programming gives each part the limit with the
fewest expected candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdwise.llm.components import connected_components
from holdwise.llm.tables import written
from holdwise.llm.wordscan import text_slices
from holdwise.session import ship_package

BITS = 64
PROBE_COST = 64  # comparisons of two numbers in the time that one probe takes to write, move and sort
# Each byte value with its eight bits moved to eight bytes, first bit first, to add up many hashes at once.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64).ravel()


def fingerprint(text: bytes, shingle: int, seed: int = 42) -> bytes:
    """Eight bytes: each bit is the majority over the XXH64 of all word shingles (ties and no words: 0)."""
    words = text.lower().split()
    if not words:
        return bytes(8)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    size = min(shingle, len(words))
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], seed) for a, b in
                       zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())])
    lanes = _SPREAD[np.frombuffer(hashes, np.uint8).reshape(-1, 8)]
    blocks = np.add.reduceat(lanes, np.arange(0, len(lanes), 255), axis=0)
    count = blocks.view(np.uint8).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return np.packbits(2 * count > len(lanes)).tobytes()


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of every row; null texts read as empty."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_slices(batch.column("text")):
                raw = data.tobytes()
                prints = b"".join(fingerprint(raw[a:b], shingle) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()))
                values = np.frombuffer(prints, ">i8").astype(np.int64)
                yield pa.record_batch([batch.column("doc_id")[low:high], pa.array(values)], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint long")


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for each pair of bits how many have both set (64 x 64 counts)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            bits = _bits(batch.column(0).to_numpy()).astype(np.float32)
            total += bits.T @ bits
        yield pa.record_batch([pa.array(np.arange(BITS * BITS, dtype=np.int32)),
                               pa.array(total.ravel().astype(np.int64))], ["cell", "n"])

    cells = (prints.select("fingerprint").mapInArrow(run, "cell int, n long")
             .groupBy("cell").agg(F.sum("n").alias("n")).toPandas())
    both = np.zeros(BITS * BITS)
    both[cells["cell"]] = cells["n"]
    return prints.count(), both.reshape(BITS, BITS)


def _bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.astype(">i8").view(np.uint8).reshape(-1, 8), axis=1)


def group_bits(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into ``parts`` of equal width, each grown by the bit most correlated with it."""
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs((both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread))
    left, groups = list(range(BITS)), []
    for k in range(parts, 0, -1):
        group = [left.pop(0)]
        while len(group) < (len(left) + len(group)) // k:
            group.append(left.pop(int(np.argmax(related[np.ix_(group, left)].sum(axis=0)))))
        groups.append(sorted(group))
    return groups


def allocate(n: int, both: np.ndarray, groups: list[list[int]], distance: int) -> tuple[float, list[int]]:
    """The part limits, summing to distance - parts + 1, with the least expected work; and that work.

    Work of a part and limit: its probes, plus the candidate pairs expected if
    bits differ as often as their shares of ones say.
    """
    share = np.diag(both) / max(n, 1)
    options = []
    for group in groups:
        near = np.zeros(distance + 2)  # chance that a pair differs in exactly e bits of the part
        near[0] = 1
        for bit in group:
            p = 2 * share[bit] * (1 - share[bit])
            near[1:] = near[1:] * (1 - p) + near[:-1] * p
            near[0] *= 1 - p
        within = np.cumsum(near)
        probes = np.cumsum([comb(len(group), e) for e in range(distance + 1)])
        options.append([0.0] + [n * float(probes[e]) + n * n / 2 * float(within[e]) / PROBE_COST for e in range(distance + 1)])
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in options:  # spent: sum of (limit + 1) so far
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (work, limits) in best.items():
            for units, more in enumerate(cost[:distance + 2 - spent]):
                if spent + units not in step or work + more < step[spent + units][0]:
                    step[spent + units] = (work + more, [*limits, units - 1])
        best = step
    return best[distance + 1]


def plan_search(n: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """(bits, limit) of the parts to probe, over the number of parts with the least expected work."""
    plans = []
    for parts in range(2, distance + 2):
        groups = group_bits(n, both, parts)
        work, limits = allocate(n, both, groups, distance)
        plans.append((work, [(g, e) for g, e in zip(groups, limits) if e >= 0]))
    return min(plans, key=lambda plan: plan[0])[1]


def _differing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of differing bits; numpy counts the bits of negative numbers by their absolute value."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def probe_keys(prints: DataFrame, plan: list[tuple[list[int], int]]) -> DataFrame:
    """(key, probe, fingerprint): a part's own value with probe false, each value within its limit with true."""
    masks = []
    for group, limit in plan:
        bits = [1 << (BITS - 1 - b) for b in group]
        flips = [0] + [sum(c) for e in range(1, limit + 1) for c in combinations(bits, e)]
        masks.append((np.uint64(sum(bits)), np.array(flips, np.uint64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                values = batch.column(0)[at:at + 2000].to_numpy()
                for part, (mask, flips) in enumerate(masks):
                    own = values.view(np.uint64) & mask
                    keys = ((own[:, None] ^ flips[None, :]) + np.uint64(part)) * np.uint64(0x9E3779B97F4A7C15)
                    yield pa.record_batch([pa.array(keys.ravel().view(np.int64)),
                                           pa.array(np.tile(np.arange(len(flips)) > 0, len(values))),
                                           pa.array(np.repeat(values, len(flips)))], ["key", "probe", "fingerprint"])

    return prints.select("fingerprint").mapInArrow(run, "key long, probe boolean, fingerprint long")


def link_run(own: np.ndarray, probes: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect whatever is within ``distance`` among ``own``, and between ``own`` and ``probes``.

    A breadth-first walk that compares each reached value only with those not
    yet reached: at most one link per value, not one per pair.
    """
    links = []
    rest = np.concatenate([own, probes])
    is_own = np.arange(len(rest)) < len(own)
    queue: list[int] = []
    while True:
        if not queue:
            if not is_own.any():
                return links
            first = int(np.argmax(is_own))
            queue.append(int(rest[first]))
            rest, is_own = np.delete(rest, first), np.delete(is_own, first)
        at = queue.pop()
        near = _differing(rest, np.int64(at)) <= distance
        if near.any():
            links += [(at, int(x)) for x in rest[near]]
            queue += rest[near].tolist()
            rest, is_own = rest[~near], is_own[~near]


def links_within(prints: DataFrame, distance: int) -> DataFrame:
    """(a, b) links between distinct fingerprints with the same components as all pairs within ``distance``.

    The probes are sorted by key and read as a stream. Values that share a key
    stay together as plain numbers, eight bytes for each distinct fingerprint.
    """
    n, both = bit_statistics(prints)
    plan = plan_search(n, both, distance)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def flush(key, probe, value):
            """Links of complete runs of equal keys."""
            borders = np.concatenate([[0], np.flatnonzero(np.diff(key)) + 1, [len(key)]])
            size = np.diff(borders)
            links = []
            pair = borders[:-1][size == 2]  # most runs are single values or pairs
            a, b = value[pair], value[np.minimum(pair + 1, len(value) - 1)]
            near = ~probe[pair] & (a != b) & (_differing(a, b) <= distance)
            for at, many in zip(borders[:-1][size > 2], size[size > 2]):
                if not probe[at]:
                    part, asks = value[at:at + many], probe[at:at + many]
                    links += link_run(part[~asks], part[asks], distance)
            more = np.array(links, np.int64).reshape(-1, 2)
            return pa.record_batch([pa.array(np.concatenate([a[near], more[:, 0]])),
                                    pa.array(np.concatenate([b[near], more[:, 1]]))], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            key, value = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            probe = batch.column(1).to_numpy(zero_copy_only=False)
            last = int(np.searchsorted(key, key[-1]))  # the last run may go on in the next batch
            if held and held[0][0][0] != key[0] or last:
                held.append((key[:last], probe[:last], value[:last]))
                yield flush(*map(np.concatenate, zip(*held)))
                held = []
            held.append((key[last:], probe[last:], value[last:]))
        if held:
            yield flush(*map(np.concatenate, zip(*held)))

    keys = probe_keys(prints, plan)
    return keys.repartition("key").sortWithinPartitions("key", "probe").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, fingerprint (16 hexadecimal digits), component_id.

    Documents link when their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest doc_id reachable over links. Texts
    without words have fingerprint zero and link like others. Copies and
    repeated rows share a fingerprint, which is searched once. A null doc_id
    is never a component's name unless the component has no other.
    """
    per_doc = written(fingerprints(docs, shingle), "fingerprints")
    prints = written(per_doc.groupBy("fingerprint").agg(F.min("doc_id").alias("low")), "distinct-fingerprints")
    component = connected_components(links_within(prints, distance))
    grouped = (prints.join(component, prints.fingerprint == component.node, "left")
               .select("fingerprint", "low", F.coalesce("component", "fingerprint").alias("component")))
    names = grouped.groupBy("component").agg(F.min("low").alias("component_id"))
    named = grouped.join(names, "component").select("fingerprint", "component_id")
    return (per_doc.join(named, "fingerprint")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))


def keep_one_each(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest doc_id.

    Rows repeated under the kept id stay once; rows without an id all stay.
    """
    found = near_duplicates(docs, shingle, distance)
    dropped = found.where("component_id <> doc_id").select("doc_id").distinct()
    kept = docs.join(dropped, "doc_id", "left_anti")
    repeated = found.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
    return _once_per_id(kept, repeated.select("doc_id"))


def _once_per_id(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """Of the rows whose id is in ``repeated`` one stays; all other rows pass through unshuffled by text."""
    if repeated.isEmpty():
        return docs
    single = docs.join(repeated, "doc_id", "left_anti")
    return single.unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
