"""Near-duplicate passages across documents, by compact windows of min-hashes.

For one hash function, the Cartesian tree over the hashes of a text's word
shingles splits all its passages into groups with the same minimum: the node
of shingle ``c`` with range ``l..r`` stands for every passage that contains
``c`` and stays within the range. Only nodes whose range holds a passage of
the minimum length matter, about two for every such length of text. Windows
of two documents with the same minimum are candidates, and the words around
them are compared before a passage is reported.

What the first holder of a window does not explain is held against all others:
passages that are alike have a run of equal shingles (``common_run``), and
windows of that length meet every earlier document that shares the run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdwise.llm.tables import written
from holdwise.llm.wordscan import (RangeHasher, find_words, lower, mix, packed_texts, shingle_hashes,
                                   text_slices, unpacked)
from holdwise.session import ship_package, size_batches

SHINGLE = 5
MIN_WORDS = 50
SIMILARITY = 0.8
HASHES = 4
CONTEXT = 8       # shingles from the shared one to those compared on either side
WINDOW_BYTES = 1 << 19  # text whose anchors are found at once
_SEEDS = np.random.default_rng(11).integers(1, 2**63, 64, dtype=np.uint64)


def compact_windows(shingles: np.ndarray, barrier: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """(centre, left, right) of the Cartesian tree nodes whose range holds ``width`` shingles.

    ``barrier`` marks shingles that no passage may contain. A node's range is
    that wide exactly if it is the minimum of some run of ``width`` shingles,
    and so are the smaller nodes that border it, so a sliding minimum finds
    all nodes and the tree is built over them alone.
    """
    n = len(shingles)
    none = np.zeros(0, np.int64)
    if n < width:
        return none, none, none
    low = np.uint64((1 << n.bit_length()) - 1)
    keyed = (shingles & ~low) | np.arange(n, dtype=np.uint64)
    keyed[barrier] &= low
    least, span = keyed, 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[:n - width + 1], least[width - span:])
    least = least[least > low]
    keys = least[np.flatnonzero(np.append(True, least[1:] != least[:-1]))] if len(least) else least
    blocked = np.flatnonzero(barrier)
    ends = blocked[(np.append(True, np.diff(blocked) > 1)) | (np.append(np.diff(blocked) > 1, True))] if len(blocked) else blocked
    place = np.concatenate([(keys & low).astype(np.int64), ends])
    order = np.argsort(place, kind="stable")
    place = place[order]
    rank = np.concatenate([keys, np.zeros(len(ends), np.uint64)])[order]
    centre, left, right = [], [], []
    open_at, open_rank = [-1], [-1]
    for at, value in zip(place.tolist() + [n], rank.tolist() + [0]):
        while open_rank[-1] > value:
            centre.append(open_at.pop())
            open_rank.pop()
            left.append(open_at[-1] + 1)
            right.append(at - 1)
        open_at.append(at)
        open_rank.append(value)
    return np.array(centre, np.int64), np.array(left, np.int64), np.array(right, np.int64)


def run_hashes(shingles: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` shingles, apart from all 15- and 16-bit numbers (as many as shingles, less ``width - 1``)."""
    total, span, factor = shingles, 1, 0x2545F4914F6CDD1D
    while span * 2 <= width:
        total = total[:-span] * np.uint64(factor) + total[span:]
        span, factor = span * 2, factor * factor % 2**64
    if span < width:
        total = total[:span - width] * np.uint64(factor) + total[width - span:]
    return (mix(total) >> np.uint64(32)).astype(np.uint32).view(np.int32) | np.int32(1 << 16)


def windows(docs: DataFrame, hashes: int, min_words: int) -> DataFrame:
    """(signature, doc_id, at, left, right, before, after, runs) of every compact window.

    ``at`` is the word where the shared shingle begins; ``before`` and
    ``after`` say how many shingles the range holds on either side of it (up
    to 32767). ``left`` and ``right`` are 15-bit hashes of the shingles
    CONTEXT places away. Where a text repeats the same words over and over,
    one window stands for the row of equal ones. ``runs`` has the hashes of all
    passages of ``min_words`` words that the window stands for, one word apart;
    one hash function finds every such passage, so the others leave it empty.
    """
    width = min_words - SHINGLE + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, _, data, offsets in text_slices(batch.column("text")):
                small = lower(data)
                w = find_words(small, offsets)
                shingles = shingle_hashes(RangeHasher(small)(w.start, w.end), SHINGLE)
                text = np.repeat(np.arange(len(offsets) - 1), w.per_text)
                barrier = text[:len(shingles)] != text[len(text) - len(shingles):]
                runs = run_hashes(shingles, width) if len(shingles) >= width else np.zeros(0, np.int32)
                for k, seed in enumerate(_SEEDS[:hashes]):
                    hashed = mix(shingles ^ seed)
                    centre, before, after = compact_windows(hashed, barrier, width)
                    order = np.argsort(centre)
                    centre, before, after = centre[order], (centre - before)[order], (after - centre)[order]
                    again = np.zeros(len(centre), bool)
                    again[1:] = ((hashed[centre[1:]] == hashed[centre[:-1]]) & (np.diff(centre) < width)
                                 & (text[centre[1:]] == text[centre[:-1]]))
                    begin = centre - np.minimum(before, width - 1)  # first passage of each window
                    many = centre + np.minimum(after - width + 1, 0) - begin + 1 if k == 0 else np.zeros(len(centre), np.int64)
                    ends = np.append(0, np.cumsum(many))
                    held = runs[np.repeat(begin - ends[:-1], many) + np.arange(ends[-1])]
                    borders = ends[np.append(np.flatnonzero(~again), len(centre))].astype(np.int32)
                    centre, before, after = centre[~again], before[~again], after[~again]
                    owner = text[centre]
                    sides = [shingles[np.clip(centre + d, 0, len(shingles) - 1)] >> np.uint64(49) for d in (-CONTEXT, CONTEXT)]
                    yield pa.record_batch([pa.array(hashed[centre].view(np.int64)),
                                           batch.column("doc_id").take(pa.array(owner + low)),
                                           pa.array((centre - w.first[owner]).astype(np.int32)),
                                           *(pa.array(np.minimum(x, 32767).astype(np.int16)) for x in (*sides, before, after)),
                                           pa.ListArray.from_arrays(pa.array(borders), pa.array(held))],
                                          ["signature", "doc_id", "at", "left", "right", "before", "after", "runs"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"signature long, doc_id {kind}, at int, left short, right short, before short, after short, runs array<int>")


def candidates(found: DataFrame, least: int, width: int) -> DataFrame:
    """(doc_id, other_id, shifts): documents that share a passage with an earlier one, and how far apart it begins.

    Every passage of ``width`` shingles is held against the first document
    with the same one, so whatever shorter parts of it other documents hold,
    an exact passage always meets a document that has all of it. For passages
    with edits, a window is also held against the first document with the same
    signature and left context, and the first with the same right one; laid
    over each other at the shared shingle, both ranges must have room for a
    passage of ``least`` shingles. A passage in n documents gives about n
    pairs. Signatures of one document alone are left out first. What these
    first holders lack is left to ``further_candidates``.
    """
    packed = F.expr("shiftleft(cast(left as long), 45) | shiftleft(cast(right as long), 30) | shiftleft(cast(before as long), 15) | after")
    everyone = Window.partitionBy("signature")
    first = F.first(F.struct("doc_id", "at", "before", "after")).over(
        Window.partitionBy("signature", "key").orderBy("doc_id", "at").rowsBetween(Window.unboundedPreceding, 0))
    return (found.where("doc_id is not null").select("signature", "doc_id", "at", packed.alias("around"), "runs")
            .repartition("signature")
            .withColumns({"least_id": F.min("doc_id").over(everyone), "last_id": F.max("doc_id").over(everyone)})
            .where("least_id <> last_id")
            .withColumns({"before": F.expr("shiftright(around, 15) & 32767"), "after": F.expr("around & 32767")})
            .select("signature", "doc_id", "at", "before", "after", F.posexplode(F.expr(
                "concat(array(cast(shiftright(around, 45) as int), cast(32768 + (shiftright(around, 30) & 32767) as int)), runs)"))
                .alias("place", "key"))
            .withColumn("at", F.when(F.col("place") < 2, F.col("at"))
                        .otherwise(F.col("at") - F.least("before", F.lit(width - 1)) + F.col("place") - 2).cast("int"))
            .withColumn("other", first)
            .where("doc_id <> other.doc_id")
            .where((F.col("place") >= 2) | (F.least("before", "other.before") + F.least("after", "other.after") + 1 >= least))
            .groupBy("doc_id", F.col("other.doc_id").alias("other_id"))
            .agg(F.collect_set(F.col("other.at") - F.col("at")).alias("shifts")))


def nearby_matches(a: np.ndarray, b: np.ndarray, here: np.ndarray, shifts: list[int], reach: int) -> tuple[np.ndarray, np.ndarray]:
    """(place in ``a``, place in ``b``) of shingles at places ``here`` that ``b`` holds within ``reach`` of a diagonal.

    Of equal shingles in ``b``, the nearest on either side of each diagonal counts.
    """
    values, rank = np.unique(b, return_inverse=True)
    ordered = np.sort(rank * len(b) + np.arange(len(b)))
    wanted = np.minimum(np.searchsorted(values, a[here]), len(values) - 1)
    known = values[wanted] == a[here]
    here, wanted = here[known], wanted[known]
    found = [(here[:0], here[:0])]
    for shift in shifts if len(here) else []:
        at = np.searchsorted(ordered, wanted * len(b) + np.clip(here + shift, 0, len(b) - 1))
        for side in (at - 1, at):
            owner, there = np.divmod(ordered[np.clip(side, 0, len(b) - 1)], len(b))
            near = (owner == wanted) & (np.abs(there - here - shift) <= reach)
            found.append((here[near], there[near]))
    return tuple(map(np.concatenate, zip(*found)))


def matching_passages(words: np.ndarray, other: np.ndarray, shifts: list[int],
                      min_words: int, similarity: float) -> list[tuple[int, int, int, int, float]]:
    """(first word, words, first word there, words there, similarity) of passages alike in two texts.

    ``words`` and ``other`` hold word hashes. From the diagonals ``shifts``
    come runs of equal shingles. An inserted or deleted word moves the rest of
    a passage to another diagonal, so shingles near those runs are looked up
    on neighbouring diagonals too. Runs join while the Jaccard similarity of
    the shingles they span stays at ``similarity`` or more. A passage begins
    and ends with a shared shingle.
    """
    a, b = shingle_hashes(words, SHINGLE), shingle_hashes(other, SHINGLE)
    if not len(a) or not len(b):
        return []
    places = []
    for shift in shifts:
        low, high = max(0, -shift), min(len(a), len(b) - shift)
        places.append(np.flatnonzero(a[low:high] == b[low + shift:high + shift]) + low)
    covered = np.unique(np.concatenate(places))
    if not len(covered):
        return []
    here, there = np.concatenate(places), np.concatenate([x + shift for x, shift in zip(places, shifts)])
    reach = int((1 / similarity - 1) * (len(covered) + min_words)) + 1  # a wider gap would leave too little alike
    rest = np.setdiff1d(np.arange(len(a)), covered, assume_unique=True)
    after = np.searchsorted(covered, rest)
    gap = np.minimum(np.where(after > 0, rest - covered[after - 1], len(a)),
                     np.where(after < len(covered), covered[np.minimum(after, len(covered) - 1)] - rest, len(a)))
    more = nearby_matches(a, b, rest[gap <= reach + min_words], shifts, reach)
    here, there = np.append(here, more[0]), np.append(there, more[1])
    keys = np.unique((there - here + len(a)) * len(a) + here)  # by diagonal, then by place
    diagonal, here = np.divmod(keys, len(a))
    border = np.flatnonzero((np.diff(diagonal) != 0) | (np.diff(here) != 1)) + 1
    begin, end = np.append(0, border), np.append(border, len(keys))
    runs = sorted(zip(here[begin].tolist(), (here + diagonal - len(a))[begin].tolist(), (end - begin).tolist()))
    found: list[tuple[int, int, int, int, int]] = []
    for at, there_at, size in runs:
        last = (at, there_at, at + size, there_at + size, size)
        k = len(found)
        while k:
            k -= 1
            joined = _joined(found[k], last, similarity)
            if joined:
                last = joined
                del found[k]
                k = len(found)
        found.append(last)
    extra, reached, result = SHINGLE - 1, 0, []
    for x, y, end, end_there, equal in sorted(found, key=lambda f: (f[0], -f[2])):
        if end - x + extra >= min_words and end > reached:  # not within a passage already found
            result.append((x, end - x + extra, y, end_there - y + extra, equal / (end - x + end_there - y - equal)))
            reached = end
    return result


def _joined(one: tuple[int, ...], two: tuple[int, ...], similarity: float) -> tuple[int, ...] | None:
    """Both stretches (begin, begin there, end, end there, equal shingles) as one, if that is similar enough."""
    if two[0] < one[0]:
        one, two = two, one
    skip = max(0, one[2] - two[0], one[3] - two[1])  # what the first has already covered
    if skip >= two[4] or two[1] < one[1] or two[2] <= one[2] or two[3] <= one[3]:
        return None
    equal = one[4] + two[4] - skip
    if equal < similarity * (two[2] - one[0] + two[3] - one[1] - equal):
        return None
    return one[0], one[1], two[2], two[3], equal


def common_run(min_words: int, similarity: float) -> int:
    """Equal shingles in a row that any two passages alike have at least, unless they repeat the same few words.

    With ``edits`` places where they differ, each leaves SHINGLE - 1 shingles or
    more unlike on either side and 2 * SHINGLE - 1 on both, so the similarity
    says how many are equal in all; these lie in one run more than there are edits.
    """
    size = min_words - SHINGLE + 1
    least = size
    for edits in range(1, size if similarity < 1 else 1):
        equal = max(similarity * (size + edits * (SHINGLE - 1)), edits * (2 * SHINGLE - 1) * similarity / (1 - similarity))
        least = min(least, int(np.ceil(equal / (edits + 1) - 1e-9)))
    return max(least, 1)


def anchors(docs: DataFrame, run: int, width: int) -> DataFrame:
    """(signature, doc_id, at, left, right): the shared shingle of every compact window of ``run`` shingles.

    Two texts with ``run`` equal shingles in a row have an anchor there with the
    same signature. At least half of the run lies on one side of it, so ``left``
    or ``right``, the hashes of that many shingles, agree too. They are null
    where the window is shorter, and where the anchor before has the same less
    than ``width`` words away: one stands for a row of equal ones.
    """
    half = run // 2

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, _, data, offsets in text_slices(batch.column("text"), WINDOW_BYTES):
                small = lower(data)
                w = find_words(small, offsets)
                shingles = shingle_hashes(RangeHasher(small)(w.start, w.end), SHINGLE)
                text = np.repeat(np.arange(len(offsets) - 1), w.per_text)
                centre, before, after = compact_windows(shingles, text[:len(shingles)] != text[len(text) - len(shingles):], run)
                if not len(centre):
                    continue
                order = np.argsort(centre)
                centre, before, after = centre[order], (centre - before)[order], (after - centre)[order]
                sides = run_hashes(shingles, half + 1)
                left, right = (sides[np.clip(x, 0, len(sides) - 1)] for x in (centre - half, centre))
                owner = text[centre]
                again = np.zeros(len(centre), bool)
                again[1:] = (shingles[centre[1:]] == shingles[centre[:-1]]) & (np.diff(centre) < width) & (owner[1:] == owner[:-1])
                no_left, no_right = before < half, after < half
                no_left[1:] |= again[1:] & (left[1:] == left[:-1])
                no_right[1:] |= again[1:] & (right[1:] == right[:-1])
                kept = np.flatnonzero(~(no_left & no_right))
                yield pa.record_batch([pa.array(shingles[centre[kept]].view(np.int64)),
                                       batch.column("doc_id").take(pa.array(owner[kept] + low)),
                                       pa.array((centre - w.first[owner])[kept].astype(np.int32)),
                                       pa.array(left[kept], mask=no_left[kept]), pa.array(right[kept], mask=no_right[kept])],
                                      ["signature", "doc_id", "at", "left", "right"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(find, f"signature long, doc_id {kind}, at int, left int, right int")


def surroundings(places: DataFrame, texts: DataFrame, reach: int) -> DataFrame:
    """``places`` (signature, side, doc_id, at, open) with ``words``: two-byte hashes of the words up to ``reach`` from ``at``.

    Beyond the ends of the text stand zeros, which no word has.
    """
    kind = places.schema["doc_id"].dataType.simpleString()
    by_text = places.groupBy("doc_id").agg(F.collect_list(F.struct("signature", "side", "at", "open")).alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                own = batch.column("places")[i].values
                at = own.field("at").to_numpy()
                words = (hashed_words(batch.column("packed")[i].as_py()) >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
                words = np.concatenate([np.zeros(reach, np.uint16), words, np.zeros(reach + 1, np.uint16)])
                for k in range(0, len(at), 4096):
                    here = np.minimum(at[k:k + 4096], len(words) - 2 * reach - 1)
                    around = np.ascontiguousarray(words[here[:, None] + np.arange(2 * reach + 1)])
                    part = own.slice(k, 4096)
                    yield pa.record_batch([part.field("signature"), part.field("side"), batch.column("doc_id").take(pa.array([i] * len(here))),
                                           part.field("at"), part.field("open"), pa.array([x.tobytes() for x in around], pa.binary())],
                                          ["signature", "side", "doc_id", "at", "open", "words"])

    return by_text.join(texts, "doc_id").select("doc_id", "places", "packed").mapInArrow(
        cut, f"signature long, side int, doc_id {kind}, at int, open boolean, words binary")


def alike_around(words: np.ndarray, other: np.ndarray, run: int, size: int, similarity: float) -> np.ndarray:
    """Which rows of two word arrays may hold a passage about the middle.

    They share ``run`` shingles in a row there, and the other row has enough of
    some ``size`` shingles at nearly the same places.
    """
    middle = words.shape[1] // 2
    equal = np.pad((words == other) & (words != 0), ((0, 0), (1, 1)))
    same = np.argmin(equal[:, middle + 1::-1], axis=1) + np.argmin(equal[:, middle + 1:], axis=1) - 1
    rows = np.flatnonzero(same >= run + SHINGLE - 1)
    wide = words.shape[1] - SHINGLE + 1
    a, b = np.zeros((2, len(rows), wide), np.uint32)
    for k in range(SHINGLE):
        a = a * np.uint32(0x9E3779B1) + words[rows, k:k + wide]
        b = b * np.uint32(0x9E3779B1) + other[rows, k:k + wide]
    held, moved = np.zeros(a.shape, bool), int((1 / similarity - 1) * size) + 1
    for shift in range(-moved, moved + 1):
        low, high = max(0, -shift), min(wide, wide - shift)
        held[:, low:high] |= a[:, low:high] == b[:, low + shift:high + shift]
    total = np.pad(np.cumsum(held & (a != 0), axis=1), ((0, 0), (1, 0)))
    return rows[(total[:, size:] - total[:, :-size]).max(axis=1, initial=0) >= int(similarity * size)]


def further_candidates(docs: DataFrame, found: DataFrame, min_words: int, similarity: float) -> DataFrame:
    """(doc_id, other_id, shifts) for passages that ``found`` lacks, whichever earlier document holds them.

    Anchors outside the passages found so far meet all earlier documents with
    the same run of words. Holders with equal surroundings count as one. The
    words around the anchors are compared in order of the holders, and the first that
    has a passage there is the candidate.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    run, reach = common_run(min_words, similarity), 2 * min_words
    size = min_words - SHINGLE + 1
    everyone = Window.partitionBy("signature")
    shared = written(anchors(docs.where("doc_id is not null"), run, size).repartition("signature")
                     .withColumns({"least_id": F.min("doc_id").over(everyone), "last_id": F.max("doc_id").over(everyone)})
                     .where("least_id <> last_id").drop("least_id", "last_id"), "passage-anchors")
    spans = found.groupBy("doc_id").agg(F.collect_set(F.struct("first_word", "n_words")).alias("spans"))
    inside = F.expr(f"exists(spans, s -> at >= s.first_word and at + {SHINGLE} <= s.first_word + s.n_words)")
    alike = Window.partitionBy("signature", "side")
    places = (shared.join(spans, "doc_id", "left")
              .select("signature", "doc_id", "at", (~F.coalesce(inside, F.lit(False))).alias("open"),
                      F.explode(F.array_compact(F.array("left", "right"))).alias("side"))
              .withColumns({"least_id": F.min("doc_id").over(alike), "last_open": F.max(F.when(F.col("open"), F.col("doc_id"))).over(alike)})
              .where("last_open > least_id and (open or doc_id < last_open)"))
    around = written(surroundings(places, packed_texts(docs.where("doc_id is not null")), reach), "passage-surroundings")
    holders = (around.groupBy("signature", "side", F.col("words").alias("other_words"))
               .agg(F.min(F.struct("doc_id", "at")).alias("other")))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # few rows, but each meets many
    pairs = (around.where("open").repartition(tasks, "doc_id", "at").join(holders, ["signature", "side"]).where("other.doc_id < doc_id")
             .select("doc_id", "at", "words", F.col("other.doc_id").alias("other_id"), F.col("other.at").alias("other_at"), "other_words"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, other = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, 2 * reach + 1)
                            for c in ("words", "other_words"))
            rows = alike_around(words, other, run, size, similarity)
            ids, others, at = (batch.column(c).take(pa.array(rows)).to_pylist() for c in ("doc_id", "other_id", "at"))
            done, kept = set(), []
            for k in sorted(range(len(rows)), key=others.__getitem__):
                if (ids[k], at[k]) in done:
                    continue
                mine, theirs = words[rows[k]], other[rows[k]]
                shift = int(np.argmax(mine != 0)) - int(np.argmax(theirs != 0))
                if matching_passages(*(x[x != 0].astype(np.uint64) for x in (mine, theirs)), [shift], min_words, similarity):
                    done.add((ids[k], at[k]))
                    kept.append(rows[k])
            yield batch.take(pa.array(kept, pa.int64())).select(["doc_id", "other_id", "at", "other_at"])

    return (pairs.mapInArrow(choose, f"doc_id {kind}, other_id {kind}, at int, other_at int")
            .groupBy("doc_id", "other_id").agg(F.collect_set(F.col("other_at") - F.col("at")).alias("shifts")))


def hashed_words(packed: bytes) -> np.ndarray:
    """Word hashes of a packed text, ASCII capitals lowered."""
    small = lower(np.frombuffer(unpacked(packed), np.uint8))
    w = find_words(small, np.array([0, len(small)]))
    return RangeHasher(small)(w.start, w.end)


def verified(pairs: DataFrame, docs: DataFrame, min_words: int, similarity: float) -> DataFrame:
    """The passages of candidate pairs (doc_id, other_id, shifts), by comparing their texts."""
    here = packed_texts(docs.where("doc_id is not null"))
    there = here.select(F.col("doc_id").alias("other_id"), F.col("packed").alias("other_packed"))
    both = pairs.join(there, "other_id").join(here, "doc_id")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, words = None, None  # pairs of one document follow each other
        for batch in batches:
            rows, owners = [], []
            for i in range(batch.num_rows):
                packed = batch.column("packed")[i].as_py()
                if packed != last:
                    last, words = packed, hashed_words(packed)
                got = matching_passages(words, hashed_words(batch.column("other_packed")[i].as_py()),
                                        batch.column("shifts")[i].as_py(), min_words, similarity)
                rows += got
                owners += [i] * len(got)
            at = pa.array(owners, pa.int32())
            table = np.array(rows, float).reshape(-1, 5)
            ints = [pa.array(table[:, k].astype(np.int32)) for k in range(4)]
            yield pa.record_batch([batch.column("doc_id").take(at), ints[0], ints[1], batch.column("other_id").take(at),
                                   ints[2], ints[3], pa.array(table[:, 4])],
                                  ["doc_id", "first_word", "n_words", "other_id", "other_first_word", "other_n_words", "similarity"])

    return both.select("doc_id", "packed", "other_id", "other_packed", "shifts").mapInArrow(
        verify, f"doc_id {kind}, first_word int, n_words int, other_id {kind}, other_first_word int, "
                "other_n_words int, similarity double").distinct()


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, similarity: float = SIMILARITY,
                      hashes: int = HASHES) -> DataFrame:
    """Passages of ``min_words`` words or more that an earlier document holds too.

    Input: doc_id and text. One row per passage: doc_id, first_word, n_words,
    other_id, other_first_word, other_n_words, similarity (Jaccard over
    five-word shingles, ASCII capitals lowered). ``other_id`` is smaller than
    doc_id, so the first document with a passage appears only there, and
    documents without repeated passages not at all. Null, empty and short texts
    have no passages; rows without an id are left out; rows that repeat an id and
    text count once.
    """
    spark = docs.sparkSession
    ship_package(spark)
    size_batches(spark)
    least = int(similarity * (min_words - SHINGLE + 1))  # edits may have shortened either side
    pairs = written(candidates(windows(docs, hashes, min_words), least, min_words - SHINGLE + 1), "passage-candidates")
    found = written(verified(pairs, docs, min_words, similarity), "passages-of-first-holders")
    further = written(further_candidates(docs, found, min_words, similarity), "further-passage-candidates")
    return found.unionByName(verified(further, docs, min_words, similarity)).distinct()


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words of ``spans`` (first word, words) and the white space after them."""
    data = np.frombuffer(text.encode(), np.uint8)
    w = find_words(data, np.array([0, len(data)]))
    gone = np.zeros(len(w.start) + 1, np.int64)
    for first, many in spans:
        gone[first] += 1
        gone[min(first + many, len(w.start))] -= 1
    gone = np.cumsum(gone)[:-1] > 0
    border = np.append(w.start, len(data))
    step = np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8))
    at, kept = 0, []
    for start, end in zip(np.flatnonzero(step == 1), np.flatnonzero(step == -1)):
        kept.append(data[at:border[start]].tobytes())
        at = border[end]
    return b"".join([*kept, data[at:].tobytes()]).decode()


def without_repeats(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with every repeated passage cut from all documents but the first that holds it.

    Texts without such passages stay as they are. A document with no word left
    goes, as an earlier one holds all of it. Where ``docs`` has ``n_chars``, it
    follows the new text.
    """
    ship_package(docs.sparkSession)
    spans = (repeated_passages(docs, **options).groupBy("doc_id")
             .agg(F.collect_set(F.struct("first_word", "n_words")).alias("spans")))

    @F.pandas_udf("string")
    def cut(text, spans):
        import pandas as pd
        return pd.Series([None if t is None else cut_words(t, [(s["first_word"], s["n_words"]) for s in x])
                          for t, x in zip(text, spans)], dtype=object)

    spans = written(spans, "repeated-passages").withColumnRenamed("doc_id", "span_doc_id")
    joined = docs.join(spans, docs.doc_id == spans.span_doc_id, "left")
    whole = joined.where("spans is null").select(*[joined[c] for c in docs.columns])
    cuts = joined.where("spans is not null").withColumn("text", cut("text", "spans")).where(r"text rlike '[^\\x20\\x09-\\x0D]'")
    if "n_chars" in docs.columns:
        cuts = cuts.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return whole.unionByName(cuts.select(*docs.columns))
