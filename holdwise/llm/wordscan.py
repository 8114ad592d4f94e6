"""Word positions and word hashes of whole Arrow text columns, without a Python loop per word.

Words are maximal runs of bytes other than ASCII white space (0x20 and
0x09-0x0D); UTF-8 letters never contain those bytes, so byte positions are
safe cut points.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

SLICE_BYTES = 1 << 21

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


@dataclass
class Words:
    """Words of consecutive texts: document ``d`` owns words ``first[d]:first[d + 1]``."""

    data: np.ndarray      # bytes of all texts, one after another
    offsets: np.ndarray   # text d is data[offsets[d]:offsets[d + 1]]
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.first)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into row ranges of about ``limit`` bytes: (from, to, bytes, offsets).

    A longer text is a range of its own; texts are never cut. Null reads as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + n + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        to = max(int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1, row + 1)
        to = min(to, n)
        yield row, to, data[offsets[row]:offsets[to]], offsets[row:to + 1] - offsets[row]
        row = to


def lower(data: np.ndarray) -> np.ndarray:
    """ASCII capitals to small letters; other bytes stay."""
    return _LOWER[data]


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(_IS_SPACE[data], out=inside[1:-1])
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    touching = borders[inside[borders] & inside[borders + 1]]  # a text ends in a word and the next begins with one
    starts[touching] = True
    ends[touching] = True
    start, end = np.flatnonzero(starts), np.flatnonzero(ends)
    return Words(data, offsets, start, end, np.searchsorted(start, offsets))


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    def series(base: int) -> np.ndarray:
        steps = np.full(1 << bits, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)
    return series(_BASE), series(_BASE_INVERSE)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class RangeHasher:
    """64-bit hashes of any byte ranges of one array, each in constant time."""

    def __init__(self, data: np.ndarray):
        bits = max(int(len(data)).bit_length(), 20)
        self.power, self.inverse = _powers(bits)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODE[data] * self.power[:len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])


def shingle_hashes(word_hash: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words (as many as words, less ``size - 1``)."""
    n = len(word_hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * np.uint64(0x2545F4914F6CDD1D) + word_hash[i:i + n]
    return mix(total)


def packed_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` replaced by ``packed``, each text compressed by itself.

    Halves what a shuffle of whole texts moves. Null texts pack as empty.
    """
    others = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            for low, high, data, offsets in text_slices(batch.column("text")):
                raw = data.tobytes()
                packed = [squeeze(raw[x:y]) for x, y in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
                yield pa.record_batch([*(batch.column(c)[low:high] for c in others), pa.array(packed, pa.binary())],
                                      [*others, "packed"])

    kinds = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others]
    return docs.select(*others, "text").mapInArrow(run, ", ".join([*kinds, "packed binary"]))


def unpacked(packed: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(packed)
