"""Byte-pair encoding of whole texts with reuse of what many documents share.

Texts are cut into chunks at white space where a rolling hash of the bytes
before it says so, so equal passages give equal chunks wherever they stand.
Each worker encodes a chunk once and keeps the result. The tokenizer itself
always splits at white space, so the chunks' tokens are those of the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdwise.llm.wordscan import RangeHasher, text_slices
from holdwise.session import ship_package

CHUNK_WORDS = 32     # mean distance of cuts, a power of two
WINDOW_BYTES = 6     # what the rolling hash covers
KEPT_WORDS = 200_000  # and as many older ones
KEPT_CHUNKS = 5_000
BORDER = "~"         # a word of its own between others that are encoded in one go
WORDS_AT_ONCE = 500
SLICE_BYTES = 1 << 20
_BREAK = np.isin(np.arange(256), [0x20, 0x0A])
_ONE_LINE = np.arange(256, dtype=np.uint8)
_ONE_LINE[0x0A] = 0x20


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """For each text, the positions of the white space at which its chunks end (its own end last)."""
    space = np.flatnonzero(_BREAK[data])
    text = np.searchsorted(offsets, space, "right") - 1
    begin = np.maximum(space - WINDOW_BYTES, offsets[text])
    cut = RangeHasher(data)(begin, space) % np.uint64(CHUNK_WORDS) == 0
    space, text = space[cut], text[cut]
    at = np.searchsorted(text, np.arange(len(offsets)))
    return [np.append(space[a:b], end) for a, b, end in zip(at[:-1], at[1:], offsets[1:])]


class ReusingEncoder:
    """Encodes texts as the tokenizer does, from results kept for chunks and words.

    Both stores are bounded. A full store of chunks is emptied. A full store of
    words becomes the older one, from which words still in use return to the
    new store, so only those that were not seen for long are encoded again.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker on every core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.chunks: dict[bytes, bytes] = {}
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.token = pa.array([self.tokenizer.id_to_token(i) for i in range(size)], pa.string())
        self.border, = self.tokenizer.encode(BORDER, add_special_tokens=False).ids

    def learn(self, missing: list[bytes]) -> None:
        """Encode new words: many in one text, told apart by the border; those that hold the border by themselves."""
        mark = BORDER.encode()
        plain = [w for w in missing if mark not in w]
        groups = [plain[at:at + WORDS_AT_ONCE] for at in range(0, len(plain), WORDS_AT_ONCE)]
        groups += [[w] for w in missing if mark in w]
        for group in groups:
            text = (b" " + mark + b" ").join(group).decode("utf-8", "replace")
            ids = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            raw = np.array(ids, np.int32)
            if len(group) == 1:
                self.words[group[0]] = raw.tobytes()
                continue
            at = np.flatnonzero(raw == self.border) * 4
            raw = raw.tobytes()
            for word, begin, end in zip(group, [0, *(at + 4).tolist()], [*at.tolist(), len(raw)], strict=True):
                self.words[word] = raw[begin:end]

    def encode(self, texts: list[list[bytes]]) -> list[bytes]:
        """The ids, as 32-bit numbers, of texts given as chunks."""
        new = list({c for chunks in texts for c in chunks if c not in self.chunks})
        split = [c.split() if b"\x0b" not in c and b"\x0c" not in c else c.split(b" ") for c in new]
        missing = {w for words in split for w in words if w not in self.words}
        if missing:
            if len(self.words) + len(missing) > KEPT_WORDS:
                self.older, self.words = self.words, {}
                missing = {w for words in split for w in words}
            again = missing & self.older.keys()
            self.words.update({w: self.older[w] for w in again})
            self.learn(list(missing - again))
        known = self.words.__getitem__
        fresh = {chunk: b"".join(map(known, words)) for chunk, words in zip(new, split)}
        result = [b"".join([fresh[c] if c in fresh else self.chunks[c] for c in chunks]) for chunks in texts]
        if len(self.chunks) + len(fresh) > KEPT_CHUNKS:
            self.chunks.clear()
        self.chunks.update(list(fresh.items())[:KEPT_CHUNKS])
        return result

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids: its tokens with a space between."""
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.token.take(ids.values)), " ")


_ENCODERS: dict[int, ReusingEncoder] = {}


def encoder(tokenizer_json: str) -> ReusingEncoder:
    """The encoder of this worker process, which keeps its stores from task to task."""
    key = hash(tokenizer_json)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = ReusingEncoder(tokenizer_json)
    return _ENCODERS[key]


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, ids (array of int), decoded (text of those ids).

    ``tokenizer_path`` names a ``tokenizers`` JSON file whose normaliser turns
    white space into word borders and which has no decoder of its own, as the
    word-end vocabularies have. It is read here and shipped to the workers.
    Special tokens are not added; those written in a text count. Null and
    empty texts have no ids and decode to the empty text. No row moves to
    another task.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value)
        for batch in batches:
            for low, high, data, offsets in text_slices(batch.column("text"), SLICE_BYTES):
                ends = chunk_ends(data, offsets)
                raw = _ONE_LINE[data].tobytes()
                texts = []
                for begin, stops in zip(offsets[:-1].tolist(), ends):
                    cuts = stops.tolist()
                    texts.append([raw[a:b] for a, b in zip([begin, *cuts], cuts)])
                found = own.encode(texts)
                borders = np.cumsum([0, *(len(ids) // 4 for ids in found)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(borders), pa.array(np.frombuffer(b"".join(found), np.int32)))
                yield pa.record_batch([batch.column("doc_id")[low:high], ids, own.decode(ids)], ["doc_id", "ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>, decoded string")


def digests(encoded: DataFrame) -> DataFrame:
    """doc_id, n_tokens, and SHA-256 of the ids in decimal (one space between) and of the decoded text."""
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
