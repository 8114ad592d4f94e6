"""Token ids of two tokenizers lined up over the same bytes, and how usual each pairing is in the corpus."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdwise.llm import bytelevel
from holdwise.llm.tables import written
from holdwise.session import ship_package

BLOCK_CHARS = 1 << 20
BLOCKS_AT_ONCE = 8   # what a reader of the blocks holds in memory
_PIECES: dict[int, tuple] = {}


def piece_encoder(model: bytes) -> tuple:
    """(sentencepiece processor, bytes of each piece) of this worker process."""
    key = hash(model)
    if key not in _PIECES:
        import sentencepiece
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = pieces.id_to_piece(list(range(pieces.get_piece_size())))
        _PIECES[key] = pieces, [bytes([int(name[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", name) else name.replace("▁", " ").encode()
                                for name in names]
    return _PIECES[key]


class Vocabularies:
    """Byte lengths of the tokens of both vocabularies, and how ids are printed in groups."""

    def __init__(self, left: list[bytes], right: list[bytes]):
        self.left, self.right = (np.array([len(token) for token in tokens], np.int64) for tokens in (left, right))
        inside = lambda tokens: [f"{i}," for i in range(len(tokens))]
        last = lambda tokens, mark: [f"{i}{mark}" for i in range(len(tokens))]
        self.printed = np.array(inside(left) + last(left, "|") + inside(right) + last(right, ";"), object)


def cuts(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of either side lie before each byte offset at which both have an end, in order."""
    at_a = dict(zip(ends_a.tolist(), count(1)))
    at_b = dict(zip(ends_b.tolist(), count(1)))
    common = sorted(at_a.keys() & at_b.keys())
    return tuple(np.fromiter(map(at.__getitem__, common), np.int64, len(common)) for at in (at_a, at_b))


def align(a: np.ndarray, b: np.ndarray, known: Vocabularies) -> tuple[int, str, np.ndarray]:
    """(groups, their digest, links) of a text's ids ``a`` and ``b``, which spell the same bytes.

    The groups are the slices between common ends, printed as "a1,a2|b1;a3|b2". Within
    a slice each stretch between neighbouring ends of either side is one overlapping pair;
    a link is that pair as ``a id * size of the right vocabulary + b id``.
    """
    ends_a, ends_b = np.cumsum(known.left[a]), np.cumsum(known.right[b])
    cut_a, cut_b = cuts(ends_a, ends_b)

    size_a, size_b = np.diff(cut_a, prepend=0), np.diff(cut_b, prepend=0)
    print_a, print_b = a.copy(), b + 2 * len(known.left)
    print_a[cut_a - 1] += len(known.left)
    print_b[cut_b - 1] += len(known.right)
    ordered = np.empty(len(a) + len(b), np.int64)
    ordered[np.arange(len(a)) + np.repeat(cut_b - size_b, size_a)] = print_a
    ordered[np.arange(len(b)) + np.repeat(cut_a, size_b)] = print_b
    digest = hashlib.sha256("".join(known.printed[ordered].tolist())[:-1].encode()).hexdigest()

    is_end_a, is_end_b = np.zeros((2, int(ends_a[-1]) + 1), np.int32)
    is_end_a[ends_a] = is_end_b[ends_b] = 1
    stretch = np.flatnonzero(is_end_a | is_end_b)
    in_a, in_b = (np.cumsum(is_end, dtype=np.int32)[stretch] - is_end[stretch] for is_end in (is_end_a, is_end_b))
    return len(cut_a), digest, a[in_a] * np.int64(len(known.right)) + b[in_b]


def _blocks(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of about BLOCK_CHARS characters; a longer text is a range of its own."""
    begin, held = 0, 0
    for row, size in enumerate(pa.compute.utf8_length(column).fill_null(0).to_pylist()):
        if held and held + size > BLOCK_CHARS:
            yield begin, row
            begin, held = row, 0
        held += size
    if len(column):
        yield begin, len(column)


def aligned_blocks(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """``docs`` encoded with both tokenizers, one row per block of about a million characters.

    block names the row; pairs lists the links of the block and n_docs in how many of its texts each
    occurs; texts holds for every text its counts and digest, and its links as positions in pairs, with
    how often each occurs.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(byte_tokenizer, encoding="utf-8") as f, open(piece_model, "rb") as g:
        shared = spark.sparkContext.broadcast((f.read(), g.read()))
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"block string, pairs array<bigint>, n_docs array<int>, texts array<struct<doc_id: {kind}, n_a: bigint, n_b: bigint, "
              "n_groups: bigint, n_links: bigint, groups_sha256: string, at: array<int>, times: array<int>>>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = bytelevel.encoder(shared.value[0])
        pieces, piece_bytes = piece_encoder(shared.value[1])
        known = Vocabularies(encoder.token, piece_bytes)
        made = 0
        for batch in batches:
            for low, high in _blocks(batch.column("text")):
                counts, digests, links, times = [], [], [], []
                texts = [text or "" for text in batch.column("text")[low:high].to_pylist()]
                for text, b in zip(texts, pieces.encode(texts, num_threads=1)):
                    if not text or b"".join([piece_bytes[i] for i in b]) != f" {text}".encode():
                        counts.append((0, 0, 0, 0))
                        digests.append("")
                        links.append(np.zeros(0, np.int64))
                        times.append(np.zeros(0, np.int64))
                        continue
                    a = encoder.ids(f" {text}")  # byte-level ids always spell their text
                    n_groups, digest, found = align(np.array(a, np.int64), np.array(b, np.int64), known)
                    counts.append((len(a), len(b), n_groups, len(found)))
                    digests.append(digest)
                    found, often = np.unique(found, return_counts=True)
                    links.append(found)
                    times.append(often)
                at, pairs = pd.factorize(np.concatenate(links))
                n_docs = np.bincount(at)
                borders = pa.array(np.cumsum([0, *map(len, links)]), pa.int32())
                n_a, n_b, n_groups, n_links = (pa.array(c, pa.int64()) for c in zip(*counts))
                rows = pa.StructArray.from_arrays(
                    [batch.column("doc_id")[low:high], n_a, n_b, n_groups, n_links, pa.array(digests, pa.string()),
                     pa.ListArray.from_arrays(borders, pa.array(at, pa.int32())),
                     pa.ListArray.from_arrays(borders, pa.array(np.concatenate(times), pa.int32()))],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "at", "times"])
                one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
                yield pa.record_batch([pa.array([f"{TaskContext.get().partitionId()}-{made}"]), one(pa.array(pairs, pa.int64())),
                                       one(pa.array(n_docs, pa.int32())), one(rows)], ["block", "pairs", "n_docs", "texts"])
                made += 1

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def pair_counts(blocks: DataFrame, right_size: int) -> DataFrame:
    """(pair, count, best): in how many texts of the corpus each pair is linked, and whether no pair of its left id has more."""
    held = blocks.select(F.explode(F.arrays_zip("pairs", "n_docs")).alias("p"))
    counted = held.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.n_docs").alias("count"))
    same_left = Window.partitionBy(F.floor(F.col("pair") / right_size))
    return counted.withColumn("best", F.col("count") == F.max("count").over(same_left))


def align_tokenizers(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in every row of ``docs`` (doc_id, text).

    Both read a space and the text (the piece model adds the space itself). Byte offsets at which
    tokens of both end cut them into groups. Links are all pairs of tokens that share a byte; a
    pair's count says in how many texts of ``docs`` it is linked. Per row: doc_id, n_a, n_b, n_groups,
    n_links, n_best (links whose pair is the most usual one of its left id, ties included),
    count_sum (of the pair counts over the links) and groups_sha256.

    Texts that are null or empty, or that one of the vocabularies does not spell back byte by byte,
    have no tokens: zeros and an empty digest. Repeated rows count each. An empty table gives no
    rows; other columns are ignored.

    Texts are encoded once, in blocks. Only the pairs of a block, each once, go out to be counted,
    and their counts come back to the block, so no task needs the counts of the whole corpus.
    """
    blocks = written(aligned_blocks(docs, byte_tokenizer, piece_model), "aligned", BLOCKS_AT_ONCE)
    with open(piece_model, "rb") as f:
        counts = pair_counts(blocks, len(piece_encoder(f.read())[1]))
    placed = blocks.select("block", F.posexplode("pairs").alias("at", "pair")).join(counts, "pair")
    known = placed.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("at", "count", "best"))).alias("known"))
    known = known.select("block", F.col("known.count").alias("counts"), F.col("known.best").alias("best"))
    total = lambda values: F.aggregate(values, F.lit(0).cast("long"), lambda held, more: held + more)

    def counted(text: Column) -> Column:
        best = F.zip_with(text["at"], text["times"], lambda at, n: F.when(F.get("best", at), n).otherwise(0))
        count = F.zip_with(text["at"], text["times"], lambda at, n: F.get("counts", at) * n)
        return F.struct(*[text[c].alias(c) for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")],
                        total(best).alias("n_best"), total(count).alias("count_sum"), text["groups_sha256"].alias("groups_sha256"))

    return blocks.select("block", "texts").join(known, "block", "left").select(F.inline(F.transform("texts", counted)))
