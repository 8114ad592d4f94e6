"""Conversation tries, license scans and tokenizer alignment against plain versions, on small rows made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from holdwise.llm import alignment, bytelevel, lengths, licenses, queries, trie

WORD = re.compile(r"[^\x20\x09-\x0D]+")


# ------------------------------------------------------------------ conversations
def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> dict:
    members, children, below = defaultdict(list), defaultdict(list), {}
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    found = {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(WORD.findall(node[-1][1])) if node else 0
        below[node] = own + sum(below[k][0] for k in children[node]), sum(below[k][1] for k in children[node]) or 1
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        found[min(members[node]), len(node)] = (min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]),
                                                below[node][1], below[node][0], hashlib.sha256(ends.encode()).hexdigest())
    return found


@pytest.mark.parametrize("width", [trie.SLICE_CELLS, (1, 1)])
def test_trie_equals_the_plain_one_whatever_the_sketch_proves(spark, monkeypatch, width):
    monkeypatch.setattr(trie, "SLICE_CELLS", width)  # one cell a slice: nearly every prefix passes as shared
    monkeypatch.setattr(trie, "TURNS_PER_BLOCK", 3)
    monkeypatch.setattr(trie, "IDS_PER_PIECE", 4)
    rnd = random.Random(2)
    talks = {c: [(rnd.choice(["user", "bot", ""]), rnd.choice(["hi", "hi you", "", "so\tit is "])) for _ in range(rnd.randrange(9))] for c in range(60)}
    talks |= {c: [("user", "the very same"), ("bot", "words again")] for c in range(60, 80)}
    rows = [(c, 10 * i if i else None, r or None, t or None, "x") for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "nobody", "x")], "conv_id long, turn long, role string, text string, node string")
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = trie.prefix_trie(turns.repartition(3), ids).collect()
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in got} == plain_trie(talks) and len(got) == len(plain_trie(talks))


def test_trie_of_nothing_and_of_silence(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert trie.prefix_trie(none).count() == 0
    root, = trie.prefix_trie(none, spark.createDataFrame([(4,), (3,)], "conv_id long")).collect()
    assert tuple(root) == (3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,4").hexdigest())


def test_sketch_counts_are_never_too_low(spark):
    rows = spark.range(3000).selectExpr("named_struct('a', xxhash64(id % 2000)) as node")
    once = rows.select("node.a", trie.screen(rows)("node.a").alias("once")).toPandas()
    proven = set(once[once.once].a)
    assert not proven & {a for a, n in Counter(once.a).items() if n > 1} and len(proven) > 700


# ------------------------------------------------------------------ licenses
LICENSED = {
    1: "Foo\nLicensed under the Apache\nLicense, Version 2.0. bar", 2: None, 3: "", 4: "CC BY cc-by MIT License mit license", 5: "x " * 5000 + "GNU general public\tLicense",
    6: "Permission is hereby granted, free of charge, to any one obtaining a copy of this software", 7: "ÀPACHE License apache Éapache license", 8: "cc", 9: "by cc",
    10: "permission granted free charge person copy software",
}


def test_license_scan(spark):
    rows = [(i, t, "w") for i, t in LICENSED.items()] + [(4, LICENSED[4], "w"), (None, "MIT license", "w")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string").repartition(4)
    got = licenses.scan(docs).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    for r in got:
        text = LICENSED.get(r.doc_id, "MIT license") or ""
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(places, default=(None,))[0], max(places, default=(None,))[0])
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        # every block against every wording, without any filter
        size = max(len(w.split()) for ws in licenses.NOTICES.values() for w in ws) + 8
        sets = [(label, set(re.findall("[a-z0-9]+", w.lower()))) for label, ws in licenses.NOTICES.items() for w in ws]
        near = {label for label, w in sets for at in range(0, max(len(words), 1)) if len(w & set(words[at:at + size])) >= 0.9 * len(w)}
        assert set(filter(None, r.labels.split(","))) == near | {label for _, label in places}
    assert {r.doc_id: r.labels for r in got}[6] == "mit-text"
    assert licenses.scan(docs.where("false")).count() == 0


# ------------------------------------------------------------------ tokenizers
def test_alignment_equals_all_pairs_of_overlapping_tokens(spark):
    texts = {1: "The cat sat; it's 12 o'clock…", 2: "Ünï çödé  \n\t 日本語 😀", 3: None, 4: "", 5: "The cat sat", 6: "a ▁ b", 7: " <|endoftext|> <s>", 8: "word " * 20, 9: "\n"}
    rows = [(i, t, 0) for i, t in texts.items()] + [(5, texts[5], 0)]
    got = alignment.align_tokenizers(spark.createDataFrame(rows, "doc_id long, text string, n_a int").repartition(2), queries.byte_tokenizer(), queries.piece_model()).collect()
    with open(queries.byte_tokenizer(), encoding="utf-8") as f, open(queries.piece_model(), "rb") as g:
        left = bytelevel.encoder(f.read())
        pieces, piece_bytes = alignment.piece_encoder(g.read())
    plain, held = {}, Counter()
    for i, text, _ in rows:  # the repeated row counts twice
        a, b = (left.ids(f" {text}"), pieces.encode(text)) if text else ([], [])
        if b"".join(piece_bytes[x] for x in b) != f" {text}".encode():
            a, b = [], []
        spans = [[(x, sum(len(t[y]) for y in ids[:n]), sum(len(t[y]) for y in ids[:n + 1])) for n, x in enumerate(ids)] for ids, t in ((a, left.token), (b, piece_bytes))]
        links = [(x, y) for x, s, e in spans[0] for y, u, v in spans[1] if s < v and u < e]
        plain[i] = len(a), len(b), links
        held.update(set(links))
    for r in got:
        n_a, n_b, links = plain[r.doc_id]
        assert (r.n_a, r.n_b, r.n_links) == (n_a, n_b, n_a + n_b - r.n_groups)
        best = {x: max(n for (y, _), n in held.items() if y == x) for x, _ in links}
        assert (r.n_links, r.count_sum, r.n_best) == (len(links), sum(held[p] for p in links), sum(held[p] == best[p[0]] for p in links))
    by_id = {r.doc_id: r for r in got}
    assert by_id[6].n_a == by_id[3].n_links == by_id[4].n_groups == 0 and by_id[6].groups_sha256 == "" and by_id[9].n_a > 0


def test_groups_are_cut_at_common_ends():
    known = alignment.Vocabularies([b"a", b"bc", b"d"], [b"ab", b"c", b"d"])
    groups, digest, links = alignment.align(np.array([0, 1, 2]), np.array([0, 1, 2]), known)
    assert (groups, digest) == (2, hashlib.sha256(b"0,1|0,1;2|2").hexdigest()) and links.tolist() == [0, 3, 4, 8]


def test_lengths_of_texts_with_very_long_white_space(spark):
    with open(queries.byte_tokenizer(), encoding="utf-8") as f:
        plain = Tokenizer.from_str(f.read())
    plain.encode_special_tokens = True
    texts = ["a" + " " * 1_000_000 + "b", "\n" * 400_000, " x  y <|endoftext|>"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.n_tokens for r in lengths.encoded_lengths(docs, queries.byte_tokenizer()).collect()}
    assert got == {i: len(plain.encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_written_tables_limit_the_rows_that_are_read_at_once(spark):
    from pyarrow.parquet import ParquetFile

    from holdwise.llm.tables import written
    kept = written(spark.range(50).coalesce(1), "groups", 8)
    path, = kept.inputFiles()
    found = ParquetFile(path.removeprefix("file://")).metadata
    assert [found.row_group(i).num_rows for i in range(found.num_row_groups)] == [8] * 6 + [2] and kept.count() == 50


def test_repeated_passages_take_texts_a_few_megabytes_at_a_time(spark):
    from holdwise.llm.passages import repeated_passages
    from holdwise.session import BATCH_BYTES
    spark.conf.unset(BATCH_BYTES)
    docs = spark.range(0, 40, 1, 1).selectExpr("id as doc_id", "repeat('x', 1000000) as text")
    assert repeated_passages(docs).count() == 0
    assert int(spark.conf.get(BATCH_BYTES)) < 8_000_000
