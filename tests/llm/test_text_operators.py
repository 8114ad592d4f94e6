"""Text operators on small rows made up for the tests, odd ones included, against plain versions of the same rule."""

import hashlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from holdwise.llm import bpe, lengths, lmscore, mixing, ordermin, passages, quality, queries, recurrent, simhash, toxicity, webarchive

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne", "su", "to", "ri", "va") for b in ("dan", "pel", "rus", "tik", "mor", "", "sel")]


def prose(seed: int, words: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(rng.choice(WORDS, words)) + "."


SHARED = prose(900, 60)
TEXTS = {
    1: prose(1, 120), 2: prose(1, 120), 3: None, 4: "", 5: "  \n\t ", 6: prose(6, 70) + "\n" + SHARED + " " + prose(7, 20),
    7: prose(8, 30) + " " + SHARED + "\n" + prose(9, 80), 8: "Ünï çödé <|endoftext|> it's 12 x\x0by", 9: "one", 10: prose(10, 3000),
    11: "same same " * 80, 12: prose(1, 119) + " end.",
}


@pytest.fixture(scope="module")
def docs(spark):
    """Every text, one row twice, and a column whose name the operators use themselves."""
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, i) for i, t in TEXTS.items()] + [(9, "one", "s0", 9)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def by_id(df) -> dict:
    return {r.doc_id: r for r in df.collect()}


def plain_fingerprint(text: str) -> str:
    words = text.encode().lower().split()
    size = min(4, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + size]), 42) for i in range(len(words) - size + 1)] if words else []
    return format(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)), "016x")


def test_near_duplicates_equal_all_pairs(docs, nothing):
    found = by_id(simhash.near_duplicates(docs, 4, 4))
    want = {i: plain_fingerprint(t or "") for i, t in TEXTS.items()}
    assert {i: r.fingerprint for i, r in found.items()} == want
    groups = {i: min(j for j in want if (int(want[i], 16) ^ int(want[j], 16)).bit_count() <= 4) for i in want}
    assert {i: r.component_id for i, r in found.items()} == groups
    assert sorted(r.doc_id for r in simhash.keep_one_each(docs, 4, 4).collect()) == sorted(set(groups.values()))
    assert simhash.near_duplicates(nothing, 4, 4).count() == 0


def test_every_split_finds_close_numbers():
    rng = np.random.default_rng(4)
    values = rng.integers(-2**63, 2**63, 300)
    near = values[:100] ^ (np.int64(1) << rng.integers(0, 63, 100)) ^ (np.int64(1) << rng.integers(0, 63, 100))
    links = simhash.link_run(values, near, 4)
    assert {(a, b) for a, b in links} >= {(int(a), int(b)) for a, b in zip(values[:100], near)}
    for n in (10, 10**6, 10**10):
        plan = simhash.plan_search(n, np.full((64, 64), n / 4) + np.eye(64) * n / 4, 4)
        assert sum(limit + 1 for _, limit in plan) == 5


def test_repeated_passages(docs, nothing):
    found = passages.repeated_passages(docs).collect()
    assert {(r.doc_id, r.other_id) for r in found} == {(2, 1), (12, 1), (7, 6)}
    shared = next(r for r in found if r.doc_id == 7)
    assert abs(shared.first_word - 30) <= 1 and 58 <= shared.n_words <= 62 and shared.similarity >= 0.8
    kept = {r.doc_id: r.text for r in passages.without_repeats(docs).collect()}
    assert 2 not in kept and kept[6] == TEXTS[6] and kept[3] is None and kept[11] == TEXTS[11]
    assert kept[7].split()[:29] == TEXTS[7].split()[:29] and SHARED[10:-10] not in kept[7]
    assert passages.repeated_passages(nothing).count() == 0


def test_a_passage_meets_a_document_that_holds_all_of_it(spark):
    """Earlier documents hold overlapping pieces that are too short by themselves."""
    rows = []
    for k in range(40):
        words = prose(2000 + k, 50).split()
        pieces = [words[:40], words[10:], words, words]
        rows += [(4 * k + i, " ".join([prose(3000 + 8 * k + i, 30), *piece, prose(5000 + 8 * k + i, 30)])) for i, piece in enumerate(pieces)]
    found = {(r.doc_id, r.other_id) for r in passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {(4 * k + 3, 4 * k + 2) for k in range(40)}


def test_an_edited_passage_meets_a_later_document_that_holds_all_of_it(spark):
    """One word differs, and earlier documents hold pieces that are too short by themselves."""
    rows = []
    for k in range(40):
        words = prose(7000 + k, 60).split()
        at = 15 + k % 30
        pieces = [words[:40], words[20:], words, [*words[:at], "changed", *words[at + 1:]]]
        rows += [(4 * k + i, " ".join([prose(50000 + 8 * k + i, 30), *piece, prose(60000 + 8 * k + i, 30)])) for i, piece in enumerate(pieces)]
    found = {(r.doc_id, r.other_id) for r in passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {(4 * k + 3, 4 * k + 2) for k in range(40)}
    assert passages.common_run(50, 0.8) == 20


def test_passages_with_a_word_more_or_less(spark):
    """Wherever the word is, also where one side of it has only five words."""
    rows, cases = [], [(size, at, insert) for size in (52, 58) for at in range(5, size - 5, 3) for insert in (True, False)]
    for k, (size, at, insert) in enumerate(cases):
        words = prose(20000 + k, size).split()
        edited = [*words[:at], "inserted", *words[at:]] if insert else [*words[:at], *words[at + 1:]]
        rows += [(2 * k + i, " ".join([prose(30000 + 2 * k + i, 40), *piece, prose(40000 + 2 * k + i, 40)])) for i, piece in enumerate((words, edited))]
        texts = [np.array([hash(w) for w in text.split()], np.int64).view(np.uint64) for _, text in rows[-2:]]
        for shift in (0, 1 if insert else -1):  # from either side of the edit
            assert passages.matching_passages(*texts, [shift], 50, 0.8), (size, at, insert, shift)
    found = {(r.doc_id, r.other_id) for r in passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    missed = [case for k, case in enumerate(cases) if (2 * k + 1, 2 * k) not in found]
    assert not missed


def test_compact_windows_hold_every_passage_once():
    rng = np.random.default_rng(3)
    shingles = rng.integers(1, 2**63, 200, dtype=np.uint64)
    barrier = np.zeros(200, bool)
    barrier[[70, 71, 130]] = True
    owners = defaultdict(list)
    for c, low, high in zip(*passages.compact_windows(shingles, barrier, 20)):
        for a in range(low, c + 1):
            for b in range(max(c, a + 19), high + 1):
                owners[a, b].append(c)
    want = {(a, b): [a + int(np.argmin(shingles[a:b + 1]))] for a in range(200) for b in range(a + 19, 200) if not barrier[a:b + 1].any()}
    assert owners == want


def test_words_in_use_are_encoded_once(monkeypatch):
    """Also when the store fills up with words that come only once."""
    monkeypatch.setattr(bpe, "KEPT_WORDS", 50)
    with open(queries.word_end_tokenizer(), encoding="utf-8") as f:
        own = bpe.ReusingEncoder(f.read())
    learned, learn = [], own.learn
    monkeypatch.setattr(own, "learn", lambda missing: (learned.extend(missing), learn(missing)))
    for k in range(40):
        text = f"often used {prose(k, 10)} once{k}"
        ids, = own.encode([[text.encode()]])
        assert np.frombuffer(ids, np.int32).tolist() == own.tokenizer.encode(text, add_special_tokens=False).ids
        assert len(own.words) <= 50 and len(own.older) <= 50
    assert learned.count(b"often") == learned.count(b"used") == 1


def test_encoding_equals_the_tokenizer(docs, nothing):
    from tokenizers import Tokenizer
    path = queries.word_end_tokenizer()
    plain = Tokenizer.from_file(path)
    for i, r in by_id(bpe.encode(docs, path)).items():
        ids = plain.encode(TEXTS[i] or "", add_special_tokens=False).ids
        assert (r.ids, r.decoded) == (ids, plain.decode(ids, skip_special_tokens=False)), i
    assert bpe.encode(nothing, path).count() == 0


def test_mixture_meets_targets_and_reruns_agree(spark, nothing):
    rows = [(i, prose(i, 5 + i % 90), [None, "a", "b", "c"][min(i % 9, 3)]) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.document_copies(docs).collect()
    sums = defaultdict(int)
    for r in found:
        sums[r.source] += r.copies * r.size
        assert 0 <= r.copies <= 3
    targets = {r.source: (r.target, r.source_size) for r in found}
    total = sum(size for _, size in targets.values())
    assert sum(t for t, _ in targets.values()) == pytest.approx(total)
    assert all(abs(sums[s] - t) <= 10 for s, (t, _) in targets.items())
    assert all(t <= 3 * size for t, size in targets.values())
    assert sorted(found, key=str) == sorted(mixing.document_copies(docs.repartition(7)).collect(), key=str)
    assert mixing.document_copies(nothing).count() == 0


def test_quality_counts(docs):
    found = by_id(quality.judge(docs))
    assert (found[11].n_words, found[11].n_repeat_words, found[11].base_failed) == (160, 160, True)
    assert (found[3].n_words, found[3].word_chars, found[3].kept) == (0, 0, False)
    assert (found[8].n_words, found[8].n_symbols) == (7, 4)
    assert found[1].n_words == 120 and not found[1].base_failed


def test_quality_counts_equal_plain_ones(spark, nothing):
    """Repeated words and lines, and stop words in any case, against plain counts on made-up lines."""
    rng = np.random.default_rng(5)
    lines = ["The cat AND the dog", "of it", "", "  ", "a b c a b c", "x *y* | z", "und der Rest", "the cat and"]
    texts = {i: "\n".join(rng.choice(lines, rng.integers(0, 12))) for i in range(40)}
    stop = {w for ws in quality.STOP_WORDS.values() for w in ws}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found, counted = by_id(quality.judge(frame, min_words=1)), by_id(quality.counts(frame))
    for i, text in texts.items():
        words, filled = text.split(), [line for line in text.split("\n") if line.split()]
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        repeated = {k + d for k, w in enumerate(windows) if windows.count(w) > 1 for d in range(3)}
        assert (found[i].n_words, found[i].n_repeat_words, found[i].n_dup_lines) == (len(words), len(repeated), len(filled) - len(set(filled)))
        assert counted[i].n_stop_words == sum(w.lower() in stop for w in words)
        assert found[i].stop_words_ok == (sum(w.lower() in stop for w in words) >= 0.05 * max(len(words), 1))
    assert quality.judge(nothing).count() == 0


def test_token_totals_answer_every_limit(docs, nothing):
    sizes = [r.n_tokens for r in lengths.encoded_lengths(docs, queries.byte_tokenizer()).collect()]
    for r in lengths.context_totals(lengths.encoded_lengths(docs, queries.byte_tokenizer())).collect():
        assert r.tokens_within == sum(min(n, r.context_limit) for n in sizes)
        assert r.docs_reaching == sum(n >= r.context_limit for n in sizes)
        assert r.quantile == pytest.approx(sum(n <= r.context_limit for n in sizes) / len(sizes))
    assert lengths.context_totals(lengths.encoded_lengths(nothing, queries.byte_tokenizer())).count() == 0


def test_edit_fingerprints(docs):
    found = by_id(ordermin.compare_with_edits(docs))
    assert found[1].fingerprint == found[2].fingerprint and found[3].fingerprint == found[4].fingerprint
    text, following = TEXTS[12], TEXTS[11]
    half = len(text) // 2
    edited = text[:len(text) - half] + following[:half]
    assert found[12].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert found[1].edited_sha256 == hashlib.sha256((TEXTS[1][:-(len(TEXTS[1]) // 2)] + TEXTS[12][:len(TEXTS[1]) // 2]).encode()).hexdigest()
    assert found[2].near_next == 1.0 and 0 <= found[10].near_edited < 1


def test_offending_sentences_are_found_from_document_labels():
    texts = [prose(i, 12) + (" You zorgon fool. " if i % 3 == 0 else " ") + prose(i + 5000, 12) for i in range(600)]
    toxic = np.array([i % 3 == 0 for i in range(600)], int)
    model = toxicity.fit(pa.array(texts[:450]), toxic[:450])
    for low, high, data, offsets in toxicity.text_slices(pa.array(texts[450:])):
        s = toxicity.read_sentences(data, offsets)
        p = toxicity.sentence_scores(model, s)
        assert ((toxicity.noisy_or(p, s.text) >= 0.3) == toxic[450 + low:450 + high]).mean() > 0.97
        assert all(b"zorgon" in data[s.start[i]:s.end[i]].tobytes() for i in np.flatnonzero(p > 0.5))


def test_recurrent_gradients_and_whole_texts():
    model = recurrent.new_model(np.arange(12, 0, -1.0), end=0, hidden=4)
    model.weight = {k: v.astype(np.float64) for k, v in model.weight.items()}
    rng = np.random.default_rng(0)
    inputs, targets, h = rng.integers(0, 12, (5, 3)), rng.integers(0, 12, (5, 3)), np.zeros((3, 4))
    _, g, _ = recurrent._gradients(model, inputs, targets, h)
    for name, value in model.weight.items():
        at = np.unravel_index(int(np.abs(g[name]).argmax()), value.shape)
        value[at] += 1e-5
        up = recurrent._gradients(model, inputs, targets, h)[0]
        value[at] -= 2e-5
        down = recurrent._gradients(model, inputs, targets, h)[0]
        value[at] += 1e-5
        assert (up - down) / 2e-5 == pytest.approx(g[name][at], rel=1e-3), name
    text = np.append(rng.integers(1, 12, 100), 0)
    both = recurrent.score_texts(model, np.concatenate([text, [0], text]), np.array([0, 101, 102, 203]))
    assert both[0] == pytest.approx(both[2]) and both[1] > both[0]


def test_the_recurrent_part_learns_from_every_text(spark):
    docs = spark.createDataFrame([(i, prose(i % 50, 6)) for i in range(4000)], "doc_id long, text string").repartition(4)
    v = lmscore.vocabulary(lmscore.word_counts(docs))
    model = lmscore.fit(docs, v)
    assert model.learned == v.tokens == 4000 * 7
    fresh = recurrent.new_model(np.ones(len(model.weight["input"])), model.end)
    assert all(np.isfinite(w).all() and w.shape == fresh.weight[name].shape for name, w in model.weight.items())


def test_scores_follow_counts(docs):
    from pyspark.sql import functions as F
    found = by_id(lmscore.score(docs, F.col("doc_id") != 10))
    learned = [w for i, t in [*TEXTS.items(), (9, "one")] if i != 10 for w in [*(t or "").encode().lower().split(), None]]
    n, v = len(learned), len(set(learned))
    for i, r in found.items():
        words = [*(TEXTS[i] or "").encode().lower().split(), None]
        assert (r.n_tokens, r.train_tokens, r.n_known) == (len(words), n, sum(w in set(learned) for w in words))
        assert r.base_score == pytest.approx(sum(np.log10((learned.count(w) + 1) / (n + v + 1)) for w in words))
        assert r.score < 0


def test_archives_of_both_versions(spark):
    page = b"x" * 1500
    def archive(version, url, keys, fields):
        about = version + b" 0 Test\nfields\n\n"
        out = b"filedesc://a 0.0.0.0 2001 text/plain %d\n%s\n" % (len(about), about)
        for key in keys:
            block = b"HTTP/1.0 200 OK\r\nX-Key: %d\r\n\r\n%s" % (key, page if key < 9 else b"small")
            out += b"%s 192.0.2.9 199703 text/html %s%d\n%s\n" % (url, fields, len(block), block)
        return out
    rows = [("one", archive(b"1", b"http://a.example/x y", [1, 9], b"")), ("two", archive(b"2", b"-", [4, 3, 10], b"200 - - 0 f ")), ("none", None)]
    archives = spark.createDataFrame(rows, "name string, content binary")
    found = {r.record_key: (r.type, r.refers_to, r.payload_bytes, r.payload_sha1) for r in webarchive.convert(archives, "X-Key").collect()}
    big, small = (len(page), hashlib.sha1(page).hexdigest()), (5, hashlib.sha1(b"small").hexdigest())
    assert found == {1: ("revisit", 4, *big), 3: ("revisit", 4, *big), 4: ("response", None, *big), 9: ("response", None, *small), 10: ("response", None, *small)}
    assert {(r.url, r.date) for r in webarchive.read_arc(archives, "X-Key").where("archive = 'one'").collect()} == {("http://a.example/x y", "1997-03-01T00:00:00Z")}


def test_unreadable_parts_of_archives_are_listed(spark):
    """Archives are damaged on purpose: a garbled line, a cut block, an unknown version."""
    opening = b"filedesc://a 0.0.0.0 2001 text/plain 9\n%b 0 Test\n\n"
    block = b"HTTP/1.0 200 OK\r\nX-Key: %b\r\n\r\nhello"

    def record(key: bytes) -> bytes:
        return b"http://a.example/ 192.0.2.9 1997 text/html %d\n%b\n" % (len(block % key), block % key)

    one = opening % b"1"
    rows = [("garbled", one + record(b"1") + b"http://b.example/ no length\nsome text\n" + record(b"2")), ("cut", one + record(b"3") + record(b"4")[:-9]),
            ("version", opening % b"7" + record(b"5")), ("number", one + record(b"none")), ("noise", b"\xff\x00 12")]
    archives = spark.createDataFrame(rows, "name string, content binary")
    read = webarchive.read_arc(archives, "X-Key")
    assert {(r.archive, r.error) for r in read.where("error is not null").collect()} == {
        ("garbled", "garbled record line"), ("cut", "cut short"), ("version", "unknown version"), ("noise", "garbled record line")}
    found = sorted(((r.record_key, r.type) for r in webarchive.convert(archives, "X-Key").collect()), key=str)
    assert found == [(1, "response"), (2, "response"), (3, "response"), (None, "response"), *[(None, "unreadable")] * 4]
