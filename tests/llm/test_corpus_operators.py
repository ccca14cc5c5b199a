"""The text operators against brute-force versions and round trips, on small tables with odd rows."""

import gzip
import hashlib
import math
import os
import pickle
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from lablens.llm import (
    decontamination,
    language_id,
    near_duplicates,
    quality_rules,
    quality_trees,
    source_mixing,
    token_files,
    tree_weighting,
    web_archives,
)

SCHEMA = "doc_id long, text string, source string, number int"


def words(text):
    return (text or "").encode().lower().split()


@pytest.fixture(scope="module")
def rows():
    """Invented texts: near copies, an exact copy, a repeated row, NULLs, empty and very long texts."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdeé", k=draw.randint(1, 6))) for _ in range(300)]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randint(3, 120))) for _ in range(150)]
    long = " ".join(draw.choices(vocabulary, k=20000))
    texts += [texts[0], texts[1] + " end", long, long.replace("a", "A"), None, "", " \n", "x", "12 !! --", "a b\n  a b\n\ta b", texts[3]]
    made = [(i, t, draw.choice(["p", "q", None]), 1) for i, t in enumerate(texts)]
    return [*made, made[5], (None, texts[7], "p", None), (None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_near_duplicate_groups(docs, rows):
    def fingerprint(text):
        found = words(text)
        hashes = [xxh64_intdigest(b" ".join(found[i:i + 3]), 42) for i in range(max(1, len(found) - 2))] if found else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 3:
                group = [group[j] if g == group[i] else g for g in group]
    names = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    want = Counter((r[0], f"{p:016x}", names[g]) for r, p, g in zip(rows, prints, group))
    assert Counter(map(tuple, near_duplicates.find_near_duplicates(docs).collect())) == want
    kept = near_duplicates.keep_one_per_group(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))


def test_fingerprint_search_misses_no_pair(monkeypatch):
    draw = np.random.default_rng(3)
    values = draw.integers(0, 1 << 63, 3000, dtype=np.uint64)
    near = values[:600] ^ (np.uint64(1) << draw.integers(0, 63, 600, dtype=np.uint64)) ^ np.uint64(5)
    values = np.unique(np.concatenate([values, near]))
    want = {(i, j) for i in range(len(values)) for j in np.flatnonzero(np.bitwise_count(values ^ values[i]) <= 3) if i < j}
    monkeypatch.setattr(near_duplicates, "SHARD_ROWS", 200)
    got, everyone = set(), np.arange(len(values))
    for half, mask in enumerate(near_duplicates.HALVES):
        tree = near_duplicates._grow(values[::5], mask, len(values))
        for _, some, own in near_duplicates._deal(tree, values, everyone, np.ones(len(values), bool), mask, 1, 2 + half):
            for a, b in near_duplicates._close_pairs(values[some], own, mask, 1, 3):
                got |= {(min(x, y), max(x, y)) for x, y in zip(some[a], some[b]) if x != y}
    assert got == want and len(want) >= 500


def test_leaks_match_exact_containment(spark, docs, rows):
    items = [(i, " ".join((rows[k][1] or "").split(" ")[:40]).upper()) for i, k in enumerate((2, 9, 152))] + [
        (3, None), (4, ""), (5, "x"), (None, rows[11][1]), (6, "no such words in any of the texts"), (1, rows[12][1])]

    def shingles(text):
        found = words(text)
        return {b" ".join(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()

    want = {(r[0], i) for r in rows for i, t in items if shingles(t)
            and len(shingles(t) & shingles(r[1])) >= 0.8 * len(shingles(t))}
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and not {i for i, _ in want if i is not None} & {r.doc_id for r in clean.collect()}


def test_token_files_round_trip(spark, docs, rows, scratch):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(docs, f"{scratch}/ids", file, 2)
    got = sorted(token_files.read_token_files(spark, f"{scratch}/ids").collect(), key=lambda r: r.start)
    plain = Tokenizer.from_file(file)
    ids = [(r[0], np.array([*plain.encode(r[1] or "", add_special_tokens=False).ids, 2], "<u4")) for r in rows]
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == Counter((i, len(x), zlib.crc32(x.tobytes())) for i, x in ids)
    assert [r.start for r in got] == [sum(r.n_tokens for r in got[:k]) for k in range(len(got))]
    names = [r.doc_id for r in got if r.doc_id is not None]
    assert names == sorted(names)


def test_text_encoder_agrees_with_the_tokenizer():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, plain, draw = token_files.TextEncoder(file), Tokenizer.from_file(file), random.Random(8)
    signs = [*"\t\n\r", *map(chr, range(32, 127)), *map(chr, range(161, 592))]
    texts = ["".join(draw.choices(signs + [" ", "\n", "'", "s", "re"] * 40, k=300)) for _ in range(300)]
    for text in [*texts, "".join(signs), " ".join(signs), "it's  we'll\n \n they'd ", "\x0b\x85\u3000 x", "<|endoftext|> a"]:
        assert encoder.encode(text) == np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_rare_words_do_not_displace_frequent_ones(monkeypatch):
    monkeypatch.setattr(token_files, "MEMORY_WORDS", 20)
    encoded = Counter()

    def encode(word):
        encoded[word] += 1
        return word.encode()

    memory = token_files.WordMemory(encode)
    for n in range(500):
        assert (memory["the"], memory[f"rare{n}"]) == (b"the", b"rare%d" % n)
        assert len(memory) + len(memory.older) <= 20
    assert encoded["the"] == 1


def test_archives_round_trip(spark, scratch):
    # Invented payloads; one holds a complete record of its own.
    inner = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = [(1, "u", "é" * 600), (2, None, "é" * 600), (3, "u\r\nX: y", "short"), (4, "u", "short"), (5, "u", None),
             (6, "u", inner * 3), (7, "u", "a\r\n\r\nb")]
    web_archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/w")
    got = {r.page_id: tuple(r)[1:] for r in web_archives.archived_pages(spark, f"{scratch}/w").collect()}
    assert got == {i: (len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest(),
                       "revisit" if i == 1 else "response", 2 if i == 1 else None) for i, _, h in pages}


def _record(payload: bytes, n: int) -> bytes:
    head = f"WARC/1.{n % 2}\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:{n}>\r\ncontent-length: {len(payload) + 19}\r\n\r\n"
    return head.encode() + b"HTTP/1.1 200 OK\r\n\r\n" + payload + b"\r\n\r\n"


@pytest.mark.parametrize("packed", [False, True])
def test_large_archives_are_shared_by_tasks(spark, scratch, packed):
    """Made-up payloads full of record marks, true lengths and line breaks, in ranges of a few kilobytes."""
    draw = random.Random(6)
    parts = [b"\r\n", b"\n", b"\r\n\r\n", b"WARC/1.", b"\nWARC/1.1\r\n", b"x" * 700, b"\xff\x00", _record(b"inner", 0), _record(b"", 1)]
    payloads = [b"".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(400)]
    content = b"".join(_record(p, n) for n, p in enumerate(payloads))
    os.makedirs(f"{scratch}/w")
    with open(f"{scratch}/w/a.warc{'.gz' if packed else ''}", "wb") as file:
        file.write(b"".join(gzip.compress(_record(p, n)) for n, p in enumerate(payloads)) if packed else content)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        if not packed:
            assert web_archives.record_links(spark, f"{scratch}/w").select("block").distinct().count() > 20
        got = {int(r.record_id[10:-1]): bytes(r.payload) for r in web_archives.read_archives(spark, f"{scratch}/w").collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == dict(enumerate(payloads))


def test_broken_archive_is_reported(spark, scratch):
    os.makedirs(f"{scratch}/w")
    whole = [_record(f"page {n}".encode() * 50, n) for n in range(5)]
    with open(f"{scratch}/w/a.warc", "wb") as file:
        file.write(b"".join(whole[:3]) + whole[3][:-20] + whole[4])
    with pytest.raises(ValueError, match=f"from byte {sum(map(len, whole[:3]))} on"):
        web_archives.read_archives(spark, f"{scratch}/w")
    assert web_archives.read_archives(spark, f"{scratch}/w", strict=False).count() == 3


def test_mix_follows_targets(docs, rows):
    sized = docs.select("doc_id", "source", source_mixing.word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("key"))
    got = source_mixing.plan_mix(sized).collect()
    assert sorted(r.size for r in got) == sorted(len(words(r[1])) for r in rows)
    for source in {r.source for r in got}:
        mine = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= source_mixing.BLOCK_WORDS
        assert all(0 <= r.taken <= 3 * r.size for r in mine)
    assert sorted(map(str, got)) == sorted(map(str, source_mixing.plan_mix(sized).collect()))
    mixed = source_mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    copies = Counter(map(tuple, mixed.collect()))
    given = Counter(rows)
    assert set(copies) <= set(given)  # no text is cut
    for source in {r.source for r in got}:
        sizes = {r: len(words(r[1])) for r in given if r[2] == source}
        target = next(r.target for r in got if r.source == source)
        assert abs(sum(n * copies[r] for r, n in sizes.items()) - target) <= max(sizes.values()) / 2 + source_mixing.BLOCK_WORDS
        assert all(copies[r] <= 3 * given[r] for r in sizes)


def test_mix_targets_follow_weights(spark):
    # Weights 1, 2, 3, 1 in code-point order, NULL last: 110 words in all. "b" and "c" are too small for their shares.
    sizes = {"a": 80, "b": 8, "c": 2, None: 20}
    rows = [(s, 1, 1000 * i + k) for i, (s, n) in enumerate(sizes.items()) for k in range(n)]
    got = {r.source: (r.source_size, r.target) for r in source_mixing.plan_mix(spark.createDataFrame(rows, "source string, size long, key long")).collect()}
    # 24 and 6 words for the small ones leave 80, shared evenly.
    assert got == {"a": (80, 40.0), "b": (8, 24.0), "c": (2, 6.0), None: (20, 40.0)}


def test_boundaries_select():
    draw = np.random.default_rng(7)
    for gaps in (draw.integers(0, 3, 30000), draw.integers(0, 10**6, 500), np.zeros(20000, int)):
        ends = np.cumsum(gaps)
        read = token_files.Boundaries(token_files.encode_boundaries(ends))
        some = draw.integers(0, len(ends), 1000)
        assert (read.select(some) == ends[some]).all() and (read.select(np.arange(len(ends))) == ends).all()


def test_apportionment_takes_highest_quotients():
    for claims, seats in (([5.0, 3.0, 1.0], 10), ([1.0, 1.0, 1.0, 97.0], 7), ([0.0, 2.0], 3), ([0.0], 4)):
        dealt = [0] * len(claims)
        for _ in range(seats if sum(claims) else 0):
            dealt[max(range(len(claims)), key=lambda k: (claims[k] / (2 * dealt[k] + 1), -k))] += 1
        assert source_mixing.apportion(seats, claims) == dealt


def test_likelihood(docs, rows):
    learn = F.coalesce(F.col("doc_id") % 3 != 0, F.lit(True))
    got = tree_weighting.score_texts(docs, learn, keep=["doc_id", "text"]).collect()
    counts = Counter(w for r in rows if r[0] is None or r[0] % 3 for w in [*words(r[1]), b"\xff"])
    total = sum(counts.values())
    assert len(got) == len(rows)
    for r in got:
        tokens = [*words(r.text), b"\xff"]
        want = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens)
        assert (r.n_tokens, r.train_tokens, r.n_known) == (len(tokens), total, sum(t in counts for t in tokens))
        assert math.isclose(r.base_score, want, rel_tol=1e-9) and r.score < 0


def test_context_tree_gives_probabilities():
    run, _ = tree_weighting._runs([[b"abba", b"abc", b"\xff"]])
    tree = tree_weighting.build_tree(*np.unique(run, return_counts=True))
    for context in (run[0], run[2], run[3] ^ (7 << 8)):
        every = (context >> 8 << 8) + np.arange(256)
        assert math.isclose((10 ** tree.log10(every)).sum(), 1, rel_tol=1e-6)


def test_likelihood_learns_from_every_run(spark):
    """Also runs seen once count, however many there are: 700,000 here."""
    draw = random.Random(7)
    texts = ["".join(draw.choices("abcdefghijklmnop ", k=1000)) for _ in range(700)]
    run, first = tree_weighting._runs([[*words(t), b"\xff"] for t in texts])
    likely = tree_weighting.build_tree(*np.unique(run, return_counts=True)).log10(run)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.score for r in tree_weighting.score_texts(table, F.lit(True)).collect()}
    assert np.allclose([got[i] for i in range(len(texts))], np.add.reduceat(likely, first), rtol=1e-9)


def test_frequent_runs_that_share_a_slot_are_held(monkeypatch):
    monkeypatch.setattr(tree_weighting, "SLOT_BITS", 6)
    runs, draw = np.arange(0, 3000, 3), np.random.default_rng(3)
    values = draw.random(len(runs))
    held = tree_weighting.FrequentRuns(runs, draw.integers(1, 9, len(runs)), values)
    for table in (held, pickle.loads(pickle.dumps(held))):
        hit, found = table.find(np.arange(3000))
        assert (hit == (np.arange(3000) % 3 == 0)).all() and (found[hit] == values).all() and not found[~hit].any()


def test_likelihood_does_not_depend_on_what_is_held(spark, docs, monkeypatch):
    def scores():
        found = tree_weighting.score_texts(docs, F.col("doc_id") % 3 != 0, keep=["doc_id"]).collect()
        return np.array(sorted((-1 if r.doc_id is None else r.doc_id, *r[1:]) for r in found))

    every = scores()
    for most in (0, 30):
        monkeypatch.setattr(tree_weighting, "FREQUENT_WORDS", most)
        monkeypatch.setattr(tree_weighting, "FREQUENT_RUNS", 10 * most)
        assert np.allclose(scores(), every, rtol=1e-9)


def test_likelihood_depends_on_word_order(spark):
    texts = ["red fox blue owl"] * 20 + ["blue fox red owl"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.score for r in tree_weighting.score_texts(table, F.col("doc_id") < 19).collect()}
    assert got[19] > got[20] + 1


def test_text_statistics(docs, rows):
    def plain(text):
        found, lines = (text or "").split(), [x for x in (text or "").split("\n") if x.strip()]
        runs = Counter(zip(found, found[1:], found[2:]))
        repeated = {k for i, r in enumerate(zip(found, found[1:], found[2:])) if runs[r] > 1 for k in (i, i + 1, i + 2)}
        return len(found), sum(map(len, found)), len(lines) - len(set(lines)), len(repeated)

    got = quality_rules.text_statistics(docs).select("doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words")
    assert Counter(map(tuple, got.collect())) == Counter((r[0], *plain(r[1])) for r in rows)


def test_learned_models_on_held_out_documents(spark, sf001):
    read = {n: spark.read.parquet(f"{sf001}/{n}.parquet") for n in ("documents", "labels")}
    held = F.col("doc_id") % 4 == 0
    train, rest = read["documents"].where(~held), read["documents"].where(held)
    told = language_id.predict_language(rest, language_id.learn_languages(train)).where("lang is not null")
    assert told.where("lang = lang_pred").count() >= 0.97 * told.count()
    trees = quality_trees.train_classifier(train, read["labels"])
    scored = quality_trees.score_quality(rest, trees).join(read["labels"], "doc_id").collect()
    assert sum((r.score >= 0.3) == r.quality for r in scored) >= 0.95 * len(scored)
    judged = quality_rules.judge_quality(read["documents"], read["labels"]).where("not base_failed").join(read["labels"], "doc_id")
    assert judged.where("kept = (quality = 1)").count() >= 0.95 * judged.count()


def test_odd_texts_and_empty_tables(docs):
    model = language_id.learn_languages(docs.withColumn("lang", F.lit("xx")))
    told = {r.text: (r.lang_pred, r.score) for r in language_id.predict_language(
        docs, model).join(docs.select("doc_id", "text"), "doc_id").collect()}
    assert told[None] == told[""] == told["12 !! --"] == ("und", 0.0) and told["x"] == ("xx", 1.0)
    none = docs.limit(0)
    assert near_duplicates.find_near_duplicates(none).count() == 0
    assert source_mixing.mix_documents(none).count() == 0
    assert tree_weighting.score_texts(none, F.lit(True)).count() == 0
    assert quality_trees.score_quality(none, quality_trees.fit_trees(np.zeros((0, quality_trees.N_FEATURES)), np.zeros(0))).count() == 0
    assert language_id.predict_language(none, language_id.learn_languages(none.withColumn("lang", F.lit("xx")))).count() == 0


def code_length(text, seen):
    """Log probability of a text, byte by byte, under counts of what followed each context of up to two bytes."""
    total, data = 0.0, b"  " + text.lower().encode()
    for i in range(2, len(data)):
        for depth in (2, 1, 0):
            after = seen.get(data[i - depth:i], Counter())
            if data[i] in after:
                total += math.log(after[data[i]] / (after.total() + len(after)))
                break
            if after:
                total += math.log(len(after) / (after.total() + len(after)))
        else:
            total -= math.log(256)
    return total


@pytest.mark.parametrize("held", [0, 3000, 1 << 23])
def test_language_scores_match_code_lengths(spark, monkeypatch, held):
    monkeypatch.setattr(language_id, "HELD_VALUES", held)
    draw = random.Random(3)
    # Invented languages: each prefers its own letters; one holds most of the texts.
    letters = {f"l{i:02d}": draw.choices("abcdefghé漢", k=5) for i in range(30)}
    texts = [(lang, "".join(draw.choices(letters[lang] + [" "], k=40)))
             for lang in [*letters] * 3 + ["l07"] * 100]
    model = language_id.learn_languages(spark.createDataFrame(texts, "lang string, text string"))
    assert model.held.costs.size <= held
    seen = {lang: {} for lang in letters}
    for lang, text in texts:
        data = b"  " + text.encode()
        for i in range(2, len(data)):
            for depth in (0, 1, 2):
                seen[lang].setdefault(data[i - depth:i], Counter())[data[i]] += 1
    asked = [text for _, text in texts[::9]] + ["abc", "zzz é", "a", "a"]
    found = language_id.predict_language(
        spark.createDataFrame(list(enumerate(asked)), "fit int, text string"), model).collect()
    assert len(found) == len(asked)
    for r in found:
        fits = {lang: code_length(asked[r.fit], seen[lang]) for lang in letters}
        best = max(fits.values())
        assert fits[r.lang_pred] == pytest.approx(best, abs=1e-3)
        assert r.score == pytest.approx(1 / sum(math.exp(x - best) for x in fits.values()), rel=1e-3)


def test_documents_of_unknown_language_go(spark):
    rows = [(1, "some words", "a"), (1, "some words", "a"), (2, None, "b"), (3, "", None), (4, "12 34", "c"), (None, "other words", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    model = language_id.learn_languages(docs.withColumn("lang", F.lit("xx")))
    kept = language_id.keep_identified(docs, model)
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=str) == sorted((r for r in rows if r[1] and "words" in r[1]), key=str)
