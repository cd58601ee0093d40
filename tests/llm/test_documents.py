"""Whole-corpus jobs against plain Python readings of the same documents."""

import hashlib
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadflow.llm import bpe, near_duplicates, packing, quality, repeated_passages, sharding, toxicity

TOKENIZERS = os.environ["TOKENIZER_DIR"]

@pytest.fixture(scope="module")
def docs(spark):
    """A small corpus with odd rows added: null, blank, very long, repeated and mixed-script texts."""
    table = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/documents.parquet").select("doc_id", "text")
    base = table.where("length(text) between 500 and 3000").orderBy("doc_id").first().text
    words = base.split()
    odd = [
        None, "", " \n\t ", "x", "Σας ΟΔΟΣ   日本語 é <|endoftext|>!", base, base.upper(),
        " ".join([*words[:40], "changed", *words[41:]]), " ".join(words[::-1]), "the same line\n" * 60,
        " ".join(f"w{i % 977}x{i}" for i in range(60_000)), "a" * 30_000, base + "\n" + base,
    ]
    odd_rows = spark.createDataFrame([(1_000_000 + i, x) for i, x in enumerate(odd)], "doc_id long, text string")
    return table.union(odd_rows).select("*", F.lit(1).alias("ids"), F.lit("x").alias("size"), F.lit("y").alias("kept"))


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def test_shards_are_contiguous_and_balanced(docs, texts, nothing):
    rows = sorted(sharding.byte_shards(docs, 8).collect(), key=lambda r: r.doc_id)
    assert [r.doc_id for r in rows] == sorted(texts)
    sizes, slots = Counter(), defaultdict(list)
    for r in rows:
        data = texts[r.doc_id].encode()
        assert (r["size"], r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    assert all(x == list(range(len(x))) for x in slots.values())
    share, largest = sum(sizes.values()) / 8, max(r["size"] for r in rows)
    assert all(abs(n - share) <= largest for n in sizes.values())
    assert sharding.byte_shards(nothing, 8).count() == 0


def test_repeated_rows_get_places_of_their_own(spark):
    rows = spark.createDataFrame([(1, "a")] * 50 + [(None, None)] * 50, "doc_id long, text string")
    placed = sharding.byte_shards(rows, 4).collect()
    assert len({(r.shard, r.slot) for r in placed}) == 100


def _shingles(text):
    words = text.translate({c: c + 32 for c in range(65, 91)}).encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _components(texts):
    sets = {i: _shingles(x) for i, x in texts.items()}
    lists, parent = defaultdict(list), {i: i for i in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i in sorted(sets):
        shared = Counter(j for g in sets[i] for j in lists[g])
        for j, n in shared.items():
            if 100 * n >= 75 * (len(sets[i]) + len(sets[j]) - n):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
        for g in sets[i]:
            lists[g].append(i)
    return {i: (len(sets[i]), root(i), root(i) == i) for i in sets}


def test_near_duplicates_match_all_pairs(docs, texts, nothing):
    found = near_duplicates.near_duplicates(docs)
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == _components(texts)
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    """Made-up copies that differ in a few words, more than a block holds."""
    base = [f"word{i}" for i in range(200)]
    texts = {i: " ".join([*base[: i * 3], f"edit{i}", *base[i * 3 + 1 + i % 7 :]]) for i in range(60)}
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 16)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r[0]: tuple(r[1:]) for r in near_duplicates.near_duplicates(docs).collect()} == _components(texts)


def test_repeated_rows_stay_in_near_duplicates(spark):
    rows = [(2, "one two three four five six")] * 3 + [(1, "One two three four five six"), (None, "x"), (3, None)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(1, 1), (2, 1), (2, 1), (2, 1), (3, 3)]


def test_encoding_equals_the_library(docs, texts, nothing):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = bpe.decode(bpe.encode(docs, path), path).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.ids == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.decode(bpe.encode(nothing, path), path).count() == 0


def test_packing_is_whole_and_tight(docs, texts, nothing):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(packing.cut(docs, path)).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in texts.items():
        own = sorted(pieces[i], key=lambda r: r.piece)
        ids = [*library.encode(text, add_special_tokens=False).ids, 0]
        assert [x for r in own for x in r.ids] == ids
        assert all(r.length == 2048 for r in own[1:])
        assert [r.start for r in own] == [sum(p.length for p in own[:k]) for k in range(len(own))]
        assert own[0].ids_crc32 == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in own[0].ids))
    for rows in sequences.values():
        at = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048
    total = sum(r.length for rows in sequences.values() for r in rows)
    assert len(sequences) <= -(-total // 2048) + 1
    assert packing.pack(packing.cut(nothing, path)).count() == 0


def test_fullest_combination():
    assert sum(k * n for k, n in packing.fullest([(7, 2), (5, 1), (3, 4)], 16).items()) == 16
    assert packing.fullest([(7, 2)], 6) == {}
    assert packing.fullest([(5, 3)], 12) == {5: 2}


def test_quality_counts(docs, texts, nothing):
    for r in quality.judge(docs).collect():
        text = texts[r.doc_id]
        words = text.encode().split()
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in text.encode().split(b"\n") if x.split()]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(len(w.decode()) for w in words), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(repeated), failed,
        )
        assert r.kept == (not failed and not any(rule(text.encode()) for rule in quality.RULES))
    assert quality.judge(nothing).count() == 0


def test_quality_rules_keep_good_documents(spark):
    data = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    marked = spark.read.parquet(f"{data}/documents.parquet").join(spark.read.parquet(f"{data}/labels.parquet"), "doc_id")
    verdicts = quality.judge(marked).where("not base_failed").groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
    kept = dict(verdicts.collect())
    assert kept[1] == 1.0
    assert kept[0] < 0.4


def test_rule_order_follows_the_sample(spark):
    docs = spark.createDataFrame([(i, "LOUD WORDS " * 60) for i in range(200)], "doc_id long, text string")
    assert quality.order_rules(docs)[0] in (quality.shouting, quality.one_word_dominates)


def test_digest_of_ids_is_of_decimals(spark):
    """The tokens' digest reads ids as decimal text with single spaces."""
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    row = bpe.encode(spark.createDataFrame([(1, "two words")], "doc_id long, text string"), path).select(
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256)).first()
    ids = Tokenizer.from_file(path).encode("two words", add_special_tokens=False).ids
    assert row[0] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()


def test_removed_words_match_all_windows(docs, texts, nothing):
    first, words = {}, {i: x.encode().split() for i, x in texts.items()}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k : k + 50]), i)
    cleaned = repeated_passages.kept_words_digest(repeated_passages.without_repeats(docs))
    rows = cleaned.collect()
    assert len(rows) == len(texts)
    removed = 0
    for r in rows:
        own, gone = words[r.doc_id], set()
        for k in range(len(own) - 49):
            if first[tuple(own[k : k + 50])] < r.doc_id:
                gone.update(range(k, k + 50))
        kept = b" ".join(w for k, w in enumerate(own) if k not in gone)
        assert (r.n_words, r.n_removed, r.kept_sha256) == (len(own), len(gone), hashlib.sha256(kept).hexdigest())
        removed += len(gone)
    assert removed
    assert repeated_passages.without_repeats(nothing).count() == 0


def test_repeated_rows_lose_the_same_words(spark):
    text = " ".join(f"w{i}" for i in range(80))
    rows = [(1, text), (2, "before " + text), (2, "before " + text), (None, text), (3, None)]
    found = repeated_passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_removed) for r in found) == [(1, 0), (2, 80), (2, 80), (3, 0)]


def test_toxic_documents_are_found(spark, docs, nothing):
    data = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    labels = spark.read.parquet(f"{data}/labels.parquet")
    scored = toxicity.score(spark.read.parquet(f"{data}/documents.parquet"), labels, keep_text=False)
    judged = Counter((r.toxic, r.predicted) for r in
                     scored.where("held_out").join(labels, "doc_id").select("toxic", "predicted").collect())
    assert judged[1, 1] / (judged[1, 0] + judged[1, 1]) > 0.8
    assert judged[0, 1] / (judged[0, 0] + judged[0, 1]) < 0.02
    assert all(0 <= r.score <= 1 for r in toxicity.score(docs, labels).collect())
    assert toxicity.score(nothing, labels).count() == 0
    assert {r.score for r in toxicity.score(docs, labels.limit(0)).collect()} == {0.0}


def test_neighbours_are_exact():
    """The index finds what comparing with every example finds."""
    rng = np.random.default_rng(5)
    counts = rng.integers(1, 4, (700, 400)) * (rng.random((700, 400)) < np.linspace(0.001, 0.1, 400))
    rows, terms = np.nonzero(counts)
    toxic = rng.integers(2, size=700)
    index = toxicity.Examples(rows, terms, counts[rows, terms], toxic, rng.random(400) + 0.5, (1.0, 1.0))
    assert 0 < len(index.full) < 400

    def vectors(counts):
        weighted = np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0) * index.term_weights
        return weighted / np.maximum(np.linalg.norm(weighted, axis=1), 1e-12)[:, None]

    asked = rng.integers(1, 3, (50, 400)) * (rng.random((50, 400)) < 0.02)
    texts, terms = np.nonzero(asked)
    every = vectors(asked) @ vectors(counts).T
    for own, (found, cosines) in zip(every, index.nearest(texts, terms, asked[texts, terms], 50,
                                                              np.full(50, -1)), strict=True):
        assert len(found) == min(toxicity.NEIGHBOURS, (own > 0).sum())
        assert np.allclose(cosines, np.sort(own)[::-1][: len(found)])
        assert np.allclose(cosines, own[found])


def test_rare_words_find_their_example(spark):
    """Made-up texts: no word is in more than one toxic example, and copies of these are still found."""
    toxic = {i: " ".join(f"bad{i}x{k}" for k in range(30)) for i in range(40)}
    fine = {100 + i: " ".join(f"good{i % 7}x{k}" for k in range(i, i + 30)) for i in range(120)}
    copies = {1000 + i: "also " + text for i, text in toxic.items()}
    docs = spark.createDataFrame([*toxic.items(), *fine.items(), *copies.items()], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i in toxic)) for i in [*toxic, *fine]], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.score(docs, labels).collect()}
    learnt = [i for i in toxic if not found[i].held_out]
    assert len(learnt) > 20
    assert all(found[i + 1000].predicted == 1 and found[i + 1000].closest > 0.99 for i in learnt)
    assert not any(found[i].predicted for i in fine)


def test_copies_and_missing_documents_take_no_place_among_examples(spark, monkeypatch):
    """Made-up texts: most toxic labels are of copies or of documents that are not at hand."""
    monkeypatch.setattr(toxicity, "TOXIC_EXAMPLES", 20)
    toxic = {i: " ".join(f"bad{i}x{k}" for k in range(30)) for i in range(20)}
    copies = {100 + i: "the same bad words in every copy" for i in range(300)}
    fine = {1000 + i: " ".join(f"good{i}x{k}" for k in range(30)) for i in range(20)}
    asked = {2000 + i: text for i, text in toxic.items()}
    docs = spark.createDataFrame([*toxic.items(), *copies.items(), *fine.items(), *asked.items()], "doc_id long, text string")
    labelled = [(i, 1) for i in [*toxic, *copies, *range(5000, 5300)]] + [(i, 0) for i in fine]
    found = {r.doc_id: r for r in toxicity.score(docs, spark.createDataFrame(labelled, "doc_id long, toxic int")).collect()}
    for i in toxic:
        if not found[i].held_out:
            assert found[2000 + i].closest > 0.99 and found[2000 + i].predicted == 1
            assert found[2000 + i].evidence[0].doc_id == i


def test_a_label_has_no_part_in_its_own_score(spark):
    """Made-up texts, of which one is labelled against all that resemble it: its score is the same either way."""
    texts = [(i, f"{'awful' if i % 2 else 'lovely'} word{i % 4} w{i}") for i in range(80)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = {i: i % 2 for i, _ in texts}
    scored = toxicity.score(docs, spark.createDataFrame(list(labels.items()), "doc_id long, toxic int")).collect()
    assert all(n.doc_id != r.doc_id for r in scored for n in r.evidence)
    assert all(r.predicted == r.doc_id % 2 for r in scored)
    odd_one = next(r for r in scored if not r.held_out and r.doc_id % 2 == 0)
    labels[odd_one.doc_id] = 1
    again = toxicity.score(docs, spark.createDataFrame(list(labels.items()), "doc_id long, toxic int"))
    assert again.where(F.col("doc_id") == odd_one.doc_id).first().predicted == 0
