"""Phrases against a count of all phrases in plain Python."""

import re
from collections import Counter, defaultdict

import numpy as np

from roadflow.llm.collocations import Automaton, collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_collocations(rows, min_count, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for i in range(len(words)) for k in range(1, 6) if i + k <= len(words))
    found = []
    for lang, all_counts in counts.items():
        frequent = {p: a for p, a in all_counts.items() if len(p) > 1 and a >= min_count}
        inner = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if j - i < len(p) and a >= frequent[p[i:j]]}
        scored = []
        for phrase in frequent.keys() - inner:
            a = frequent[phrase]
            parts = [(all_counts[phrase[:k]], all_counts[phrase[k:]]) for k in range(1, len(phrase))]
            score, k = min((1000 * a * totals[lang] // (left * right), k) for k, (left, right) in enumerate(parts))
            scored.append((-score, -a, " ".join(phrase).encode(), *parts[k]))
        found += [(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def test_phrases_equal_a_plain_count(spark, sf_dir):
    # Made up for the test: odd separators, nulls, a long run of one word, a language named like the unknown one.
    made = [("New York, new York! NEW\tYORK\x0bnew york\x1fx é É", "en"), ("new york " * 40, None), (None, "en"), ("", None),
            ("ha " * 5000, "und"), ("Ünter den ünter den; ünter den", "de"), ("word" * 400_000, "en")]
    docs = spark.createDataFrame(made, "text string, lang string").union(
        spark.read.parquet(f"{sf_dir}/documents.parquet").select("text", "lang")).selectExpr("*", "1 as n", "2 as words")
    got = sorted(map(tuple, collocations(docs, 5, 300).collect()))
    assert got == plain_collocations([(r.text, r.lang) for r in docs.collect()], 5, 300)


def test_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
    assert collocations(spark.createDataFrame([("one two", "en")], "text string, lang string")).count() == 0


def test_automata_keep_counts_through_bytes_and_union():
    phrases = np.array([[1, 2, 0], [1, 2, 3], [1, 2, 0], [4, 0, 0]], np.uint64)
    one = Automaton(phrases, np.array([1, 1, 1, 5]))
    again = Automaton.from_bytes(one.to_bytes(), 3)
    both = Automaton(*(np.concatenate(c) for c in zip(one.phrases(), again.phrases())))
    assert {tuple(p): c for p, c in zip(both.phrases()[0].tolist(), both.phrases()[1].tolist())} == {
        (4, 0, 0): 10, (1, 2, 0): 4, (1, 2, 3): 2}
    begun = {tuple(p): c for paths, counts in both.prefixes() for p, c in zip(paths.tolist(), counts.tolist())}
    assert begun == {(1,): 6, (4,): 10, (1, 2): 6, (1, 2, 3): 2}
