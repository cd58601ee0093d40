"""Quality rules as a short-circuit cascade.

Every document gets counts of its words, symbols and repetitions. Two base limits on these
decide first. A document that passes them meets the other rules one after another until one
rejects it. The order comes from the data: each rule's running time and share of rejections
are measured on a sample, and the rule with most rejections per second goes first. The order
changes the time a run takes, never its verdicts.

A null text counts as an empty one, which fails the base limits.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadflow.llm.tables import widened
from roadflow.llm.words import block_words, hash_windows, mix, text_blocks

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

VERDICT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "base_failed boolean, kept boolean")

_SPACES = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_UPPER = bytes(range(65, 91))
_LETTERS = _UPPER + bytes(range(97, 123))


def _count(text: bytes, chars: bytes) -> int:
    return len(text) - len(text.translate(None, chars))


def many_symbols(text: bytes) -> bool:
    """Markup or table debris: over a tenth of all characters other than white space."""
    return 10 * _count(text, _SYMBOLS) > _count(text, bytes(set(range(256)) - set(_SPACES)))


def shouting(text: bytes) -> bool:
    """Over half of the ASCII letters are capitals."""
    return 2 * _count(text, _UPPER) > _count(text, _LETTERS)


def repeated_lines(text: bytes) -> bool:
    """Over half of at least four lines repeat an earlier one."""
    lines = [x for x in text.split(b"\n") if x.strip()]
    return len(lines) >= 4 and 2 * (len(lines) - len(set(lines))) > len(lines)


def few_lettered_words(text: bytes) -> bool:
    """Under half of the words hold a letter; any byte of a non-ASCII character counts as one."""
    words = text.split()
    marks = bytes(set(range(128)) - set(_LETTERS))
    return 2 * sum(1 for x in words if x.translate(None, marks)) < len(words)


def one_word_dominates(text: bytes) -> bool:
    """One word makes up over 30 percent of the text."""
    words = text.split()
    return bool(words) and 10 * max(Counter(words).values()) > 3 * len(words)


RULES: tuple[Callable[[bytes], bool], ...] = (
    many_symbols,
    shouting,
    repeated_lines,
    few_lettered_words,
    one_word_dominates,
)

#: Documents on which the rules' order is measured, about.
SAMPLE_ROWS = 2000


def order_rules(docs: DataFrame, rules: tuple = RULES, sample_rows: int = SAMPLE_ROWS) -> tuple:
    """Sort rules by rejections per second, measured on a random sample of documents."""
    share = min(1.0, sample_rows / max(1, docs.count()))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spent, hits = [0.0] * len(rules), [0] * len(rules)
        for batch in batches:
            for text in batch.column(0).cast(pa.large_binary()).to_pylist():
                for i, rule in enumerate(rules):
                    began = time.perf_counter()
                    hits[i] += rule(text or b"")
                    spent[i] += time.perf_counter() - began
        yield pa.RecordBatch.from_pydict({"rule": list(range(len(rules))), "spent": spent, "hits": hits})

    measured = (
        docs.select("text").sample(share, seed=1)
        .mapInArrow(measure, "rule long, spent double, hits long")
        .groupBy("rule").agg((F.sum("hits") / (F.sum("spent") + 1e-9)).alias("worth"))
        .collect()
    )
    worth = {r.rule: r.worth for r in measured}
    return tuple(rules[i] for i in sorted(range(len(rules)), key=lambda i: (-worth.get(i, 0.0), i)))


def _block_counts(bounds: np.ndarray, data: np.ndarray) -> dict[str, np.ndarray]:
    """Counts of every text of a block."""
    words = block_words(bounds, data)
    lead = (data & 0xC0) != 0x80
    spaces, symbols = np.isin(data, list(_SPACES)), np.isin(data, list(_SYMBOLS))

    def per_text(mask: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(mask)])[at])

    n = np.diff(words.starts)
    owner = np.repeat(np.arange(len(n)), n)
    windows = hash_windows(words.hashes, 3)
    at = np.flatnonzero(owner[: len(windows)] == owner[2:]) if len(windows) else np.zeros(0, int)
    keys = mix(windows[at] + owner[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, where, times = np.unique(keys, return_inverse=True, return_counts=True)
    twice = at[times[where] > 1]
    covered = np.zeros(len(owner), bool)
    for shift in range(3):
        covered[twice + shift] = True
    return {
        "n_words": n,
        "word_chars": per_text(lead & ~spaces, bounds),
        "n_symbols": per_text(symbols, bounds),
        "n_repeat_words": per_text(covered, words.starts),
    }


def _dup_lines(text: bytes) -> int:
    lines = [x for x in text.split(b"\n") if x.strip()]
    return len(lines) - len(set(lines))


def judge(docs: DataFrame, rules: tuple = RULES) -> DataFrame:
    """``docs`` with its counts, ``base_failed`` and ``kept`` for every row.

    Added columns replace columns of the same name. ``n_dup_lines`` counts lines that hold a
    word and equal an earlier line; ``n_repeat_words`` counts words in three-word windows that
    occur twice or more in the text.
    """
    ordered = order_rules(docs, rules)
    docs = docs.drop(*StructType.fromDDL(VERDICT).names)
    schema = widened(docs.schema, VERDICT)
    added = schema.names[len(docs.columns):]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            for first, bounds, data in text_blocks(texts):
                counts, body = _block_counts(bounds, data), data.tobytes()
                each = [body[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                counts["n_dup_lines"] = np.fromiter(map(_dup_lines, each), np.int64, len(each))
                failed = (counts["n_words"] < MIN_WORDS) | (
                    100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
                )
                counts["base_failed"] = failed
                counts["kept"] = np.fromiter(
                    (not bad and not any(rule(x) for rule in ordered) for bad, x in zip(failed, each, strict=True)),
                    bool, len(each),
                )
                part = batch.slice(first, len(each))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *(pa.array(counts[x]) for x in added)], names=[*part.schema.names, *added]
                )

    return docs.mapInArrow(run, schema)
