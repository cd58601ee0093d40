"""Phrases of two to five words that occur together far more often than their parts would by chance.

Everything is counted per language. Texts are read twice. The first reading counts words, and pairs of
neighbours by a hash; of these only a bitmap of fixed size remains, which tells whether a pair can be
frequent. In the second reading, the runs of frequent pairs of many texts are sorted and become a
weighted acyclic automaton: a tree of words in which each state knows how often the way there was
taken. Automata are cut by ranges of their first pair, united range by range with their weights
summed, and read out as phrases with exact counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.llm.words import hash_spans, mix, text_blocks
from roadflow.session import stored

MAX_WORDS = 5

#: Words whose phrases are sorted together, which bounds the memory of a task.
_WORDS_AT_ONCE = 1_000_000
_HASHED_BYTES = 1 << 20

#: Pairs are counted by 32 bits of a hash, in this many ranges; the bitmap keeps 27 bits, or 16 MB.
_RANGES, _DROPPED_BITS = 256, 5

_BREAK, _GAP = 2, 1
_KINDS = np.zeros(256, np.uint8)
_KINDS[[*b".,;:!?", *range(10, 14)]] = _BREAK
_KINDS[[9, 32]] = _GAP
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_UNKNOWN_LANGUAGE = "und"


def _joint(*labels: np.ndarray) -> np.ndarray:
    """One hash for each row of labels."""
    key = np.zeros(len(labels[0]), np.uint64)
    for label in labels:
        key = mix(key + label + np.uint64(0x9E3779B97F4A7C15))
    return key


def _hashes(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    parts, at = [np.zeros(0, np.uint64)], 0
    while at < len(first):
        start = first[at]
        end = max(at + 1, int(np.searchsorted(last, start + _HASHED_BYTES)))
        parts.append(hash_spans(data[start : last[end - 1]], first[at:end] - start, last[at:end] - start))
        at = end
    return np.concatenate(parts)


class _Words:
    """The words of consecutive texts: hash, language, and whether the next word is in the same piece."""

    def __init__(self, bounds: np.ndarray, block: np.ndarray, languages: np.ndarray):
        data = _LOWER[np.insert(block, bounds[1:-1], ord("\n"))]
        kinds = _KINDS[data]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], kinds == 0, [False]]).astype(np.int8)))
        first, last = edges[::2], edges[1::2]
        self.hashes = _hashes(data, first, last)
        self.languages = languages[np.searchsorted(bounds[1:] + np.arange(1, len(bounds)), first, "right")]
        pieces = np.cumsum(kinds == _BREAK, dtype=np.int64)[first]
        self.joined = np.append(pieces[1:] == pieces[:-1], False)[: len(first)]
        offsets = np.concatenate([[0], np.cumsum(last - first)])
        self.texts = pa.Array.from_buffers(pa.large_binary(), len(first), [
            None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data[kinds == 0]))])

    def pairs(self) -> np.ndarray:
        """A 32-bit hash of every word with its language and the next word."""
        following = np.append(self.hashes[1:], self.hashes[:1])
        return (_joint(self.languages, self.hashes, following) >> np.uint64(32)).astype(np.uint32)


def _language_keys(languages: pa.Array) -> tuple[np.ndarray, list[str]]:
    names = languages.fill_null(_UNKNOWN_LANGUAGE).dictionary_encode()
    distinct = names.dictionary.to_pylist()
    keys = [hash_spans(np.frombuffer(b"=" + n.encode(), np.uint8), np.array([0]), np.array([len(n.encode()) + 1]))[0]
            for n in distinct]
    return np.array(keys, np.uint64)[names.indices.to_numpy()], distinct


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[list[_Words]]:
    """Words of as many texts as are sorted together."""
    held, count = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        languages, _ = _language_keys(batch.column(1))
        for at, bounds, block in text_blocks(batch.column(0)):
            words = _Words(bounds, block, languages[at : at + len(bounds) - 1])
            held.append(words)
            count += len(words.hashes)
            if count >= _WORDS_AT_ONCE:
                yield held
                held, count = [], 0
    if held:
        yield held


_FIRST_READING = "lang_key long, word_key long, word binary, n long, part int, pairs binary, counts binary"


def _count(batches: Iterable[pa.RecordBatch], min_count: int) -> Iterator[pa.RecordBatch]:
    """Rows of word counts, and one row of pair counts, at most ``min_count`` each, for each range."""
    schema = pa.schema([("lang_key", pa.int64()), ("word_key", pa.int64()), ("word", pa.binary()), ("n", pa.int64()),
                        ("part", pa.int32()), ("pairs", pa.binary()), ("counts", pa.binary())])

    def rows(**columns: pa.Array) -> pa.RecordBatch:
        size = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays(
            [columns[f.name].cast(f.type) if f.name in columns else pa.nulls(size, f.type) for f in schema], schema=schema)

    for held in _read(batches):
        languages, words = (np.concatenate([getattr(w, c) for w in held]) for c in ("languages", "hashes"))
        _, index, counts = np.unique(_joint(languages, words), return_index=True, return_counts=True)
        # The texts of one block are taken at a time, as all of them may be too long for one array.
        ends = np.cumsum([len(w.hashes) for w in held])
        order = np.argsort(index)
        index, counts = index[order], counts[order]
        for w, end in zip(held, ends):
            mine = slice(*np.searchsorted(index, [end - len(w.hashes), end]))
            yield rows(lang_key=pa.array(languages[index[mine]].view(np.int64)),
                       word_key=pa.array(words[index[mine]].view(np.int64)),
                       word=w.texts.take(pa.array(index[mine] - end + len(w.hashes))), n=pa.array(counts[mine]))
        pairs, counts = np.unique(np.concatenate([w.pairs()[w.joined] for w in held]), return_counts=True)
        cuts = np.searchsorted(pairs, np.arange(_RANGES + 1, dtype=np.uint64) * np.uint64((1 << 32) // _RANGES))
        clipped = np.minimum(counts, min_count).astype(np.uint32)
        parts = [p for p in range(_RANGES) if cuts[p] < cuts[p + 1]]
        yield rows(part=pa.array(parts, pa.int32()),
                   pairs=pa.array([pairs[cuts[p] : cuts[p + 1]].tobytes() for p in parts], pa.binary()),
                   counts=pa.array([clipped[cuts[p] : cuts[p + 1]].tobytes() for p in parts], pa.binary()))


def _frequent_bits(batches: Iterable[pa.RecordBatch], min_count: int) -> Iterator[pa.RecordBatch]:
    """The bitmap of each range, from pair counts sorted by range."""
    size, part, sums = (1 << 32) // _RANGES, None, None

    def bits() -> pa.RecordBatch:
        found = (sums >= min_count).reshape(-1, 1 << _DROPPED_BITS).any(axis=1)
        return pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "bits": [np.packbits(found).tobytes()]})

    for batch in batches:
        for row_part, pairs, counts in zip(*(c.to_pylist() for c in batch.columns)):
            if row_part != part:
                if part is not None:
                    yield bits()
                part, sums = row_part, np.zeros(size, np.uint32)
            at = np.frombuffer(pairs, np.uint32) % np.uint32(size)
            sums[at] = np.minimum(sums[at] + np.frombuffer(counts, np.uint32), min_count)
    if part is not None:
        yield bits()


class Automaton:
    """Phrases and how often each was seen, as a tree in order of depth.

    A phrase is a row of labels that ends with zeros if it is short. ``levels`` has for every depth
    the number of ways that lead on from each state before it, their labels, and how many phrases end there.
    """

    def __init__(self, phrases: np.ndarray, counts: np.ndarray):
        """``phrases`` may repeat and come in any order."""
        order = np.lexsort(phrases.T[::-1])
        phrases, counts = phrases[order], counts[order]
        self.levels = []
        new = np.zeros(len(phrases), bool)
        new[:1] = True
        lengths = (phrases != 0).sum(axis=1)
        before = np.zeros(len(phrases), np.int64)
        for depth in range(phrases.shape[1]):
            new[1:] |= phrases[1:, depth] != phrases[:-1, depth]
            reach = lengths > depth
            starts = new & reach
            state = np.cumsum(starts) - 1
            ended = np.bincount(state[lengths == depth + 1], counts[lengths == depth + 1], int(starts.sum()))
            ways = np.bincount(before[starts], minlength=1 if depth == 0 else len(self.levels[-1][1]))
            self.levels.append((ways.astype(np.uint32), phrases[starts, depth], ended.astype(np.int64)))
            before = state

    def phrases(self) -> tuple[np.ndarray, np.ndarray]:
        """All phrases that ended somewhere, once each, with their counts."""
        paths, found, counts = np.zeros((1, 0), np.uint64), [], []
        for depth, (ways, labels, ended) in enumerate(self.levels):
            paths = np.column_stack([np.repeat(paths, ways, axis=0), labels])
            full = np.zeros((int((ended > 0).sum()), len(self.levels)), np.uint64)
            full[:, : depth + 1] = paths[ended > 0]
            found.append(full)
            counts.append(ended[ended > 0])
        return np.concatenate(found), np.concatenate(counts)

    def prefixes(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For every depth, all ways of that length and how many phrases begin with each."""
        paths, reached = [np.zeros((1, 0), np.uint64)], [ended.copy() for _, _, ended in self.levels]
        for ways, labels, _ in self.levels:
            paths.append(np.column_stack([np.repeat(paths[-1], ways, axis=0), labels]))
        for depth in range(len(self.levels) - 1, 0, -1):
            ways = self.levels[depth][0]
            reached[depth - 1] += np.bincount(np.repeat(np.arange(len(ways)), ways), reached[depth], len(ways)).astype(np.int64)
        return zip(paths[1:], reached)

    def to_bytes(self) -> bytes:
        sizes = np.array([len(labels) for _, labels, _ in self.levels], np.int64)
        return b"".join([sizes.tobytes(), *(
            ways.tobytes() + labels.tobytes() + ended.astype(np.uint32).tobytes() for ways, labels, ended in self.levels)])

    @classmethod
    def from_bytes(cls, data: bytes, depth: int) -> Automaton:
        self, at, parents = cls.__new__(cls), 8 * depth, 1
        self.levels = []
        for size in np.frombuffer(data, np.int64, depth):
            level = []
            for kind, length in ((np.uint32, parents), (np.uint64, size), (np.uint32, size)):
                level.append(np.frombuffer(data, kind, length, at))
                at += level[-1].nbytes
            self.levels.append((level[0], level[1], level[2].astype(np.int64)))
            parents = size
        return self


def _phrase_automata(bits: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _read(batches):
            found = []
            for w in held:
                pairs = w.pairs() >> np.uint32(_DROPPED_BITS)
                onward = w.joined & ((bits[pairs >> np.uint32(3)] >> (np.uint8(7) - (pairs & np.uint32(7)).astype(np.uint8))) & 1 > 0)
                start = np.flatnonzero(onward)
                phrases = np.zeros((len(start), MAX_WORDS + 1), np.uint64)
                phrases[:, 0], phrases[:, 1] = w.languages[start], w.hashes[start]
                reach = np.ones(len(start), bool)
                for step in range(1, MAX_WORDS):
                    at = np.minimum(start + step, len(onward) - 1)
                    phrases[reach, step + 1] = w.hashes[at[reach]]
                    reach &= onward[at]
                found.append(phrases)
            phrases = np.concatenate(found)
            parts = _joint(*phrases[:, :3].T) % np.uint64(_RANGES)
            order = np.argsort(parts, kind="stable")
            cuts = np.searchsorted(parts[order], np.arange(_RANGES + 1))
            for p in range(_RANGES):
                if cuts[p] < cuts[p + 1]:
                    mine = phrases[order[cuts[p] : cuts[p + 1]]]
                    automaton = Automaton(mine, np.ones(len(mine), np.int64))
                    yield pa.RecordBatch.from_pydict({"part": pa.array([p], pa.int32()), "automaton": [automaton.to_bytes()]})

    return run


def _united(table: pa.Table, min_count: int) -> pa.Table:
    """Phrases of at least two words that are frequent in one range, with their counts."""
    parts = [Automaton.from_bytes(a.as_py(), MAX_WORDS + 1).phrases() for a in table.column("automaton")]
    whole = Automaton(*(np.concatenate(c) for c in zip(*parts)))
    languages, words, counts = [], [], []
    for paths, reached in whole.prefixes():
        if paths.shape[1] > 2:
            frequent = reached >= min_count
            languages += paths[frequent, 0].view(np.int64).tolist()
            words += [list(p) for p in paths[frequent, 1:].view(np.int64)]
            counts += reached[frequent].tolist()
    return pa.table({"lang_key": pa.array(languages, pa.int64()), "words": pa.array(words, pa.list_(pa.int64())),
                     "a": pa.array(counts, pa.int64())})


def _score(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """``candidates`` with l, r and score of their lowest-scoring cut."""
    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")
    cuts = candidates.select("lang_key", "words", "a", "n", cut).select(
        "*", F.slice("words", 1, F.col("k")).alias("left"), F.slice("words", F.col("k") + 1, MAX_WORDS).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        part = counts.select("lang_key", F.col("words").alias(side), F.col("a").alias(name))
        cuts = cuts.join(part, ["lang_key", side])
    # 18 digits for each count keep products within the 38 that a decimal holds.
    score = F.expr("(cast(a as decimal(17, 0)) * cast(n as decimal(17, 0)) * 1000) "
                   "div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang_key", "words", "a", "n").agg(lowest).select("lang_key", "words", "a", "n", "cut.*")


def _unsubsumed(candidates: DataFrame) -> DataFrame:
    """Candidates that also occur outside every longer candidate that contains them."""
    def inner(words: Column) -> Column:
        sizes = F.sequence(F.lit(2), F.size(words) - 1)
        return F.flatten(F.transform(sizes, lambda size: F.transform(
            F.sequence(F.lit(1), F.size(words) - size + 1), lambda start: F.slice(words, start, size))))

    inside = (candidates.where(F.size("words") > 2).select("lang_key", F.explode(inner(F.col("words"))).alias("words"), "a")
              .distinct())
    return candidates.join(inside, ["lang_key", "words", "a"], "left_anti")


def collocations(docs: DataFrame, min_count: int = 100, top: int = 2000) -> DataFrame:
    """The first phrases of each language by score: lang, rank, phrase, a, l, r, n and score.

    ``docs`` has text and lang; other columns are ignored. A-Z count as a-z. Phrases don't reach across
    punctuation or line ends. A null text is empty and a null language ``und``.
    ``a`` counts the phrase (``min_count`` at least), ``l`` and ``r`` its parts at the cut that scores
    lowest, and ``n`` all words of the language. Phrases that occur only inside one longer phrase are left
    out. A table without frequent phrases gives no rows. Words are told apart by 64 bits of a hash.
    """
    texts = docs.select("text", "lang")
    first = stored(texts.mapInArrow(partial(_count, min_count=min_count), _FIRST_READING), "phrase-words")
    words = first.where("word is not null").groupBy("lang_key", "word_key").agg(
        F.sum("n").alias("a"), F.min("word").alias("word"))
    totals = first.where("word is not null").groupBy("lang_key").agg(F.sum("n").alias("n"))
    pairs = first.where("part is not null").select("part", "pairs", "counts")
    rows = pairs.repartition("part").sortWithinPartitions("part").mapInArrow(
        partial(_frequent_bits, min_count=min_count), "part int, bits binary").collect()
    size = (1 << 32 - _DROPPED_BITS) // 8 // _RANGES
    bits = np.zeros(_RANGES * size, np.uint8)
    for part, found in rows:
        bits[part * size : (part + 1) * size] = np.frombuffer(found, np.uint8)

    automata = texts.mapInArrow(_phrase_automata(bits), "part int, automaton binary")
    candidates = stored(automata.groupBy("part").applyInArrow(
        lambda table: _united(table, min_count), "lang_key long, words array<long>, a long"), "phrase-candidates")
    frequent = stored(words.where(F.col("a") >= min_count), "phrase-frequent-words")
    counts = candidates.unionByName(frequent.select("lang_key", F.array("word_key").alias("words"), "a"))
    scored = _score(_unsubsumed(candidates).join(totals, "lang_key"), counts)

    spelled = (scored.select("*", F.posexplode("words").alias("place", "word_key"))
               .join(frequent.select("lang_key", "word_key", F.decode("word", "UTF-8").alias("word")), ["lang_key", "word_key"])
               .groupBy("lang_key", "words", "a", "l", "r", "n", "score")
               .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "word"))), lambda w: w.word), " ").alias("phrase")))
    order = Window.partitionBy("lang_key").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = spelled.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(_languages(texts), "lang_key").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def _languages(texts: DataFrame) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, names = _language_keys(batch.column(0))
            yield pa.RecordBatch.from_pydict({"lang": batch.column(0), "lang_key": keys.view(np.int64)})

    names = texts.select(F.coalesce("lang", F.lit(_UNKNOWN_LANGUAGE)).alias("lang")).distinct()
    return names.mapInArrow(run, "lang string, lang_key long")
