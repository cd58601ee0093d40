"""Toxicity of documents by their nearest labelled examples.

A sample of labelled documents serves as examples. All their words span the space, weighted by
TF-IDF with document frequencies of the whole corpus; a word weighs more the more clearly it is
commoner in toxic examples, but none is left out. Each document is compared with every example
by exact cosine. An inverted index lists, for each word, the examples that hold it; words of many
examples are kept as full rows instead, which one matrix product compares for many documents.
Neighbours vote with their closeness, and votes are weighted so that a class counts as in all
labelled documents, whatever its share of the sample.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.tables import widened
from roadflow.llm.words import hash_windows, hash_words
from roadflow.session import stored

#: Bounds of the sample: toxic and other examples.
TOXIC_EXAMPLES, OTHER_EXAMPLES = 2000, 6000
NEIGHBOURS = 10
THRESHOLD = 0.3

_PUNCTUATION = ".,;:!?\"'()[]*_-"
_DOCS_AT_ONCE = 256

#: Words of a larger share of the examples are kept as full rows.
_COMMON = 0.05


def held_out() -> F.Column:
    """Rows that are never learnt from: a quarter, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


class _TermIds:
    """The ids of words, lower-case and without punctuation."""

    def __init__(self, terms: pa.Array):
        self.ids = {t: i for i, t in enumerate(terms.to_pylist())}

    def find(self, text: str) -> np.ndarray:
        """The id of each word of a text; -1 if no example has it."""
        get = self.ids.get
        # Most words are terms as they stand. No term has punctuation at its ends.
        return np.array([i if (i := get(w)) is not None else get(w.strip(_PUNCTUATION), -1) for w in text.lower().split()], np.int64)

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, term, count) of every known term of each text, in this order."""
        found = [self.find(x.as_py() or "") for x in texts]
        size = len(self.ids) + 1
        known = [np.zeros(0, np.int64), *(i * size + x[x >= 0] for i, x in enumerate(found))]
        keys, counts = np.unique(np.concatenate(known), return_counts=True)
        return keys // size, keys % size, counts


def _without_copies(docs: DataFrame, known: DataFrame) -> DataFrame:
    """(doc_id, toxic): of ``known`` labels, one for each smallest hash of five-word runs, which most near copies share.

    Many copies of one toxic text would make all its words look like marks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words in hash_words(batch.column(1)):
                runs = [hash_windows(words.hashes[a:b], min(5, b - a)) for a, b in itertools.pairwise(words.starts)]
                lows = np.array([x.min() if len(x) else 0 for x in runs], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(lows)), pa.array(lows)],
                                                 names=["doc_id", "low"])

    # The texts are hashed before the join, so that it moves no text.
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    marked = texts.mapInArrow(run, widened(texts.drop("text").schema, "low long"))
    return marked.join(known, "doc_id").groupBy("low", "toxic").agg(F.min("doc_id").alias("doc_id")).select(
        "doc_id", "toxic").distinct()


def _terms(examples: DataFrame) -> pa.Array:
    """The distinct words of all examples."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0):
                words = {w.strip(_PUNCTUATION) for w in (text.as_py() or "").lower().split()} - {""}
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.string())], names=["term"])

    return examples.select("text").mapInArrow(run, "term string").distinct().orderBy("term").toArrow()["term"].combine_chunks()


def _frequencies(docs: DataFrame, terms: pa.Array) -> tuple[np.ndarray, int]:
    """In how many rows of ``docs`` each term occurs, and the number of rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = _TermIds(terms), np.zeros(len(terms) + 1, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, _DOCS_AT_ONCE):
                texts = batch.column(0).slice(at, _DOCS_AT_ONCE)
                total += np.bincount(known.count(texts)[1], minlength=len(total))
                total[-1] += len(texts)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["term", "n"])

    counts = docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(len(terms) + 1, np.int64)
    total[counts["term"].to_numpy()] = counts["n"].to_numpy()
    return total[:-1], int(total[-1])


def _counted(examples: DataFrame, terms: pa.Array) -> DataFrame:
    """(doc_id, toxic, terms, counts): how often each example has each of its terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _TermIds(terms)
        for batch in batches:
            texts, found, counts = known.count(batch.column(2))
            ends = pa.array(np.searchsorted(texts, np.arange(batch.num_rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.ListArray.from_arrays(ends, pa.array(found)),
                 pa.ListArray.from_arrays(ends, pa.array(counts))], names=["doc_id", "toxic", "terms", "counts"])

    return examples.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"), "text").mapInArrow(
        run, "doc_id long, toxic int, terms array<long>, counts array<long>")


class Examples:
    """An inverted index of labelled examples.

    ``rows``, ``terms`` and ``counts`` say how often each example has each of its terms, and
    ``toxic`` has the label of each example.
    """

    def __init__(self, rows: np.ndarray, terms: np.ndarray, counts: np.ndarray, toxic: np.ndarray, idf: np.ndarray,
                 class_weights: tuple[float, float]):
        self.toxic = np.asarray(toxic, float)
        self.votes = np.where(self.toxic == 1, class_weights[1], class_weights[0])
        yes, no = self.toxic.sum(), (1 - self.toxic).sum()
        with_term = np.bincount(terms, minlength=len(idf))
        toxic_with_term = np.bincount(terms, self.toxic[rows], len(idf))
        share = with_term / max(yes + no, 1)
        error = np.sqrt(share * (1 - share) * (1 / max(yes, 1) + 1 / max(no, 1)))
        surplus = toxic_with_term / max(yes, 1) - (with_term - toxic_with_term) / max(no, 1)
        # How many standard errors more common each term is in toxic examples.
        marks = np.divide(surplus, error, out=np.zeros(len(idf)), where=error > 0)
        self.term_weights = idf * (1 + np.maximum(marks, 0))

        weights = self.weigh(rows, terms, counts, len(self.toxic))
        common = with_term > _COMMON * len(self.toxic)
        #: The full row of each common term, or -1.
        self.places = np.where(common, np.cumsum(common) - 1, -1)
        self.full = np.zeros((int(common.sum()), len(self.toxic)))
        often = common[terms]
        self.full[self.places[terms[often]], rows[often]] = weights[often]
        order = np.flatnonzero(~often)[np.argsort(terms[~often], kind="stable")]
        self.rows, self.weights = rows[order], weights[order]
        self.starts = np.concatenate([[0], np.cumsum(np.where(common, 0, with_term))])
        wordless = np.bincount(rows, minlength=len(self.toxic)) == 0
        yes, no = self.votes[wordless & (self.toxic == 1)].sum(), self.votes[wordless & (self.toxic == 0)].sum()
        self.without_terms = float(yes / (yes + no + 1))

    def weigh(self, texts: np.ndarray, terms: np.ndarray, counts: np.ndarray, n: int) -> np.ndarray:
        """Weights that give each of ``n`` texts a vector of length one."""
        weights = (1 + np.log(counts)) * self.term_weights[terms]
        return weights / np.sqrt(np.bincount(texts, weights**2, n))[texts]

    def cosines(self, texts: np.ndarray, terms: np.ndarray, counts: np.ndarray, n: int) -> np.ndarray:
        """The cosine of each of ``n`` texts with every example."""
        weights, places = self.weigh(texts, terms, counts, n), self.places[terms]
        often = places >= 0
        vectors = np.zeros((n, len(self.full)))
        vectors[texts[often], places[often]] = weights[often]
        found = vectors @ self.full
        texts, terms, weights = texts[~often], terms[~often], weights[~often]
        starts, sizes = self.starts[terms], self.starts[terms + 1] - self.starts[terms]
        # Text by text, since short arrays stay in the processor's cache.
        for own, (a, b) in zip(found, itertools.pairwise(np.searchsorted(texts, np.arange(n + 1))), strict=True):
            size = sizes[a:b]
            at = np.repeat(starts[a:b] - np.cumsum(size) + size, size)
            at += np.arange(len(at))
            own += np.bincount(self.rows.take(at), np.repeat(weights[a:b], size) * self.weights.take(at), len(own))
        return found

    def nearest(self, texts: np.ndarray, terms: np.ndarray, counts: np.ndarray, n: int, own: np.ndarray,
                k: int = NEIGHBOURS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows and cosines of the ``k`` most similar examples of each text; ties go to the smaller row.

        ``own`` has the row of each text that is an example itself, else -1. It is not its own neighbour.
        """
        cosines = self.cosines(texts, terms, counts, n)
        cosines[own >= 0, own[own >= 0]] = 0
        k = min(k, len(self.toxic))
        least = np.partition(cosines, -k, axis=1)[:, -k] if k else np.zeros(n)
        for every, low in zip(cosines, least, strict=True):
            rows = np.flatnonzero((every >= low - 1e-9) & (every > 0))
            found = every[rows].round(9)
            best = np.lexsort((rows, -found))[:k]
            yield rows[best], found[best]

    def score(self, rows: np.ndarray, cosines: np.ndarray) -> float:
        """The chance of being toxic of a text with these neighbours."""
        votes = cosines**3 * self.votes[rows]
        return float(votes @ self.toxic[rows] / votes.sum()) if votes.sum() > 0 else self.without_terms


def score(docs: DataFrame, labels: DataFrame, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``held_out``, ``score``, ``predicted``, ``evidence`` and ``closest``.

    ``labels`` has (doc_id, toxic); rows without either value, and held-out rows, teach nothing.
    Only the whole text decides a score; an example is compared with the other examples, so that its
    own label has no part in it. A text that shares no word with any example, such as an
    empty or null one, gets the share of toxic examples among those without words. ``evidence``
    lists the neighbours that voted, nearest first: doc_id, toxic and cosine over the words that
    examples have. ``closest`` is the first of these cosines. Without toxic examples every score
    is 0. Columns of these names are replaced; ``text`` is returned unless ``keep_text`` is off.
    """
    docs = docs.drop("held_out", "score", "predicted", "evidence", "closest")
    known = labels.where("toxic is not null and doc_id is not null").where(~held_out()).select(
        "doc_id", F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["doc_id"])
    totals = dict(known.groupBy("toxic").count().collect())
    distinct, sample = stored(_without_copies(docs, known), "labelled"), None
    for toxic, bound in ((1, TOXIC_EXAMPLES), (0, OTHER_EXAMPLES)):
        part = distinct.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(bound)
        sample = part if sample is None else sample.union(part)
    examples = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    examples = stored(examples.groupBy("doc_id", "toxic").agg(F.min("text").alias("text")), "examples")
    terms = _terms(examples)
    frequency, total = _frequencies(docs, terms)
    learnt = _counted(examples, terms).orderBy("doc_id").toArrow()
    ids, toxic = learnt["doc_id"].to_numpy(), learnt["toxic"].to_numpy()
    yes = int(toxic.sum())
    weights = totals.get(0, 0) / max(len(toxic) - yes, 1), totals.get(1, 0) / max(yes, 1)
    found = learnt["terms"].combine_chunks()
    sizes = pc.list_value_length(found).to_numpy()
    index = Examples(np.repeat(np.arange(len(ids)), sizes), found.flatten().to_numpy(),
                     learnt["counts"].combine_chunks().flatten().to_numpy(), toxic, np.log((2 + total) / (1 + frequency)), weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _TermIds(terms)
        for whole in batches:
            for at in range(0, whole.num_rows, _DOCS_AT_ONCE):
                batch = whole.slice(at, _DOCS_AT_ONCE)
                counted = known.count(batch.column(batch.schema.get_field_index("text")))
                own_ids = batch.column(batch.schema.get_field_index("doc_id")).fill_null(-1).to_numpy()
                own = np.minimum(np.searchsorted(ids, own_ids), len(ids) - 1)
                own = np.where(ids[own] == own_ids, own, -1) if len(ids) else np.full(len(own_ids), -1)
                neighbours = list(index.nearest(*counted, batch.num_rows, own))
                scores = [index.score(*n) for n in neighbours]
                closest = [float(cosines[0]) if len(cosines) else 0.0 for _, cosines in neighbours]
                rows, cosines = (np.concatenate(c) for c in zip(*neighbours, strict=True))
                votes = pa.StructArray.from_arrays(
                    [pa.array(ids[rows]), pa.array(toxic[rows], pa.int32()), pa.array(cosines, pa.float64())],
                    names=["doc_id", "toxic", "cosine"])
                ends = np.cumsum([0, *(len(n[0]) for n in neighbours)])
                evidence = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), votes)
                kept = batch if keep_text else batch.drop_columns(["text"])
                yield pa.RecordBatch.from_arrays(
                    [*kept.columns, pa.array(scores, pa.float64()), evidence, pa.array(closest, pa.float64())],
                    names=[*kept.schema.names, "score", "evidence", "closest"],
                )

    schema = widened((docs if keep_text else docs.drop("text")).schema,
                     "score double, evidence array<struct<doc_id: long, toxic: int, cosine: double>>, closest double")
    return docs.mapInArrow(run, schema).withColumns({
        "held_out": held_out(), "predicted": (F.col("score") >= THRESHOLD).cast("int"),
    })
