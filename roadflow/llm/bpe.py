"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

Merging pairs gives every prefix of a word exactly one encoding, so one token is the last of
that encoding. An automaton over the vocabulary lists the tokens that end at each position;
the right one is that which is compatible with the last token of the prefix before it: no
merge across their border would have come first. Following these tokens back from the end of
the word gives its ids, in time that grows with the word's length alone.

Vocabulary files are those of the ``tokenizers`` library (BPE model). Its own normalizer and
pre-tokenizer split texts with characters beyond the Latin blocks; the common case goes by an
equal pattern that is much faster.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from roadflow.llm.tables import widened

#: Stands for the end-of-word suffix, as one character that no token holds.
_END = "\ue000"
_BEYOND_LATIN = re.compile(r"[^\t\n\r\x20-\x7e¡-ɏ–-…]")
_CACHED_WORDS, _CACHED_LENGTH, _CACHED_PAIRS = 150_000, 40, 1 << 18
_BATCH_CHARS = 1 << 20


class Vocabulary:
    """Tokens of one file, the merges that make them, and the automaton that finds them."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        self.suffix = model["model"].get("end_of_word_suffix") or ""
        vocab = model["model"]["vocab"]
        self.tokens = {i: t for t, i in vocab.items()} | {t["id"]: t["content"] for t in model["added_tokens"]}
        self.added = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.merges: dict[int, dict[int, int]] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(model["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges.setdefault(vocab[left], {})[vocab[right]] = rank
            self.parts[vocab[left + right]] = vocab[left], vocab[right], rank
        self.automaton = ahocorasick.Automaton()
        for token, i in vocab.items():
            text = self.marked(token)
            self.automaton.add_word(text, (len(text), i))
        self.automaton.make_automaton()
        self.firsts, self.lasts = ({i: self._edge(i, side) for i in vocab.values()} for side in (0, 1))
        self.compatible = lru_cache(_CACHED_PAIRS)(self._compatible)

    def marked(self, token: str) -> str:
        return token.removesuffix(self.suffix) + _END if self.suffix and token.endswith(self.suffix) else token

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """Tokens that stood at one edge while ``token`` was merged, each with the rank that ended it."""
        edge = [(token, float("inf"))]
        while token in self.parts:
            *halves, until = self.parts[token]
            token = halves[side]
            edge.append((token, until))
        return edge

    def _compatible(self, left: int, right: int) -> bool:
        """Whether no merge joins the two tokens before their own merges are done.

        Of equal pairs the leftmost merges first: across the border before one inside ``right``,
        but after one inside ``left``.
        """
        firsts = self.firsts[right]
        for a, a_until in self.lasts[left]:
            if a in self.merges:
                ranks = self.merges[a]
                for b, b_until in firsts:
                    if b in ranks and ranks[b] < a_until and ranks[b] <= b_until:
                        return False
        return True

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word in the byte alphabet; characters outside the vocabulary are left out."""
        text = word + _END if self.suffix else word
        last: list[tuple[int, int] | None] = [None] * (len(text) + 1)
        for end, (length, token) in self.automaton.iter(text):
            start = end + 1 - length
            if last[end + 1] is None and (
                start == 0 or last[start] is not None and self.compatible(last[start][1], token)
            ):
                last[end + 1] = start, token
        ids, at = [], len(text)
        while at:
            at, token = last[at]
            ids.append(token)
        return ids[::-1]


@lru_cache(4)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class Encoder(dict):
    """Encodes whole texts; as a dict it keeps the ids, as bytes, of what stands between white space.

    When it is full it starts afresh, but entries of the previous fill are still found and
    carried over, so that common words stay.
    """

    def __init__(self, path: str):
        self.vocabulary = vocabulary(path)
        self.library = Tokenizer.from_file(path)
        self.words = regex.compile(r"'(?:s|t|re|ve|m|ll|d)|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.vocabulary.added)) + ")")
        self.alphabet = byte_alphabet()
        self.previous: dict[str, bytes] = {}

    def _ids(self, word: str) -> bytes:
        return array("i", self.vocabulary.encode_word(word)).tobytes()

    def __missing__(self, chunk: str) -> bytes:
        ids = self.previous.get(chunk)
        if ids is None:
            words = self.words.findall(chunk)
            if len(words) == 1:
                ids = self._ids("".join(map(self.alphabet.__getitem__, chunk.encode())))
            else:
                ids = b"".join([self[word] for word in words])
        if len(chunk) <= _CACHED_LENGTH:
            if len(self) >= _CACHED_WORDS:
                self.previous = dict(self)
                self.clear()
            self[chunk] = ids
        return ids

    def _plain(self, text: str) -> bytes:
        if _BEYOND_LATIN.search(text):
            text = self.library.normalizer.normalize_str(text)
            return b"".join(self._ids(word) for word, _ in self.library.pre_tokenizer.pre_tokenize_str(text))
        return b"".join([self[chunk] for chunk in text.lower().split()])

    def encode(self, text: str) -> bytes:
        """Ids as 32-bit integers. Special tokens spelled out in the text become their ids."""
        if "<|" not in text:
            return self._plain(text)
        parts = self.special.split(text)
        added = self.vocabulary.added
        return b"".join(
            np.int32(added[part]).tobytes() if i % 2 else self._plain(part) for i, part in enumerate(parts) if part
        )


@lru_cache(4)
def encoder(path: str) -> Encoder:
    return Encoder(path)


def _with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, values], names=[*batch.schema.names, name])


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``docs`` with ``ids``: the tokens of the whole ``text``, none where it is null or empty.

    The file's text rules must be lower case, white space dropped and words marked at their
    end. A column named ``ids`` is replaced.
    """
    docs = docs.drop("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text = encoder(tokenizer_file).encode
        for batch in batches:
            texts, at = batch.column(batch.schema.get_field_index("text")), 0
            while at < len(texts):
                parts, chars = [], 0
                while at + len(parts) < len(texts) and chars < _BATCH_CHARS:
                    text = texts[at + len(parts)].as_py() or ""
                    parts.append(encode_text(text))
                    chars += len(text)
                bounds = np.cumsum([0, *map(len, parts)]) // 4
                ids = pa.ListArray.from_arrays(
                    pa.array(bounds, pa.int32()), pa.array(np.frombuffer(b"".join(parts), np.int32))
                )
                yield _with_column(batch.slice(at, len(parts)), "ids", ids)
                at += len(parts)

    return docs.mapInArrow(run, widened(docs.schema, "ids array<int>"))


def decode(tokens: DataFrame, tokenizer_file: str) -> DataFrame:
    """``tokens`` with ``decoded``: the tokens of ``ids``, special ones too, with a space between.

    A column named ``decoded`` is replaced; null ids give an empty text.
    """
    tokens = tokens.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = vocabulary(tokenizer_file).tokens
        table = pa.array([names.get(i, "") for i in range(max(names) + 1)], pa.string())
        for batch in batches:
            ids = batch.column(batch.schema.get_field_index("ids"))
            bounds = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())])
            words = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), table.take(ids.flatten()))
            yield _with_column(batch, "decoded", pc.binary_join(words, " "))

    return tokens.mapInArrow(run, widened(tokens.schema, "decoded string"))
