"""Byte-level byte-pair encoding and decoding.

A text is split into words. A word's bytes start as parts of their own; the neighbours whose
joint bytes have the lowest rank merge until none have a rank. Tasks merge many new words at
once, one pair of each word at a time, and look up the tokens of words that they met before.

Rank files hold one token a line: its bytes in base64, then its rank, which is its id.
"""

from __future__ import annotations

import base64
import itertools
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Contractions, letters, digits and signs, each with a space before it, and white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Longer words are merged by the library, since the time for ours grows with the square of the length.
MERGED_BYTES = 1000

_NO_RANK = np.iinfo(np.int64).max

#: Characters of the texts that are encoded together, and of the words whose tokens a task keeps.
_BLOCK_CHARS, _CACHED_CHARS = 1 << 20, 3 << 20

#: Words that are merged together, and rows that are decoded together.
_WORDS_AT_ONCE, _ROWS_AT_ONCE = 1 << 13, 1 << 8


@lru_cache(4)
def _ranks(rank_file: str) -> dict[bytes, int]:
    with open(rank_file, "rb") as file:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}


class _Merges:
    """The merges of a rank file, for many words at once."""

    def __init__(self, rank_file: str):
        self.ranks = ranks = _ranks(rank_file)
        self.library = tiktoken.Encoding("whole words", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)])
        pairs = sorted((ranks[piece[:cut]] << 32 | ranks[piece[cut:]], rank) for piece, rank in ranks.items()
                       for cut in range(1, len(piece)) if piece[:cut] in ranks and piece[cut:] in ranks)
        self.pairs, self.made = np.array([*pairs, (_NO_RANK, _NO_RANK)]).T.copy()

    def joint(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each two tokens' joint bytes."""
        pairs = left << 32 | right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.made[at], _NO_RANK)

    def __call__(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as 32-bit integers."""
        raw = [word.encode() for word in words]
        ids = [None if rank is None else np.int32(rank).tobytes() for rank in map(self.ranks.get, raw)]
        for i, word in enumerate(raw):
            if len(word) > MERGED_BYTES and ids[i] is None:
                ids[i] = np.array(self.library.encode_ordinary(words[i]), np.int32).tobytes()
        rest = [i for i, found in enumerate(ids) if found is None]
        for at in range(0, len(rest), _WORDS_AT_ONCE):
            some = rest[at : at + _WORDS_AT_ONCE]
            for i, found in zip(some, self._merged([raw[i] for i in some]), strict=True):
                ids[i] = found
        return ids

    def _merged(self, words: list[bytes]) -> Iterator[bytes]:
        tokens = self.bytes[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), [len(word) for word in words])
        stays = np.ones(len(tokens), bool)
        # Of the words that are not done: the place of each part, and its joint rank with the next one.
        parts, ranks = np.arange(len(tokens)), np.full(len(tokens), _NO_RANK)
        changed = parts[:-1]
        while True:
            changed = changed[owner[parts[changed]] == owner[parts[changed + 1]]]
            ranks[changed] = self.joint(tokens[parts[changed]], tokens[parts[changed + 1]])
            if not len(parts):
                break
            of = owner[parts]
            starts = np.flatnonzero(np.concatenate([[True], of[1:] != of[:-1]]))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff([*starts, len(parts)]))
            open_ = lowest < _NO_RANK
            merge = np.flatnonzero((ranks == lowest) & open_)
            merge = merge[np.concatenate([[True], of[merge[1:]] != of[merge[:-1]]])[: len(merge)]]
            tokens[parts[merge]] = ranks[merge]
            stays[parts[merge + 1]] = False
            ranks[merge] = _NO_RANK
            open_[merge + 1] = False
            # A merged part has new joint ranks with both neighbours.
            places = np.cumsum(open_)[merge] - 1
            parts, ranks = parts[open_], ranks[open_]
            ranks[places] = _NO_RANK
            changed = np.concatenate([places - 1, places])
            changed = changed[(changed >= 0) & (changed < len(parts) - 1)]
        ends = np.cumsum(np.bincount(owner[stays], minlength=len(words))) * 4
        ids = tokens[stays].astype(np.int32).tobytes()
        return (ids[a:b] for a, b in itertools.pairwise([0, *ends.tolist()]))


def _blocks(texts: pa.Array) -> Iterator[list[str]]:
    """Consecutive texts of about a million characters together; a null text is empty."""
    block, chars = [], 0
    for text in texts:
        block.append(text.as_py() or "")
        chars += len(block[-1])
        if chars >= _BLOCK_CHARS:
            yield block
            block, chars = [], 0
    if block:
        yield block


def encode(docs: DataFrame, rank_file: str) -> DataFrame:
    """``docs`` with ``ids``: the tokens of the whole ``text``, none where it is null or empty.

    Special tokens spelled out in a text are ordinary text. Columns named ``ids`` are replaced;
    all others stay, whatever their names.
    """
    # Python's white space has four control characters more than Unicode's.
    pattern = SPLIT_PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")

    @F.arrow_udf("array<int>")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        find, merges, known = regex.compile(pattern).findall, _Merges(rank_file), {}
        for block in itertools.chain.from_iterable(map(_blocks, batches)):
            found = [find(text) for text in block]
            if sum(map(len, known)) > _CACHED_CHARS:
                known.clear()
            new = list(set().union(*found).difference(known))
            known.update(zip(new, merges(new), strict=True))
            ids = [b"".join(map(known.__getitem__, words)) for words in found]
            ends = np.cumsum([0, *map(len, ids)]) // 4
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    kept = [c for c in docs.columns if c.lower() != "ids"]
    return docs.select(*kept, tokens("text").alias("ids"))


def decode(tokens: DataFrame, rank_file: str) -> DataFrame:
    """``tokens`` with ``decoded``: the bytes of all ``ids``, joined; empty for null ids.

    A column named ``decoded`` is replaced. An unknown id is left out.
    """

    @F.arrow_udf("binary")
    def joined(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        by_id = {rank: piece for piece, rank in _ranks(rank_file).items()}
        # The last piece is empty and stands for unknown ids.
        pieces = pa.array([by_id.get(i, b"") for i in range(max(by_id) + 2)], pa.large_binary())
        for ids in (batch.slice(at, _ROWS_AT_ONCE) for batch in batches for at in range(0, len(batch), _ROWS_AT_ONCE)):
            found = pc.fill_null(ids.flatten(), -1).to_numpy()
            found = pieces.take(pa.array(np.where((found >= 0) & (found < len(pieces)), found, len(pieces) - 1)))
            ends = np.cumsum([0, *pc.binary_length(found).to_numpy()])
            rows = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_numpy()])
            yield pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(ids), [None, pa.py_buffer(ends[rows].astype(np.int64)), found.buffers()[2]]
            ).cast(pa.binary())

    return tokens.withColumn("decoded", joined("ids"))
