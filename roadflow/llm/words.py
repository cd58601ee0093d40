"""Hashes of the words of many texts at once, with numpy.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. Texts are read as UTF-8 bytes, in which these six characters never occur
inside another character.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True

#: Odd multipliers: of a byte within its word, and of a word within a sequence of words.
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93

#: Texts are hashed together up to so many bytes, which bounds the memory of a task.
_BLOCK_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words(NamedTuple):
    """Word hashes of consecutive texts: text ``i`` has ``hashes[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    hashes: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that their order looks random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BYTE_BASE))


class _Powers:
    """Powers of an odd base modulo 2**64 and of its inverse, as far as asked for."""

    def __init__(self, base: int):
        self._bases = base, pow(base, -1, 1 << 64)
        self._tables = [np.ones(1, np.uint64)] * 2

    def __call__(self, n: int) -> list[np.ndarray]:
        if len(self._tables[0]) < n:
            factors = np.array(self._bases, np.uint64)[:, None].repeat(n, axis=1)
            factors[:, 0] = 1
            self._tables = list(np.cumprod(factors, axis=1))
        return self._tables


_byte_powers, _word_powers = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


def _spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-end position of every word."""
    inside = np.concatenate([[False], ~_SPACES[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def hash_spans(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A hash of the bytes from each ``first`` up to its ``last``."""
    powers, inverse = _byte_powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[: len(data)], out=sums[1:])
    return mix((sums[last] - sums[first]) * inverse[first])


def _long_text(data: np.ndarray) -> np.ndarray:
    """Word hashes of one text, in blocks that end at white space."""
    parts, at = [], 0
    while at < len(data):
        end = min(at + _BLOCK_BYTES, len(data))
        while end < len(data) and not len(gap := np.flatnonzero(_SPACES[data[end : end + _BLOCK_BYTES]])):
            end = min(end + _BLOCK_BYTES, len(data))
        if end < len(data):
            end += int(gap[0])
        block = data[at:end]
        parts.append(hash_spans(block, *_spans(block)))
        at = end
    return np.concatenate(parts)


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (index of the first text, bounds, bytes) for blocks of consecutive texts.

    Text ``i`` of a block is ``bytes[bounds[i]:bounds[i + 1]]``; a null text is empty. A block
    holds about a megabyte, or one text that is longer.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + _BLOCK_BYTES, "right")) - 1)
        yield at, offsets[at : end + 1] - offsets[at], data[offsets[at] : offsets[end]]
        at = end


def hash_words(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, Words]]:
    """Yield (index of the first text, its and the next texts' words) until all texts are read.

    A null text has no words. ``lower`` reads A-Z as a-z.
    """
    for at, bounds, block in text_blocks(texts):
        yield at, block_words(bounds, _LOWER[block] if lower else block)


def block_words(bounds: np.ndarray, block: np.ndarray) -> Words:
    """The words of one block of ``text_blocks``."""
    if len(bounds) == 2:
        hashes = _long_text(block) if len(block) else np.zeros(0, np.uint64)
        return Words(np.array([0, len(hashes)]), hashes)
    # A space between texts keeps the last word of one from joining the first of the next.
    gapped = np.insert(block, bounds[1:-1], 32)
    first, last = _spans(gapped)
    starts = np.searchsorted(first, bounds + np.arange(len(bounds)))
    starts[-1] = len(first)
    return Words(starts, hash_spans(gapped, first, last))


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` consecutive words, at the position of its first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    powers, inverse = _word_powers(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers[: len(hashes)], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * inverse[:n])
