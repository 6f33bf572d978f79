"""Words, shingles and windows of whole Arrow batches of texts, as numpy arrays.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.  Null
texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20  # texts are worked on in pieces of about this size, so that memory follows one long text at most
WORD_BYTES = 1 << 17  # less where words are hashed, which takes about 60 bytes of memory for each byte of text

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

_UNCHANGED = np.arange(256, dtype=np.uint8)
_LOWER = _UNCHANGED.copy()
_LOWER[ord("A") : ord("Z") + 1] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(name: str, factor: np.uint64, n: int) -> np.ndarray:
    if len(_powers[name]) < n:
        steps = np.full(n, factor, np.uint64)
        steps[0] = 1
        _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers[name][:n]


class Words(NamedTuple):
    """The words of some texts: their hashes and byte spans in ``data``, and the first word of each text (one more)."""

    hashes: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    first: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    stems: np.ndarray | None = None  # hashes of the words' first bytes


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text starts in it (one entry more than texts)."""
    texts = pc.fill_null(texts, "")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def pieces(texts: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a batch into slices of about ``size`` bytes, never inside a text; yields (index of the first text, slice)."""
    if not len(texts):
        return
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    part = (np.cumsum(sizes) - sizes) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield a, texts.slice(a, b - a)


def words_of(texts: pa.Array, separators: np.ndarray = SPACES, lower: bool = False, stem: int = 0) -> Words:
    """Find and hash all words of a slice of texts.

    ``separators`` marks the byte values that end a word; ``lower`` hashes A-Z as a-z; ``stem`` also hashes the first
    so many bytes of each word.  A word's hash is a polynomial
    over its bytes modulo 2**64, taken from running sums, so that no word is handled on its own.
    """
    data, offsets = utf8(texts)
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(offsets), np.int64), data, offsets,
                     np.zeros(0, np.uint64))
    inside = ~separators[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < n)]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, stops = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    values = _BYTE_VALUES[_LOWER] if lower else _BYTE_VALUES
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values[data] * _power("up", _BASE, n), out=sums[1:])
    back = _power("down", _INVERSE, n)[starts]
    hashes = mix((sums[stops] - sums[starts]) * back)
    stems = mix((sums[np.minimum(stops, starts + stem)] - sums[starts]) * back + _BASE) if stem else None
    return Words(hashes, starts, stops, np.searchsorted(starts, offsets), data, offsets, stems)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` consecutive word hashes; entry i covers words i to i + width - 1."""
    n = len(words) - width + 1
    if n <= 0 or not width:
        return np.zeros(0, np.uint64)
    h = np.full(n, width, np.uint64)
    for k in range(width):
        h = h * _BASE + words[k : k + n]
    return mix(h)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's set of distinct ``width``-word shingles, lower-cased, as a sorted array of hashes.

    A text with fewer words has one shingle, its whole sequence; a text without words has none.
    """
    for _, piece in pieces(texts, WORD_BYTES):
        words = words_of(piece, lower=True)
        windows = window_hashes(words.hashes, width)
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            if b - a >= width:
                own = np.sort(windows[a : b - width + 1])
                yield own[np.concatenate([[True], own[1:] != own[:-1]])]
            else:
                yield window_hashes(words.hashes[a:b], b - a)
