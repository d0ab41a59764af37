"""Whole columns of text as numpy arrays: words, word hashes and word windows without a Python loop per word.

An Arrow string column is one buffer of UTF-8 bytes plus the position where each text starts. Words are runs of
bytes other than the six ASCII spaces (space, tab, line feed, vertical tab, form feed, carriage return), so a
word never splits a multi-byte character. Every word gets a 64-bit hash of its bytes; equal words have equal
hashes, and different words share one with a probability of about 2^-56.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in slices of about this many bytes, so the arrays of a slice stay small.
SLICE_BYTES = 1 << 21
SMALL_SLICE = 1 << 19  # for steps that make many arrays of a slice, or keep some

SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_STEP = 0x5851F42D4C957F2D  # 5 modulo 8: its powers repeat as late as possible modulo 2^64


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one-to-one, so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)
    if lower:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[_IS_SPACE] = 0
    return values


_EXACT, _LOWER = _byte_values(False), _byte_values(True)


class _Powers:
    """Powers of the hash step and of its inverse, extended as longer slices come."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = 1 << n.bit_length()
            inverse = pow(_STEP, -1, 1 << 64)
            for name, base in (("up", _STEP), ("down", inverse)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up, cls.down


@dataclass
class Words:
    """The words of some texts, in order.

    ``data`` holds the bytes of all texts and ``bounds`` where each text starts (and, last, the end). ``starts`` is
    the first byte of each word, ``hashes`` its hash, and ``first[i]:first[i + 1]`` are the words of text ``i``.
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def texts(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def ends(self) -> np.ndarray:
        """One past the last byte of each word."""
        inside = ~_IS_SPACE[self.data]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        cut = self.bounds[1:-1]
        cut = cut[(cut > 0) & (cut < len(self.data))]
        last[cut - 1] |= inside[cut - 1]
        return np.flatnonzero(last) + 1


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the start of each text in them; null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def translated(texts: pa.Array | pa.ChunkedArray, table: np.ndarray) -> pa.Array:
    """The texts with every byte replaced by its entry in a table, which must leave non-ASCII bytes as they are."""
    data, bounds = text_bytes(texts)
    buffers = [None, pa.py_buffer(np.ascontiguousarray(bounds)), pa.py_buffer(table[data])]
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, buffers)


def hash_spans(data: np.ndarray, starts: np.ndarray, lower: bool = False) -> np.ndarray:
    """A hash of the bytes from each start to the next one, spaces left out."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _Powers.of(len(data))
    values = (_LOWER if lower else _EXACT)[data]
    values *= up[: len(data)]
    return mix(np.add.reduceat(values, starts) * down[starts])


def split_words(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
    """Split texts into words; with ``lower``, words that differ only in the case of A-Z have equal hashes."""
    data, bounds = text_bytes(texts)
    inside = ~_IS_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cut = bounds[:-1][bounds[:-1] < len(data)]
    begins[cut] |= inside[cut]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, bounds)
    return Words(data, bounds, starts, hash_spans(data, starts, lower), first)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` words from each word on; the last ``size - 1`` words begin no window."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:n].copy()
    for k in range(1, size):
        total *= np.uint64(_STEP)
        total += hashes[k : k + n]
    return mix(total)


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``size`` bytes; a longer text is a run of its own."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths)
    start = 0
    while start < len(batch):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(start, stop - start)
        start = stop
