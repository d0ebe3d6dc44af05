"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Words are found and hashed for a whole Arrow
column slice together, so Python never loops over words. Two words (or word
sequences) are taken as equal if their 64-bit hashes are.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
STRETCH_BYTES = 256 << 10
MANY = np.uint64(0xFFFFFFFFFFFFFFFF)

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_IS_ASCII_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
_BASE = 0x9E3779B97F4A7C15 | 1
_UNBASE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... (n values, modulo 2**64)."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        # Each worker keeps its own table, so it is no larger than the texts ask for.
        steps = np.full(max(n * 5 // 4, STRETCH_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = known = np.multiply.accumulate(steps)
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each byte range [start, end) of ``data``; equal bytes, equal hash."""
    n = len(data)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power(_BASE, n), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_UNBASE, n + 1)[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Texts:
    """A slice of a text column: all its bytes, and where each text begins.

    ``data[offsets[i]:offsets[i + 1]]`` is text ``i``; a NULL text is empty.
    """

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def slices(column: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """The column in slices of whole texts, about ``slice_bytes`` each (one text may be longer)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + slice_bytes, side="right")) - 1)
        yield Texts(at, data[offsets[at]: offsets[end]], offsets[at: end + 1] - offsets[at])
        at = end


def stretches(column: pa.Array | pa.ChunkedArray, size: int = STRETCH_BYTES) -> Iterator[tuple[np.ndarray, Texts]]:
    """The column in slices of about ``size`` bytes, in which a longer text comes in several pieces.

    Yields the row of each piece with the pieces. A text is only cut before a single blank
    between two ASCII letters; one without such a place stays whole.
    """
    for part in slices(column, size):
        data, at = part.data, 0
        if len(data) <= 2 * size:
            yield part.first_row + np.arange(len(part)), part
            continue
        while at < len(data):
            end, found = at + size, np.zeros(0, np.int64)
            while end < len(data) and not len(found):
                near = data[end - 1: end + size + 1]
                letter = _IS_ASCII_LETTER[near]
                found = np.flatnonzero(letter[:-2] & (near[1:-1] == 0x20) & letter[2:])
                end += int(found[0]) if len(found) else size
            end = min(end, len(data))
            yield np.array([part.first_row]), Texts(part.first_row, data[at:end], np.array([0, end - at]))
            at = end


@dataclass
class Words:
    """Words of a slice in reading order: byte range, text number, and hash."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    """Words of text ``i`` are ``first[i]`` to ``first[i + 1]``."""

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``n`` words that begin at each word, and whether they lie in one text."""
        count = len(self.hashes)
        if count < n:
            return np.zeros(count, np.uint64), np.zeros(count, bool)
        out = np.zeros(count, np.uint64)
        whole = np.zeros(count, bool)
        size = count - n + 1
        total = np.zeros(size, np.uint64)
        for k in range(n):
            total = total * np.uint64(_BASE) + self.hashes[k: k + size]
        out[:size] = mix(total)
        whole[:size] = self.text[:size] == self.text[n - 1:]
        return out, whole


def words(texts: Texts) -> Words:
    data, offsets = texts.data, texts.offsets
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~_IS_SPACE[data]
    edges = np.diff(inside)
    opens, closes = edges == 1, edges == -1
    # A word ends where its text does, even if the next text begins at once.
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    joined = inner[(inside[inner] == 1) & (inside[inner + 1] == 1)]
    opens[joined] = True
    closes[joined] = True
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    first = np.searchsorted(starts, offsets)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(texts, starts, ends, text, range_hashes(data, starts, ends), first)
