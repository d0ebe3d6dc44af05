"""Passages of benchmark items inside documents, also slightly altered ones.

An item of ``m`` characters that occurs with at most ``k`` edits shares at least
``m + 1 - q - k * q`` runs of ``q`` characters (q-grams) with the document, and these lie on
at most ``k + 1`` neighbouring diagonals (document position minus item position). Shared
q-grams are counted in overlapping bands of diagonals; bands that reach the bound are
verified by a banded alignment.

Texts are compared in lower case by their letters and digits alone, as UTF-8 bytes, so case,
punctuation and layout cost no edits.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.llm.bpe import gather
from gavel.llm.words import slices

Q = 8
BLOCK_BYTES = 2 << 20
TABLE_BITS = 19
MATCH = "struct<item_id: bigint, start: bigint, end: bigint, edits: int>"

# Letters and digits of ASCII, and every byte of other characters.
_KEPT = np.array([chr(b).isalnum() or b >= 0x80 for b in range(256)])


def _grams(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number."""
    out = data.astype(np.uint64)
    for step in (1, 2, 4):
        out = out[:-step] | (out[step:] << np.uint64(8 * step)) if len(out) > step else out[:0]
    return out


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)


class Items:
    """A block of benchmark items, indexed by their q-grams."""

    def __init__(self, ids: list, texts: list[str], edit_rate: float):
        column = pc.utf8_lower(pa.array(texts, pa.string()))
        kept = [(i, np.frombuffer(t.as_py().encode(), np.uint8)) for i, t in zip(ids, column) if t.is_valid]
        kept = [(i, t[_KEPT[t]]) for i, t in kept]
        kept = [(i, t) for i, t in kept if len(t) >= Q]
        self.ids, self.texts = [i for i, _ in kept], [t for _, t in kept]
        length = np.array([len(t) for t in self.texts], np.int64)
        self.edits = np.minimum((length * edit_rate).astype(np.int64), (length - Q) // Q)
        self.bound = length + 1 - Q - self.edits * Q
        grams = [_grams(t) for t in self.texts]
        every = np.concatenate([*grams, np.zeros(0, np.uint64)])
        order = np.argsort(every, kind="stable")
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([*(np.arange(len(g)) for g in grams), np.zeros(0, np.int64)])[order]
        self.grams, counts = np.unique(every, return_counts=True)
        self.offsets = np.concatenate([[0], np.cumsum(counts)])
        self.table = np.zeros(1 << TABLE_BITS, bool)
        self.table[_slot(self.grams)] = True

    def candidates(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Rows (text, item, band) whose shared q-grams reach the item's bound; a band has two strips of diagonals."""
        grams = _grams(data)
        at = np.flatnonzero(self.table[_slot(grams)])
        index = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        same = self.grams[index] == grams[at]
        at, index = at[same], index[same]
        text = np.searchsorted(offsets, at, side="right") - 1
        whole = at + Q <= offsets[text + 1]
        at, index, text = at[whole], index[whole], text[whole]
        found, ends = gather(np.arange(len(self.item)), self.offsets, index)
        times = np.diff(np.concatenate([[0], ends]))
        item = self.item[found]
        diagonal = np.repeat(at - offsets[text], times) - self.place[found]
        strip = diagonal // (self.edits[item] + 1)
        keys = np.stack([np.repeat(text, times), item, strip])
        order = np.lexsort(keys[::-1])
        keys = keys[:, order]
        first = np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)])) if keys.shape[1] else np.zeros(0, np.int64)
        keys, count = keys[:, first], np.diff(np.append(first, keys.shape[1]))
        # A strip and the next one; a strip alone counts with an empty neighbour.
        beside = np.zeros(len(count), bool)
        beside[:-1] = (keys[:2, 1:] == keys[:2, :-1]).all(axis=0) & (keys[2, 1:] == keys[2, :-1] + 1)
        total = count + np.where(beside, np.append(count[1:], 0), 0)
        bound = self.bound[keys[1]]
        # Edits near an end of the item can leave the strip below without a shared q-gram.
        below = np.ones(len(count), bool)
        below[1:] = ~beside[:-1]
        lower = keys[:, below & (count >= bound)] - np.array([[0], [0], [1]])
        return np.concatenate([keys[:, total >= bound], lower], axis=1).T

    def align(self, text: np.ndarray, item: int, strip: int) -> tuple[int, int, int] | None:
        """(edits, start, end) of the best occurrence within a band, or None beyond the item's edits."""
        pattern, most = self.texts[item], int(self.edits[item])
        low, width = strip * (most + 1), 2 * (most + 1)
        there = text[max(0, low): low + width + len(pattern) - 1].tobytes().find(pattern.tobytes())
        if there >= 0:
            return 0, max(0, low) + there, max(0, low) + there + len(pattern)
        # A state is edits * step + the diagonal on which the occurrence began.
        step, index = 1 << 40, np.arange(width)
        padded = np.zeros(len(pattern) + width, np.uint8)
        a, b = max(0, low), min(len(text), low + len(padded))
        if a >= b:
            return None
        padded[a - low: b - low] = text[a:b]
        state = index.copy()
        for k, byte in enumerate(pattern):
            next_ = state + np.where(padded[k: k + width] == byte, 0, step)
            next_[:-1] = np.minimum(next_[:-1], state[1:] + step)
            state = np.minimum.accumulate(next_ - index * step) + index * step
        best = int(np.argmin(state // step))
        edits, began = divmod(int(state[best]), step)
        start, end = max(0, low + began), min(len(text), low + best + len(pattern))
        return (edits, start, end) if edits <= most and start < end else None


def _matches(items: Items, column: pa.Array) -> Iterator[list[dict]]:
    for part in slices(pc.utf8_lower(column)):
        kept = _KEPT[part.data]
        places = np.flatnonzero(kept)
        offsets = np.searchsorted(places, part.offsets)
        data = part.data[places]
        found: list[list[dict]] = [[] for _ in range(len(part))]
        for text, item, strip in items.candidates(data, offsets).tolist() if len(items.ids) else []:
            hit = items.align(data[offsets[text]: offsets[text + 1]], item, strip)
            if hit is None:
                continue
            edits, start, end = hit
            whole = part.data[part.offsets[text]: part.offsets[text + 1]]
            letters = np.cumsum((whole & 0xC0) != 0x80)
            at = places[offsets[text] + start], places[offsets[text] + end - 1]
            first, last = (int(letters[p - part.offsets[text]]) for p in at)
            found[text].append({"item_id": items.ids[item], "start": first - 1, "end": last, "edits": edits})
        for rows in found:
            rows.sort(key=lambda r: (r["edits"], r["start"]))
            kept_rows: list[dict] = []
            for row in rows:
                if not any(k["item_id"] == row["item_id"] and k["start"] < row["end"] and row["start"] < k["end"] for k in kept_rows):
                    kept_rows.append(row)
            yield sorted(kept_rows, key=lambda r: (r["start"], r["end"]))


def _column(ids: list, texts: list[str], edit_rate: float, text: Column) -> Column:
    shared = Items(ids, texts, edit_rate)

    @F.arrow_udf(f"array<{MATCH}>")
    def matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int32())]))
        for batch in batches:
            yield pa.array(list(_matches(shared, batch)), kind)

    return matches(text)


def with_benchmark_matches(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", into: str = "benchmark_matches",
                           item_id: str = "item_id", item_text: str = "text", edit_rate: float = 0.1,
                           block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with the column ``into``: which benchmark items each text contains, where, and with how many edits.

    ``start`` and ``end`` are character positions in the text. An item is found if it occurs
    whole, with at most ``edit_rate`` times its length in edits, counted in letters and digits; items
    of fewer than 40 may have one edit less, as no more leave a shared run of eight. The benchmark is read in
    blocks of bounded size, each sent to the executors and held against all documents.

    NULL and empty texts contain nothing. Items that are NULL or have fewer than eight letters
    and digits are too short to tell from ordinary text and match nothing; repeated items are
    each reported. A column of ``docs`` that is already called ``into`` is replaced.
    """
    blocks, ids, texts, size = [], [], [], 0
    text = F.col(f"`{text_col}`")
    for row in benchmark.select(F.col(f"`{item_id}`").cast("bigint"), F.col(f"`{item_text}`")).where(F.col(f"`{item_text}`").isNotNull()).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1])
        if size >= block_bytes:
            blocks.append(_column(ids, texts, edit_rate, text))
            ids, texts, size = [], [], 0
    if texts or not blocks:
        blocks.append(_column(ids, texts, edit_rate, text))
    return docs.withColumn(into, blocks[0] if len(blocks) == 1 else F.concat(*blocks))
