"""Removal of passages that already occurred earlier in the corpus.

A passage of ``window`` words that also starts earlier (in a document with a
smaller id, or earlier in the same document) is removed wherever it recurs.

1. Every window has one characteristic phrase: of its runs of eight words, the
   one with the smallest hash. Equal windows have equal characteristic phrases,
   and neighbouring windows mostly share theirs, so about a seventh of the
   words begin one. Counting them confirms which passages can recur at all.
2. Documents are dealt into shards of bounded size. Each shard compiles an
   Aho-Corasick automaton of just the recurring phrases that its own documents
   contain, and streams its documents through it to find every occurrence.
   The windows around those occurrences are reduced to one row for each
   distinct window and shard, and then to the first place in the corpus.
3. Each shard compares its windows with those first places and cuts the later
   ones.

Work and shuffled data grow in proportion to the corpus: no automaton sees
documents of other shards, and a passage shared by very many documents costs one
row for each shard. Only hashes travel between shards; two sequences of words are
taken as equal if their 64-bit hashes are.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel.llm.words import MANY, STRETCH_BYTES, Words, slices, words

PHRASE = 8
SHARD_BYTES = 8 << 20
LAST = np.iinfo(np.int64).max


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of each ``width`` neighbours, for every full stretch."""
    reach = 1
    while reach * 2 <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return pick(values[: len(values) - (width - reach)], values[width - reach:]) if width > reach else values


class _Windows:
    """Windows of a slice: the least phrase of each, where whole windows begin, and phrase hashes."""

    def __init__(self, w: Words, window: int):
        self.count = len(w.hashes)
        self.width = window - PHRASE + 1
        grams, whole = w.grams(PHRASE)
        self.grams = np.where(whole, grams, MANY)
        self.size = max(0, self.count - window + 1)
        self.begins = np.zeros(self.size, bool)
        if self.size:
            self.begins = w.text[: self.size] == w.text[window - 1:]
            self.least = _sliding(self.grams, self.width, np.minimum)[: self.size]

    def chosen(self) -> np.ndarray:
        """Word positions whose phrase is the least of some window."""
        if not self.size:
            return np.zeros(0, np.int64)
        least = np.where(self.begins, self.least, np.uint64(0))
        edge = np.zeros(self.width - 1, np.uint64)
        most = _sliding(np.concatenate([edge, least, edge]), self.width, np.maximum)
        return np.flatnonzero(self.grams[: len(most)] == most)

    def around(self, found: np.ndarray) -> np.ndarray:
        """Starts of the windows whose least phrase begins at one of the ``found`` words."""
        if not self.size or not len(found):
            return np.zeros(0, np.int64)
        marked = np.full(self.count, MANY)
        marked[found] = self.grams[found]
        return np.flatnonzero(self.begins & (_sliding(marked, self.width, np.minimum)[: self.size] == self.least))


def _letters(w: Words) -> np.ndarray:
    """Each word as two characters, 12 bits of its hash.

    The automaton searches a state's branches one after another, so an alphabet of 64
    keeps it fast; the two places use different characters, so no match begins inside
    a word. Phrases that differ in a word can look alike: that finds windows to compare
    which do not recur, and misses none. Longer words would cost more states, which are
    most of a task's memory.
    """
    shifts, places = np.array([52, 58], np.uint64), np.array([0, 64], np.uint64)
    return (((w.hashes[:, None] >> shifts) & np.uint64(63)) + places).astype(np.uint8)


def _as_text(letters: np.ndarray) -> str:
    return letters.tobytes().decode("latin-1")


def _members(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Index of each value in ``ordered``, or -1."""
    if not len(ordered):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return np.where(ordered[at] == values, at, -1)


def _characteristic(window: int):
    def run(batches):
        for batch in batches:
            shard = batch["shard"].to_numpy()
            for part in slices(batch["text"], STRETCH_BYTES):
                w = words(part)
                own = _Windows(w, window)
                at = own.chosen()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own.grams[at].view(np.int64)), pa.array(shard[part.first_row + w.text[at]])],
                    names=["phrase", "shard"])
    return run


def _automaton(texts, phrases: np.ndarray):
    """Automaton of the recurring phrases, whose words are taken from the shard's own texts."""
    machine, missing = ahocorasick.Automaton(ahocorasick.STORE_LENGTH), np.ones(len(phrases), bool)
    for part in slices(texts, STRETCH_BYTES):
        w = words(part)
        grams, whole = w.grams(PHRASE)
        index = np.where(whole, _members(grams, phrases), -1)
        at = np.flatnonzero(index >= 0)
        at = at[missing[index[at]]]
        _, first = np.unique(index[at], return_index=True)
        missing[index[at[first]]] = False
        letters = _letters(w)
        for p in at[first].tolist():
            machine.add_word(_as_text(letters[p: p + PHRASE]))
    machine.make_automaton()
    return machine


def _ids(table: pa.Table) -> np.ndarray:
    return table["id"].combine_chunks().fill_null(LAST).to_numpy(zero_copy_only=False)


def _recurring_windows(window: int):
    # A place is the number s of a shard, or -1 - s if the window occurs there more than once.
    names = ["window", "id", "start", "place"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32()]

    def run(docs: pa.Table, recurring: pa.Table) -> pa.Table:
        empty = pa.table([pa.array([], k) for k in kinds], names=names)
        if not docs.num_rows or not recurring.num_rows:
            return empty
        phrases = np.sort(recurring["phrase"].to_numpy().view(np.uint64))
        machine, ids, parts = _automaton(docs["text"], phrases), _ids(docs), []
        if not len(machine):
            return empty
        for part in slices(docs["text"], STRETCH_BYTES):
            w = words(part)
            last = np.fromiter((end for end, _ in machine.iter(_as_text(_letters(w)))), np.int64) // 2
            found = last - (PHRASE - 1)
            at = _Windows(w, window).around(found)
            parts.append((w.grams(window)[0][at], ids[part.first_row + w.text[at]], at - w.first[w.text[at]]))
        hashes, doc, start = (np.concatenate(x) for x in zip(*parts))
        order = np.lexsort((start, doc, hashes))
        hashes, doc, start = hashes[order], doc[order], start[order]
        first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else np.zeros(0, np.int64)
        times = np.diff(np.append(first, len(hashes)))
        shard = docs["shard"][0].as_py()
        columns = (hashes[first].view(np.int64), doc[first], start[first], np.where(times > 1, -1 - shard, shard))
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)
    return run


def _joined(w: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    data, offsets = w.texts.data.copy(), w.texts.offsets
    at = np.flatnonzero(kept)
    more = np.zeros(len(at), bool)
    more[:-1] = w.text[at[1:]] == w.text[at[:-1]]
    data[w.ends[at[more]]] = 0x20
    change = np.zeros(len(data) + 2, np.int8)
    change[w.starts[at]] += 1
    change[w.ends[at] + more] -= 1
    stay = np.cumsum(change[:-2], dtype=np.int8).astype(bool)
    lengths = np.concatenate([[0], np.cumsum(stay)])[offsets]
    return pa.LargeStringArray.from_buffers(len(w.texts), pa.py_buffer(lengths.astype(np.int64)), pa.py_buffer(data[stay]))


def _cut(window: int, layout: bool):
    def run(docs: pa.Table, firsts: pa.Table) -> pa.Table:
        ids = _ids(docs)
        known = firsts["window"].to_numpy().view(np.uint64) if firsts.num_rows else np.zeros(0, np.uint64)
        order = np.argsort(known)
        known = known[order]
        doc0, start0 = (firsts[c].to_numpy()[order] if firsts.num_rows else known for c in ("id", "start"))
        total, removed, texts = [], [], []
        for part in slices(docs["text"], STRETCH_BYTES):
            w = words(part)
            grams, whole = w.grams(window)
            index = np.where(whole, _members(grams, known), -1)
            at = np.flatnonzero(index >= 0)
            doc, start, index = ids[part.first_row + w.text[at]], at - w.first[w.text[at]], index[at]
            later = at[(doc0[index] < doc) | ((doc0[index] == doc) & (start0[index] < start))] if len(at) else at
            cover = np.zeros(len(w.hashes) + 1, np.int64)
            cover[later] += 1
            cover[later + window] -= 1
            gone = np.cumsum(cover[:-1]) > 0
            total.append(np.diff(w.first))
            removed.append(np.diff(np.concatenate([[0], np.cumsum(gone)])[w.first]))
            kept = _joined(w, ~gone).cast(pa.string())
            if layout:
                own = docs["text"].slice(part.first_row, len(part)).combine_chunks().cast(pa.string())
                kept = pc.if_else(pa.array(removed[-1] == 0), own, kept)
            texts.append(kept)
        # The texts stay in pieces, so that no copy of the whole shard is made, here or where Spark reads them.
        return pa.table([docs["row"], pa.array(np.concatenate(total)), pa.array(np.concatenate(removed)), pa.chunked_array(texts)],
                        names=["row", "n_words", "n_removed", "kept"])
    return run


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20,
                   layout: bool = False, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Cut every passage of ``window`` words that starts earlier in the corpus.

    Returns one row for each input row: ``row`` (a struct of all input columns but the
    text, whatever their names), ``n_words``, ``n_removed`` and ``kept``, the words left,
    joined by single spaces; with ``layout``, a text that loses nothing is returned as it is,
    with its own white space. Windows are judged on the input, not on what is left, and
    overlapping removed windows count each word once.

    A NULL text has no words. Texts shorter than the window stay whole. Documents with a
    NULL id come last; rows with one id count as one document read twice at the same
    place, so neither is earlier than the other.
    """
    if window < PHRASE:
        raise ValueError(f"a window has {PHRASE} words or more")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col])
    id_, text = F.col(f"`{id_col}`").cast("bigint"), F.col(f"`{text_col}`")
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    shards = 1 + size // shard_bytes
    dealt = docs.select(F.pmod(F.xxhash64(id_, text), F.lit(shards)).cast("int").alias("shard"), id_.alias("id"), row.alias("row"), text.alias("text"))
    recurring = (
        dealt.select("shard", "text").mapInArrow(_characteristic(window), "phrase long, shard int")
        .groupBy("phrase").agg(F.count(F.lit(1)).alias("n"), F.collect_set("shard").alias("shards"))
        .where("n > 1").select("phrase", F.explode("shards").alias("shard"))
    )
    by_shard = dealt.groupBy("shard")
    windows = by_shard.cogroup(recurring.groupBy("shard")).applyInArrow(
        _recurring_windows(window), "window long, id long, start long, place int")
    firsts = (
        windows.groupBy("window")
        .agg(F.min(F.struct("id", "start", "place")).alias("first"), F.collect_list("place").alias("places"))
        .where("size(places) > 1 OR places[0] < 0").select("window", "first", F.explode("places").alias("place"))
        .where("place < 0 OR place != first.place")
        .select("window", F.when(F.col("place") < 0, -1 - F.col("place")).otherwise(F.col("place")).alias("shard"), "first.id", "first.start")
    )
    schema = T.StructType([T.StructField("row", dealt.schema["row"].dataType), T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("kept", T.StringType())])
    return by_shard.cogroup(firsts.groupBy("shard")).applyInArrow(_cut(window, layout), schema)
