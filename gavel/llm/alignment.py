"""Alignment of the tokens of two tokenizers over the same texts, and how well it is supported.

Both token sequences spell a text's bytes, so each is given by the offsets at which its tokens
end. Offsets where both end cut the tokens into groups. Most groups hold one token of either
side: then the two arrays of ends agree at a constant shift of their indexes. ``cut_groups``
probes along such a stretch with doubling steps, jumps to its end, resolves the irregular group
found there on the spot, and goes on at the shift that this group leaves.

No token of either vocabulary reaches over a single blank between two words, so both tokenizers
and the alignment see each distinct word only once; the results of a text are put together from
those of its words. Texts of any length are handled in this way without cutting words.

``with_support`` then counts over the whole corpus in how many documents two tokens are linked.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gavel.llm.bpe import Merges, gather, split
from gavel.llm.words import Texts, range_hashes, slices
from gavel.session import run_folder

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
SLICE_BYTES = 1 << 20
KNOWN_WORDS = 200_000
DOCUMENTS_PER_BLOCK = 1000


def cut_groups(first: list[int], second: list[int]) -> np.ndarray:
    """Groups of the tokens whose ascending ends are given; the last ends must be equal.

    Returns for each group the number of tokens of either side up to its end.
    """
    begins, sizes, shifts, i, j = [], [], [], 0, 0
    while i < len(first):
        # Along the diagonal, one token of either side ends at the same offset: double the probe
        # while it fits, then halve it to find where the stretch ends.
        begin, window = i, 1
        while first[i: i + window] == second[j: j + window] and i < len(first):
            i, j, window = i + window, j + window, 2 * window
        i, j = min(i, len(first)), j - max(0, i - len(first))
        while window := window // 2:
            if i + window <= len(first) and first[i: i + window] == second[j: j + window]:
                i, j = i + window, j + window
        if i > begin:
            begins.append(begin)
            sizes.append(i - begin)
            shifts.append(j - i)
        if i == len(first):
            break
        # An irregular group: follow the side that lags behind until both end together.
        while (d := first[i] - second[j]) != 0:
            if d < 0:
                i += 1
            else:
                j += 1
        begins.append(i)
        sizes.append(1)
        shifts.append(j - i)
        i, j = i + 1, j + 1
    size = np.array(sizes, np.int64)
    ends = np.repeat(np.array(begins, np.int64) - np.cumsum(size) + size, size) + np.arange(1, size.sum() + 1)
    return np.stack([ends, ends + np.repeat(np.array(shifts, np.int64), size)], axis=1)


def byte_vocabulary(content: bytes) -> dict[bytes, int]:
    """Ids by token bytes, from a tokenizer file whose entries write each byte as one character."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
    model, added = json.loads(content)["model"], {x["content"] for x in json.loads(content).get("added_tokens", [])}
    return {bytes(byte[c] for c in entry): k for entry, k in model["vocab"].items() if entry not in added}


def piece_bytes(piece: str) -> bytes:
    """The bytes that a piece stands for: U+2581 is a blank, and <0x41> the byte 0x41."""
    if len(piece) == 6 and piece.startswith("<0x") and piece.endswith(">"):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


class Lists:
    """Many short arrays, one after another."""

    def __init__(self, kind: type):
        self.values, self.offsets = np.zeros(0, kind), np.zeros(1, np.int64)

    def add(self, values: np.ndarray, counts: np.ndarray) -> None:
        self.values = np.concatenate([self.values, values.astype(self.values.dtype)])
        self.offsets = np.concatenate([self.offsets, self.offsets[-1] + np.cumsum(counts)])


class Aligner:
    """Aligns words, remembering those met so far; starts anew when full."""

    def __init__(self, byte_file: bytes, piece_file: bytes):
        from sentencepiece import SentencePieceProcessor

        tokens = byte_vocabulary(byte_file)
        self.merges = Merges(tokens)
        self.pieces = SentencePieceProcessor(model_proto=piece_file)
        self.second = [piece_bytes(self.pieces.id_to_piece(k)) for k in range(self.pieces.get_piece_size())]
        self.first_length = np.zeros(max(tokens.values()) + 1, np.int64)
        self.first_length[list(tokens.values())] = [len(t) for t in tokens]
        self.second_length = np.array([len(t) for t in self.second])
        # Ids as text, with what can follow them: of the first side a comma or a bar, of the second a comma or a semicolon.
        self.written = Lists(np.uint8)
        for count, mark in ((len(self.first_length), ","), (len(self.first_length), "|"), (len(self.second), ","), (len(self.second), ";")):
            texts = [f"{k}{mark}".encode() for k in range(count)]
            self.written.add(np.frombuffer(b"".join(texts), np.uint8), np.array([len(t) for t in texts]))
        self.forget()

    def forget(self) -> None:
        self.index: dict[int, int] = {}
        self.groups = Lists(np.uint8)
        self.links = Lists(np.int64)
        self.counts = np.zeros((0, 4), np.int64)
        """Of each word: whether it has tokens, those of either side, and groups."""

    def _first_ids(self, text: bytes, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the byte-level tokens of words that lie one after another, and the offset of each word in them."""
        part = Texts(0, np.frombuffer(text, np.uint8), np.append(starts, len(text)))
        begins, before = split(part)
        ids, offsets = self.merges.encode([text[a:b] for a, b in zip(begins.tolist(), [*begins[1:].tolist(), len(text)])])
        return ids, offsets[before]

    def learn(self, words: list[bytes]) -> None:
        """Align new words, each of which begins with a blank."""
        second = self.pieces.encode([w[1:].decode() for w in words], num_threads=1)
        same = np.array([b"".join([self.second[k] for k in ids]) == w for ids, w in zip(second, words)])
        good = [w for w, s in zip(words, same) if s]
        sizes = np.array([len(w) for w in good], np.int64)
        a, a_offsets = self._first_ids(b"".join(good), np.cumsum(sizes) - sizes)
        b_counts = np.array([len(ids) for ids, s in zip(second, same) if s], np.int64)
        b = np.array([k for ids, s in zip(second, same) if s for k in ids], np.int64)
        b_offsets = np.concatenate([[0], np.cumsum(b_counts)])
        ends = cut_groups(np.cumsum(self.first_length[a]).tolist(), np.cumsum(self.second_length[b]).tolist())

        # Every word ends with a group.
        group_offsets = np.concatenate([[0], np.searchsorted(ends[:, 0], a_offsets[1:]) + 1]) if len(good) else np.zeros(1, np.int64)
        begins = np.concatenate([np.zeros((1, 2), np.int64), ends[:-1]]) if len(ends) else ends
        many = np.diff(np.concatenate([np.zeros((1, 2), np.int64), ends]), axis=0)
        pairs = many.prod(axis=1)
        group = np.repeat(np.arange(len(ends)), pairs)
        place = np.arange(len(group)) - np.repeat(np.cumsum(pairs) - pairs, pairs)
        links = a[begins[group, 0] + place // many[group, 1]] * len(self.second) + b[begins[group, 1] + place % many[group, 1]]
        link_offsets = np.concatenate([[0], np.cumsum(pairs)])[group_offsets]

        # In writing, the tokens of each group's first side go before those of its second.
        order = np.zeros(len(a) + len(b), np.int64)
        last = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        last[0][ends[:, 0] - 1] = last[1][ends[:, 1] - 1] = 1
        order[np.arange(len(a)) + np.repeat(begins[:, 1], many[:, 0])] = a + last[0] * len(self.first_length)
        order[np.arange(len(b)) + np.repeat(ends[:, 0], many[:, 1])] = b + last[1] * len(self.second) + 2 * len(self.first_length)
        written, text_ends = gather(self.written.values, self.written.offsets, order)
        text_offsets = np.concatenate([[0], text_ends])[a_offsets + b_offsets]

        def of_all(counts: np.ndarray) -> np.ndarray:
            out = np.zeros((len(words), *counts.shape[1:]), np.int64)
            out[same] = counts
            return out

        counts = np.column_stack([np.ones(len(good), np.int64), np.diff(a_offsets), b_counts, np.diff(group_offsets)])
        self.counts = np.concatenate([self.counts, of_all(counts)])
        self.links.add(links, of_all(np.diff(link_offsets)))
        self.groups.add(written, of_all(np.diff(text_offsets)))

    def align(self, texts: Texts) -> pa.StructArray:
        """The alignment of each text after a blank."""
        lengths = np.diff(texts.offsets)
        # A blank goes before each text; empty texts stay without tokens.
        data = np.full(len(texts.data) + len(texts), 0x20, np.uint8)
        data[np.arange(len(texts.data)) + np.repeat(np.arange(len(texts)) + 1, lengths)] = texts.data
        opens = texts.offsets[:-1] + np.arange(len(texts))
        blank = np.append(data == 0x20, True)
        starts = blank[:-1] & ~blank[1:]
        starts[1:] &= ~blank[:-2]
        starts[opens + 1 - (lengths == 0)] = False
        starts[opens] = True
        starts = np.flatnonzero(starts)
        ends = np.append(starts[1:], len(data))
        first = np.searchsorted(starts, np.append(opens, len(data)))

        hashes, example, which = np.unique(range_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.index) > KNOWN_WORDS:
            self.forget()
        rows = np.fromiter((self.index.get(h, -1) for h in hashes.tolist()), np.int64, len(hashes))
        new = np.flatnonzero(rows < 0)
        if len(new):
            text, at = data.tobytes(), example[new]
            rows[new] = np.arange(len(new)) + len(self.counts)
            self.index.update(zip(hashes[new].tolist(), rows[new].tolist()))
            self.learn([text[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())])
        rows = rows[which]

        def total(values: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([np.zeros((1, *values.shape[1:]), np.int64), np.cumsum(values, axis=0)])[first], axis=0)

        sums = total(self.counts[rows])
        spelled = (sums[:, 0] == np.diff(first)) & (lengths > 0)
        sums[~spelled] = 0
        keep = np.repeat(spelled, np.diff(first))
        links, _ = gather(self.links.values, self.links.offsets, rows[keep])
        counts = (self.links.offsets[1:] - self.links.offsets[:-1])[rows] * keep
        n_links = total(counts)
        doc = np.repeat(np.arange(len(texts)), n_links)
        order = np.lexsort((links, doc))
        links, doc = links[order], doc[order]
        changed = np.flatnonzero(np.concatenate([[True], (links[1:] != links[:-1]) | (doc[1:] != doc[:-1])])) if len(links) else np.zeros(0, np.int64)
        times = np.diff(np.append(changed, len(links)))
        offsets = pa.array(np.searchsorted(doc[changed], np.arange(len(texts) + 1)), pa.int32())
        written, done = gather(self.groups.values, self.groups.offsets, rows[keep])
        ends = np.concatenate([[0], done])[np.concatenate([[0], np.cumsum(keep)])[first]]
        # Without the semicolon after a text's last group.
        written = np.delete(written, ends[1:][spelled] - 1)
        text_offsets = ends - np.concatenate([[0], np.cumsum(spelled)])
        groups = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(text_offsets), pa.py_buffer(written)).cast(pa.string())
        return pa.StructArray.from_arrays(
            [pa.array(sums[:, 1]), pa.array(sums[:, 2]), pa.array(sums[:, 3]), pa.array(n_links), groups,
             pa.ListArray.from_arrays(offsets, pa.array(links[changed])), pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int32)))],
            [name for name, _ in FIELDS])


FIELDS = [("n_a", "bigint"), ("n_b", "bigint"), ("n_groups", "bigint"), ("n_links", "bigint"), ("groups", "string"), ("links", "array<bigint>"), ("times", "array<int>")]


@lru_cache(maxsize=1)
def _aligner(byte_file: bytes, piece_file: bytes) -> Aligner:
    """One aligner for each worker process."""
    return Aligner(byte_file, piece_file)


class Tokenizers:
    """The byte-level vocabulary and the piece vocabulary of one folder, read through Spark."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        folder = folder or os.environ["TOKENIZER_DIR"]
        root = folder if "://" in folder else f"file://{folder}"
        files = [bytes(spark.read.format("binaryFile").load(f"{root}/{name}").select("content").first()[0]) for name in (BYTE_FILE, PIECE_FILE)]
        self._files = spark.sparkContext.broadcast(files)

    def align(self, text: Column) -> Column:
        """A struct with the alignment of each text's tokens.

        ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens of the two tokenizers, groups, and
        pairs of tokens that share a group. ``groups`` lists the ids, as ``a1,a2|b1;a3|b2,b3``. ``links``
        holds each linked pair of ids once, as ``a * size of the second vocabulary + b``, with its
        number of occurrences in ``times``. A text that is NULL or empty, or that the second
        vocabulary does not spell byte for byte, has no tokens.
        """
        files = self._files

        @F.arrow_udf(f"struct<{', '.join(f'{name}: {kind}' for name, kind in FIELDS)}>")
        def aligned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            aligner = _aligner(*files.value)
            for batch in batches:
                parts = [aligner.align(part) for part in slices(batch, SLICE_BYTES)]
                yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct([]))

        return aligned(text)

    @property
    def second_size(self) -> int:
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_proto=self._files.value[1]).get_piece_size()


def _summed(documents: pa.Table, support: pa.Table) -> pa.Table:
    """The support of all links of each document, from that of each pair in its block."""
    documents, support = documents.combine_chunks(), support.combine_chunks()
    pairs = support["pair"].to_numpy()
    order = np.argsort(pairs)
    pairs = pairs[order]
    links = documents["links"].combine_chunks() if isinstance(documents["links"], pa.ChunkedArray) else documents["links"]
    times = documents["times"].combine_chunks() if isinstance(documents["times"], pa.ChunkedArray) else documents["times"]
    lengths = links.value_lengths().to_numpy(zero_copy_only=False)
    at = order[np.searchsorted(pairs, links.flatten().to_numpy())]
    times = times.flatten().to_numpy().astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(lengths)])
    for name in ("best", "count"):
        sums = np.concatenate([[0], np.cumsum(support[name].to_numpy()[at] * times)])[ends]
        documents = documents.append_column("n_best" if name == "best" else "count_sum", pa.array(np.diff(sums)))
    return documents.drop_columns(["links", "times", "_block"])


def with_support(aligned: DataFrame, second_size: int) -> DataFrame:
    """Replace the columns ``links`` and ``times`` by the corpus-wide support of a document's links.

    The count of a pair is the number of documents that link it. ``count_sum`` adds it up over all
    links of the document, ``n_best`` counts the links whose pair has the highest count of all pairs
    with the same first token, ties included. Every row is a document, also a repeated one.

    Documents are handled in blocks of 1,000, which ask for the counts of their distinct pairs only.
    """
    spark = aligned.sparkSession
    folder = run_folder(spark, "alignment")
    numbered = aligned.withColumn("_block", F.floor(F.monotonically_increasing_id() / DOCUMENTS_PER_BLOCK))
    numbered.write.parquet(folder)
    documents = spark.read.parquet(folder)
    held = spark.read.parquet(folder).select("_block", F.explode("links").alias("pair")).groupBy("_block", "pair").agg(F.count(F.lit(1)).alias("n"))
    first = F.floor(F.col("pair") / F.lit(second_size))
    counts = held.groupBy("pair").agg(F.sum("n").alias("count")).withColumn("a", first)
    best = (F.col("count") == F.max("count").over(Window.partitionBy("a"))).cast("bigint")
    support = held.select("_block", "pair").join(counts.select("pair", "count", best.alias("best")), "pair")
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema if f.name not in ("links", "times"))
    return documents.groupBy("_block").cogroup(support.groupBy("_block")).applyInArrow(_summed, f"{kept}, n_best bigint, count_sum bigint")
