"""Byte-level BPE: text to token ids and back, by a given table of merge ranks.

A text is split by the vocabulary's pattern, and each piece is merged on its own, always
the adjacent pair of the lowest rank first, leftmost first. All new pieces of a batch are
merged together as one linked list of tokens: one bucket for each rank holds the positions
of its pairs, a two-level bitmap over the ranks yields the next bucket by finding the first
bit set, and a bucket is merged at once, skipping stale entries whose pair has changed
meanwhile. Pieces of millions of bytes take no more steps than short ones of the same ranks.

In a vocabulary made by byte-pair merging, a merge never makes a pair of a lower rank
possible, so merging a bucket at once gives the ids of merging pair by pair.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from typing import Iterator
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from gavel.llm.words import STRETCH_BYTES, Texts, range_hashes, stretches

# How the byte-level vocabularies split a text, published as this pattern:
# 's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
SPACE, LETTER, NUMBER, OTHER = range(4)

LEAF = 256
KNOWN_PIECES = 400_000


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Letter, number, white space or other, for every code point."""
    codes = {"L": LETTER, "N": NUMBER}
    kinds = np.fromiter((codes.get(category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    kinds[WHITE_SPACE] = SPACE
    return kinds


def split(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets at which the pieces of all texts begin, and how many of them precede each text."""
    points = np.frombuffer(texts.data.tobytes().decode().encode("utf-32-le"), np.uint32)
    bytes_at = np.append(np.flatnonzero((texts.data & 0xC0) != 0x80), len(texts.data))
    size = len(points)
    opens = np.zeros(size + 3, bool)
    opens[np.searchsorted(bytes_at, texts.offsets)] = True
    kind = np.append(_kinds()[points], OTHER)
    begins = opens.copy()
    begins[1:size] |= kind[1:size] != kind[: size - 1]
    # The last of several white space characters before a word stands apart; a blank joins the word.
    first = np.flatnonzero(begins[:size] & (kind[:size] != SPACE) & ~opens[:size])
    first = first[kind[first - 1] == SPACE]
    begins[first - 1] = True
    begins[first[points[first - 1] == 0x20]] = False
    # An apostrophe that begins a piece takes one of the endings with it.
    marks = np.flatnonzero((points == 0x27) & begins[:size])
    after = np.concatenate([points, np.zeros(2, np.uint32)])
    for ending in ENDINGS:
        fits = np.ones(len(marks), bool)
        for k, letter in enumerate(ending, 1):
            fits &= (after[marks + k] == ord(letter)) & ~opens[marks + k]
        begins[marks[fits] + 1] = False
        begins[marks[fits] + len(ending) + 1] = True
    starts = bytes_at[np.flatnonzero(begins[:size])]
    return starts, np.searchsorted(starts, texts.offsets)


class RankQueue:
    """Arrays of positions in buckets by rank; ``pop`` takes the bucket of the lowest rank."""

    def __init__(self):
        self.top = 0
        self.leaves: dict[int, int] = {}
        self.buckets: dict[int, list[np.ndarray]] = {}

    def push(self, rank: int, positions: np.ndarray) -> None:
        bucket = self.buckets.get(rank)
        if bucket is not None:
            bucket.append(positions)
            return
        self.buckets[rank] = [positions]
        leaf = rank // LEAF
        self.leaves[leaf] = self.leaves.get(leaf, 0) | 1 << rank % LEAF
        self.top |= 1 << leaf

    def push_all(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
        for rank, a, b in zip(ranks[cuts[:-1]].tolist() if len(ranks) else [], cuts, cuts[1:]):
            self.push(rank, positions[a:b])

    def pop(self) -> tuple[int, np.ndarray]:
        leaf = (self.top & -self.top).bit_length() - 1
        bits = self.leaves[leaf]
        low = bits & -bits
        self.leaves[leaf] = bits ^ low
        if bits == low:
            self.top ^= 1 << leaf
        rank = leaf * LEAF + low.bit_length() - 1
        bucket = self.buckets.pop(rank)
        return rank, bucket[0] if len(bucket) == 1 else np.unique(np.concatenate(bucket))


class Merges:
    """The ranks as arrays: of single bytes, and of every two tokens that make a third."""

    def __init__(self, ranks: dict[bytes, int]):
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        self.base = max(ranks.values()) + 1
        pairs = sorted((ranks[token[:k]] * self.base + ranks[token[k:]], rank)
                       for token, rank in ranks.items() for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks)
        self.pairs, self.made = (np.array(x, np.int64) for x in (zip(*pairs) if pairs else ([-1], [-1])))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each two tokens make, or -1."""
        key = left * self.base + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.made[at], -1)

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces, and the offset of each piece in them."""
        size = sum(map(len, pieces))
        begins = np.concatenate([[0], np.cumsum([len(p) for p in pieces], dtype=np.int64)])
        token = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        # The token at i covers the bytes up to after[i]; before[i] is where its left neighbour begins.
        after, before = np.arange(1, size + 1), np.arange(-1, size)
        opens = np.zeros(size + 1, bool)
        opens[begins] = True
        alive, pair, queue = np.ones(size + 1, bool), np.full(size + 1, -1), RankQueue()
        inner = np.flatnonzero(~opens[1:size]) if size else np.zeros(0, np.int64)
        pair[inner] = self.rank(token[inner], token[inner + 1])
        queue.push_all(pair[inner[pair[inner] >= 0]], inner[pair[inner] >= 0])
        while queue.top:
            rank, at = queue.pop()
            at = at[pair[at] == rank]
            if not len(at):
                continue
            if len(at) > 1:
                # Of pairs that share a token, merge the first, third, fifth and so on.
                index = np.arange(len(at))
                alone = np.concatenate([[True], at[1:] != after[at[:-1]]])
                at = at[(index - np.maximum.accumulate(np.where(alone, index, 0))) % 2 == 0]
            right = after[at]
            end = after[right]
            after[at], token[at] = end, rank
            alive[right], pair[right], pair[at] = False, -1, -1
            more = ~opens[end]
            before[end[more]] = at[more]
            changed = np.concatenate([at[more], before[at[~opens[at]]]])
            if len(changed):
                pair[changed] = self.rank(token[changed], token[after[changed]])
                changed = changed[pair[changed] >= 0]
                if len(changed):
                    queue.push_all(pair[changed], changed)
        alive[size] = False
        return token[alive[:size]], np.concatenate([[0], np.cumsum(alive)])[begins]


def gather(values: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches ``values[offsets[r]:offsets[r + 1]]`` of the given rows one after another, and their ends."""
    lengths = (offsets[1:] - offsets[:-1])[rows]
    ends = np.cumsum(lengths)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(offsets[rows] - ends + lengths, lengths)], ends


class Encoder:
    """Encodes slices of texts, remembering the ids of the pieces met so far; starts anew when full."""

    def __init__(self, ranks: dict[bytes, int]):
        self.merges = Merges(ranks)
        tokens = {rank: token for token, rank in ranks.items()}
        self.tokens = [tokens.get(rank, b"") for rank in range(max(tokens) + 1)]
        self.forget()

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that token ids stand for."""
        return b"".join([b"".join(map(self.tokens.__getitem__, ids[a: a + STRETCH_BYTES].tolist())) for a in range(0, len(ids), STRETCH_BYTES)])

    def encode_column(self, column: pa.Array, decode: bool = False) -> tuple[pa.ListArray, pa.Array]:
        """Ids of each text, and if asked for the bytes that these decode to."""
        counts, values = np.zeros(len(column) + 1, np.int64), [np.zeros(0, np.int32)]
        decoded: list[list[bytes]] = [[] for _ in range(len(column) if decode else 0)]
        for rows, part in stretches(column):
            tokens, ends = self.encode(part)
            counts[rows + 1] += np.diff(ends)
            values.append(tokens)
            if decode:
                for row, a, b in zip(rows.tolist(), ends.tolist(), ends[1:].tolist()):
                    decoded[row].append(self.decode(tokens[a:b]))
        ids = pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), pa.array(np.concatenate(values)))
        return ids, pa.array([b"".join(parts) for parts in decoded], pa.binary())

    def forget(self) -> None:
        self.index: dict[int, int] = {}
        self.ids, self.offsets = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the offset of each text in them."""
        if len(self.index) > KNOWN_PIECES:
            self.forget()
        starts, first = split(texts)
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        ends = np.append(starts[1:], len(texts.data))
        hashes, example, which = np.unique(range_hashes(texts.data, starts, ends), return_index=True, return_inverse=True)
        rows = np.fromiter((self.index.get(h, -1) for h in hashes.tolist()), np.int64, len(hashes))
        new = np.flatnonzero(rows < 0)
        if len(new):
            data, at = texts.data.tobytes(), example[new]
            ids, offsets = self.merges.encode([data[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())])
            rows[new] = np.arange(len(new)) + len(self.index)
            self.index.update(zip(hashes[new].tolist(), rows[new].tolist()))
            self.offsets = np.concatenate([self.offsets, offsets[1:] + len(self.ids)])
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        tokens, done = gather(self.ids, self.offsets, rows[which])
        return tokens, np.concatenate([[0], done])[first]


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Ranks from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


@lru_cache(maxsize=2)
def _encoder(lines: bytes) -> Encoder:
    """One encoder for each worker process, which keeps what it knows from task to task."""
    return Encoder(read_ranks(lines))


class Vocabulary:
    """Encoder and decoder columns for one rank file.

    ``path`` is read through Spark, so it may lie in any store Spark can read; the table
    (about a megabyte, bounded by the number of ranks) is sent to the executors.
    """

    def __init__(self, spark: SparkSession, path: str):
        content = spark.read.format("binaryFile").load(path).select("content").first()[0]
        self._lines = spark.sparkContext.broadcast(bytes(content))

    def encode(self, text: Column) -> Column:
        """Array of token ids of each whole text; a NULL text is encoded as an empty one."""
        lines = self._lines

        @F.arrow_udf("array<int>")
        def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield _encoder(lines.value).encode_column(batch)[0]

        return ids(text)

    def round_trip(self, text: Column) -> Column:
        """A struct of the token ids ``ids`` of each whole text and the bytes ``decoded`` that they stand for."""
        lines = self._lines

        @F.arrow_udf("struct<ids: array<int>, decoded: binary>")
        def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield pa.StructArray.from_arrays(_encoder(lines.value).encode_column(batch, decode=True), ["ids", "decoded"])

        return both(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that an array of token ids stands for; NULL arrays give NULL."""
        lines = self._lines

        @F.arrow_udf("binary")
        def joined(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _encoder(lines.value)
            for batch in batches:
                values, rows = batch.values.to_numpy(), batch.offsets.to_numpy().tolist()
                yield pa.array([None if missing else encoder.decode(values[a:b]) for a, b, missing in zip(rows, rows[1:], batch.is_null().to_pylist())], pa.binary())

        return joined(ids)
