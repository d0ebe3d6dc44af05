"""Documents whose word n-gram sets have a Jaccard similarity above a threshold.

1. Each document becomes its set of word n-grams and a MinHash signature. Documents
   with equal sets form one class, which one of them represents from here on.
2. The signature is cut into ``t`` labels of marks, and each tree of a forest holds one label
   of every document. Sorted, the labels form a prefix trie: neighbours share the longest
   prefixes. Documents are compared first where whole labels agree, then with a prefix one mark
   shorter, and so on. A pair of similarity ``s`` shares ``d`` marks in one of the trees with
   probability ``1 - (1 - s**d)**t``; prefixes get shorter until that reaches the target recall
   at the threshold. Each step compares only documents that come from different branches and
   are not connected yet, by sketches of their whole signatures. All documents that close
   sketches connect, directly or through others, are linked: one link fewer than there are
   documents, however many are close. Documents that only share boilerplate can meet in one
   node, so none of them stands for the others.
3. Linked documents are brought together in blocks of bounded size and every pair of
   them is verified exactly, by products of their n-gram incidence matrices. Only the
   number of links of each document and one link to its group leave a block, never a
   row for each pair.

The trees are dealt out by the shortest prefix, so a task holds whole branches of them.
Groups larger than a block are dealt into several blocks and each two blocks are compared
in a task of their own, so no task holds a whole group; the comparisons of one group of
different texts still grow with the square of its size, as its links do. Large nodes are dealt
out in the same way; documents of a node with sketches far apart cost a comparison for each pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.words import STRETCH_BYTES, mix, slices, words
from gavel.operators.graph import checkpointed, components

TREES = 16
DEPTH = 8
BLOCK = 512
BLOCK_SHINGLES = 500_000
NODE = 8192
SKETCH_BITS = 4
MARK = 4
LABEL = 1 + DEPTH * MARK
NODE_KEY = ["node", "low", "high"]
_SEEDS = np.random.default_rng(8).integers(1, 1 << 63, TREES * DEPTH, dtype=np.uint64) | np.uint64(1)


def prefix_length(similarity: float, recall: float, trees: int = TREES, depth: int = DEPTH) -> int:
    """How far prefixes get shorter: the longest that finds pairs of this similarity with the target recall."""
    for d in range(depth, 1, -1):
        if 1 - (1 - similarity**d) ** trees >= recall:
            return d
    return 1


def shingle_sets(column: pa.Array, n: int):
    """For each text the sorted distinct hashes of its ``n``-word runs.

    A text of fewer words has one run, all of its words; a text without words has none.
    Yields the values of a slice of texts and the offsets of each text.
    """
    for part in slices(column, STRETCH_BYTES):
        w = words(part)
        grams, whole = w.grams(n)
        counts = np.diff(w.first)
        short = np.flatnonzero((counts > 0) & (counts < n))
        values, text = grams[whole], w.text[whole]
        if len(short):
            # Runs of fewer words: hash the words left, and how many there are.
            extra = np.array([int(np.bitwise_xor.reduce(mix(w.hashes[a:b] + np.arange(b - a, dtype=np.uint64) * np.uint64(2654435761)))) for a, b in zip(w.first[short], w.first[short + 1])], np.uint64)
            values, text = np.concatenate([values, extra]), np.concatenate([text, short])
        order = np.lexsort((values, text))
        values, text = values[order], text[order]
        new = np.ones(len(values), bool)
        new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
        values, text = values[new], text[new]
        yield values, np.searchsorted(text, np.arange(len(part) + 1))


def _signatures(n: int):
    """Per text with words: its set's size and 128-bit digest, its label in each tree, and a sketch.

    A label is the number of its tree and ``MARK`` bytes of each mark, so labels sort as a trie. The
    sketch has ``SKETCH_BITS`` bits of each mark: the first bits of all marks, then the second ones, and so on.
    """
    def run(batches):
        for batch in batches:
            at = 0
            for values, offsets in shingle_sets(batch["text"], n):
                some = np.flatnonzero(np.diff(offsets))
                starts, marks = offsets[some], np.zeros((len(some), TREES * DEPTH), np.uint64)
                one = two = np.zeros(0, np.uint64)
                if len(some):
                    for k, seed in enumerate(_SEEDS):
                        marks[:, k] = np.minimum.reduceat(values * seed, starts)
                    one, two = np.add.reduceat(values, starts), np.add.reduceat(mix(values), starts)
                marks = mix(marks)
                labels = np.empty((len(some), TREES, LABEL), np.uint8)
                labels[:, :, 0] = np.arange(TREES)
                labels[:, :, 1:] = marks.view(np.uint8).reshape(len(some), TREES, DEPTH, 8)[..., -MARK:].reshape(len(some), TREES, DEPTH * MARK)
                ends = pa.py_buffer(np.arange(len(some) * TREES + 1, dtype=np.int32) * LABEL)
                flat = pa.Array.from_buffers(pa.binary(), len(some) * TREES, [None, ends, pa.py_buffer(labels.tobytes())])
                bits = np.concatenate([np.packbits((marks >> np.uint64(k) & np.uint64(1)).astype(np.uint8), axis=1) for k in range(SKETCH_BITS)], axis=1)
                lists = pa.array(np.arange(len(some) + 1) * TREES, pa.int32())
                yield pa.RecordBatch.from_arrays([
                    batch["id"].take(pa.array(some + at)), pa.array(np.diff(offsets)[some]),
                    pa.array(one.view(np.int64)), pa.array(two.view(np.int64)),
                    pa.ListArray.from_arrays(lists, flat),
                    pa.array([row.tobytes() for row in bits], pa.binary()),
                ], names=["id", "size", "set1", "set2", "labels", "sketch"])
                at += len(offsets) - 1
    return run


def _apart(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """In how many marks sketches differ."""
    differ = (one ^ two).reshape(len(one), SKETCH_BITS, TREES * DEPTH // 64)
    return np.bitwise_count(np.bitwise_or.reduce(differ, axis=1)).sum(axis=1, dtype=np.int64)


def _shared_marks(label: np.ndarray) -> np.ndarray:
    """How many leading marks each of the sorted labels shares with the one before; -1 in another tree."""
    differ = np.ones((len(label), LABEL + 1), bool)
    differ[1:, :-1] = label[1:] != label[:-1]
    differ[0, 0] = True
    return (differ.argmax(axis=1) - 1) // MARK


def _connect(shared: np.ndarray, sketch: np.ndarray, limit: float, shortest: int):
    """Links that connect all rows of a node whose sketches differ in at most ``limit`` marks.

    The rows are sorted by label, and ``shared`` says how many marks each shares with the one before.
    Prefixes get shorter from whole labels to ``shortest`` marks. At each length, rows of different
    branches are compared unless they are connected already, so no pair is compared twice. Yields the
    two ends of the links as arrays.
    """
    rows = np.arange(len(shared))
    group, branch_end = rows.copy(), rows + 1
    for depth in range(DEPTH, shortest - 1, -1):
        starts = np.flatnonzero(shared < depth)
        ends = np.append(starts[1:], len(rows))
        head, end = np.repeat(starts, ends - starts), np.repeat(ends, ends - starts)
        # The first row of a node against all other branches: enough where all are near copies.
        other = np.flatnonzero((rows >= branch_end[head]) & (group != group[head]))
        other = other[_apart(sketch[other], sketch[head[other]]) <= limit]
        yield head[other], other
        joined = rows.copy()
        joined[group[other]] = group[head[other]]
        group = joined[group]
        # Then each row against those after its branch, in nodes that are not connected as a whole.
        split = np.logical_or.reduceat(group != group[head], starts)
        for at in np.flatnonzero(np.repeat(split, ends - starts) & (rows != head) & (branch_end < end)):
            left = np.arange(branch_end[at], end[at])
            left = left[group[left] != group[at]]
            left = left[_apart(sketch[left], sketch[at: at + 1]) <= limit]
            if len(left):
                groups, first = np.unique(group[left], return_index=True)
                yield np.full(len(first), at), left[first]
                node = slice(head[at], end[at])
                group[node] = np.where(np.isin(group[node], groups), group[at], group[node])
        branch_end = end


def _node_links(limit: float, shortest: int):
    """Links of rows that come sorted by node and label; a node may go on in the next batch."""
    def links(rows: pa.Table) -> pa.RecordBatch:
        ids, keys = rows["id"].to_numpy(), np.stack([rows[c].to_numpy() for c in NODE_KEY])
        label = np.frombuffer(b"".join(rows["label"].to_pylist()), np.uint8).reshape(len(ids), LABEL)
        sketch = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint64).reshape(len(ids), -1)
        shared = _shared_marks(label)
        shared[1:][(keys[:, 1:] != keys[:, :-1]).any(axis=0)] = -1
        ends = [np.concatenate(side) for side in zip(*_connect(shared, sketch, limit, shortest))]
        return pa.RecordBatch.from_arrays([pa.array(ids[side]) for side in ends], names=["a", "b"])

    def run(batches):
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            keys = np.stack([batch[c].to_numpy() for c in NODE_KEY])
            last = int(np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)]))[-1])
            if last or (held and any(held[-1][c][-1] != batch[c][0] for c in NODE_KEY)):
                yield links(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = []
            held.append(batch.slice(last))
        if held:
            yield links(pa.Table.from_batches(held))
    return run


def _candidates(texts: DataFrame, limit: float, shortest: int) -> DataFrame:
    """(a, b): links that connect all texts that share ``shortest`` marks in a tree and have sketches within ``limit``."""
    places = texts.select("id", F.explode("labels").alias("label")).withColumn(
        "node", F.xxhash64(F.substring("label", 1, 1 + shortest * MARK)))
    nodes = places.groupBy("node").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("node", F.ceil(F.col("n") / NODE).cast("int").alias("blocks"))
    dealt = (
        places.join(nodes, "node")
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .where("blocks = 1 OR block != other")
        .select("id", "label", "node", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    return (
        dealt.join(texts.select("id", "sketch"), "id")
        .repartition(*NODE_KEY).sortWithinPartitions(*NODE_KEY, "label", "id")
        .mapInArrow(_node_links(limit, shortest), "a long, b long").distinct()
    )


def _verify(n: int, similarity: float):
    names = ["id", "root", "links"]

    def run(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        _, low, high = key
        ids, copies, block = (group[c].to_numpy() for c in ("id", "copies", "block"))
        sets = list(shingle_sets(group["text"], n))
        values = np.concatenate([v for v, _ in sets])
        sizes = np.concatenate([np.diff(o) for _, o in sets])
        row = np.repeat(np.arange(len(ids)), sizes)
        order = np.argsort(values, kind="stable")
        values, row = values[order], row[order]
        starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
        # N-grams found in exactly the same texts make one column, which counts that often.
        tags = mix(np.arange(1, len(ids) + 1, dtype=np.uint64))
        _, first, weight = np.unique(np.add.reduceat(tags[row], starts), return_index=True, return_counts=True)
        ends = np.append(starts[1:], len(row))
        shared = np.zeros((len(ids), len(ids)))
        for at in range(0, len(first), 4096):
            some, times = first[at: at + 4096], weight[at: at + 4096]
            length = ends[some] - starts[some]
            some, times, length = some[length > 1], times[length > 1], length[length > 1]
            column = np.repeat(np.arange(len(some)), length)
            entry = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length) + np.repeat(starts[some], length)
            there = np.zeros((len(ids), len(some)), np.float32)
            there[row[entry], column] = 1
            shared += (there * times.astype(np.float32)) @ there.T
        linked = shared * (1 + similarity) >= similarity * (sizes[:, None] + sizes[None, :]) - 1e-6
        np.fill_diagonal(linked, False)
        # One of two blocks can be empty; links within a block are counted in its own task.
        if low != high:
            linked &= block[:, None] != block[None, :]
        root = ids.copy()
        while True:
            least = np.minimum(root, np.where(linked, root[None, :], np.iinfo(np.int64).max).min(axis=1))
            if (least == root).all():
                break
            root = least
        return pa.table([pa.array(ids), pa.array(root), pa.array((linked * copies[None, :]).sum(axis=1))], names=names)
    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5,
                    similarity: float = 0.8, recall: float = 0.995) -> DataFrame:
    """One row for each document: ``id``, ``class_id`` and ``n_links``.

    ``n_links`` counts the other documents whose set of ``n``-word runs has a Jaccard
    similarity of at least ``similarity``, copies included. ``class_id`` is the smallest id
    of the documents connected by such links.

    Texts that are NULL or have no words are linked to nothing; a text of fewer than ``n``
    words equals only texts of the same words. Ids tell documents apart: rows that repeat an
    id give one row, with the class and links of the one that has most; rows without an id
    are left out. Other columns play no part.
    """
    id_, text = F.col(f"`{id_col}`").cast("bigint").alias("id"), F.col(f"`{text_col}`").alias("text")
    docs = docs.select(id_, text).where("id IS NOT NULL")
    seen = checkpointed(docs.mapInArrow(
        _signatures(n), "id long, size long, set1 long, set2 long, labels array<binary>, sketch binary"))
    texts = checkpointed(
        seen.groupBy("set1", "set2")
        .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("size").alias("size"),
             *[F.first(c).alias(c) for c in ("labels", "sketch")]))
    # Marks differ with probability 1 - similarity, and then agree in the bits of the sketch by
    # chance; five standard deviations are allowed for.
    share = (1 - similarity) * (1 - 0.5**SKETCH_BITS)
    limit = TREES * DEPTH * share + 5 * (TREES * DEPTH * share * (1 - share)) ** 0.5
    groups = components(checkpointed(_candidates(texts, limit, prefix_length(similarity, recall))))
    members = groups.join(texts.select(F.col("id").alias("node"), "copies", "size"), "node")
    blocks = members.groupBy("component").agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK), F.ceil(F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    dealt = (
        members.join(blocks, "component")
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .select(F.col("node").alias("id"), "component", "copies", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("id", "component", "copies", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    verified = checkpointed(
        dealt.join(docs, "id").groupBy("component", "low", "high")
        .applyInArrow(_verify(n, similarity), "id long, root long, links long"))
    classes = components(verified.where("id != root").select("id", "root"))
    counts = verified.groupBy("id").agg(F.sum("links").alias("links"))
    found = (
        texts.select("id", "set1", "set2", "copies").join(counts, "id", "left")
        .join(classes.withColumnRenamed("node", "id"), "id", "left")
        .select("set1", "set2", F.coalesce("component", "id").alias("class_id"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    known = seen.select("id", "set1", "set2").join(found, ["set1", "set2"]).select("id", "class_id", "n_links")
    bare = docs.select("id", F.col("id").alias("class_id"), F.lit(0).cast("bigint").alias("n_links"))
    return known.union(bare).groupBy("id").agg(F.max(F.struct("n_links", -F.col("class_id"))).alias("m")).select(
        "id", (-F.col("m.col2")).alias("class_id"), "m.n_links")
