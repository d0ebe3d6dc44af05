"""Near-duplicate classes and link counts against comparing every pair."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from gavel.llm import neardup
from gavel.llm.neardup import near_duplicates, prefix_length


def shingles(text, n=5):
    w = (text or "").split()
    return {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} or ({tuple(w)} if w else set())


def plain(rows, similarity=0.8):
    """doc_id -> (class id, links), from all pairs."""
    sets = {d: shingles(t) for d, t in rows}
    links = {d: [e for e in sets if e != d and sets[d] and sets[e] and len(sets[d] & sets[e]) >= similarity * len(sets[d] | sets[e]) - 1e-9] for d in sets}
    root = {}
    for d in sorted(sets):
        stack = [d]
        while stack:
            x = stack.pop()
            if x not in root:
                root[x] = d
                stack += links[x]
    return {d: (root[d], len(links[d])) for d in sets}


def made_up_rows(seed):
    """Invented texts in groups of exact and near copies, with empty and very short ones."""
    r = random.Random(seed)
    words = lambda k: [f"w{r.randrange(400)}" for _ in range(k)]
    rows = []
    for size in [1] * 40 + [2, 3, 5, 8, 60]:
        base = words(r.randrange(60, 200))
        for _ in range(size):
            copy = list(base)
            for _ in range(r.choice([0, 0, 1, 2, 3])):
                copy[r.randrange(len(copy))] = "edit%d" % r.randrange(1000)
            rows.append(" ".join(copy))
    rows += [None, "", "one two", "one two", "two one", rows[0]]
    r.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("block", [neardup.BLOCK, 7])
def test_matches_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(neardup, "BLOCK", block)
    rows = made_up_rows(4)
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, n_links int")
    got = {r["id"]: (r["class_id"], r["n_links"]) for r in near_duplicates(docs).collect()}
    assert got == plain(rows)


def test_copies_that_meet_only_beside_other_texts(spark):
    # Made-up texts: two near copies, and before them texts that share just those runs of words
    # by which the copies find each other.
    r = random.Random(3)
    base = [f"w{k}" for k in range(110)]
    copies = [" ".join(base + [f"{c}{k}" for k in range(8)]) for c in "xy"]
    values = lambda texts: [v for v, _ in (next(neardup.shingle_sets(pa.array([t]), 5)) for t in texts)]
    least = lambda v: np.array([(v * seed).min() for seed in neardup._SEEDS]).reshape(neardup.TREES, neardup.DEPTH)
    one, two = map(least, values(copies))
    runs = [" ".join(copies[0].split()[k: k + 5]) for k in range(114)]
    hashes = np.concatenate(values(runs))
    others = []
    for tree in np.flatnonzero((one[:, :5] == two[:, :5]).all(axis=1)):
        seeds = neardup._SEEDS[tree * neardup.DEPTH: (tree + 1) * neardup.DEPTH]
        shared = [runs[(hashes * seed).argmin()] for seed in seeds]
        while True:
            text = " ".join(r.sample(shared, len(shared)) + [f"z{r.randrange(10**9)}"])
            if (least(values([text])[0])[tree] == one[tree]).all():
                break
        others.append(text)
    assert others
    rows = list(enumerate(others + copies))
    got = {x["id"]: (x["class_id"], x["n_links"]) for x in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == plain(rows)
    assert got[len(others)] == (len(others), 1)


def made_up_label(marks):
    return bytes([0]) + b"".join(m.to_bytes(neardup.MARK, "big") for m in marks)


@pytest.mark.parametrize("node", [neardup.NODE, 3])
def test_connects_all_close_sketches_of_a_node(spark, monkeypatch, node):
    monkeypatch.setattr(neardup, "NODE", node)
    # 0 and 2 are close to 1 only, 3 and 4 to each other; 5 is alone, and 6 is in another node.
    sketches = [0, (1 << 8) - 1, (1 << 16) - 1, ((1 << 40) - 1) << 20, ((1 << 42) - 1) << 20, (1 << 64) - 1, 0]
    label = lambda k: made_up_label([1 if k < 6 else 2] * 5 + [k, k, k])
    rows = [(k, [label(k), made_up_label([k + 10] * 8)], s.to_bytes(64, "little")) for k, s in enumerate(sketches)]
    texts = spark.createDataFrame(rows, "id long, labels array<binary>, sketch binary")
    links = neardup._candidates(texts, 10, 5)
    assert {(x["node"], x["component"]) for x in neardup.components(links).collect()} == {(0, 0), (1, 0), (2, 0), (3, 3), (4, 3)}


def test_shorter_prefixes_connect_what_comparing_all_pairs_does():
    r = np.random.default_rng(5)
    for shortest in (5, 7):
        for _ in range(60):
            # Made-up labels of few different marks, so that branches part at every depth.
            n = int(r.integers(1, 40))
            marks = np.sort(np.array([made_up_label(m) for m in r.integers(0, 2, (n, neardup.DEPTH)).tolist()], f"S{neardup.LABEL}"))
            label = np.array([list(m.ljust(neardup.LABEL, b"\0")) for m in marks.tolist()], np.uint8)
            centres = r.integers(0, 1 << 63, (6, 8), dtype=np.uint64)
            sketch = centres[r.integers(0, 6, n)] ^ (np.uint64(1) << r.integers(0, 30, (n, 8), dtype=np.uint64))
            limit = int(r.integers(6, 16))
            links = [(int(a), int(b)) for one, two in neardup._connect(neardup._shared_marks(label), sketch, limit, shortest) for a, b in zip(one, two)]
            head = 1 + shortest * neardup.MARK
            near = [(a, b) for a in range(n) for b in range(a) if (label[a, :head] == label[b, :head]).all() and neardup._apart(sketch[a:a + 1], sketch[b:b + 1])[0] <= limit]
            assert {tuple(sorted(x)) for x in links} <= {tuple(sorted(x)) for x in near}
            assert connected(n, links) == connected(n, near)
            assert len(links) == n - len(set(connected(n, near)))


def connected(n, links):
    """The smallest row that each of ``n`` rows is connected to."""
    root = list(range(n))
    for _ in range(n):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_links_are_counted_once_if_a_block_is_empty(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK", 1)
    # Made-up pairs of near copies, each dealt into two blocks; some pairs fall into one.
    rows = [(2 * k + c, " ".join([f"p{k}w{i}" for i in range(60)] + [f"end{c}"])) for k in range(8) for c in range(2)]
    got = {x["id"]: (x["class_id"], x["n_links"]) for x in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {d: (d - d % 2, 1) for d in range(16)}


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, "a b c d e f"), (3, None)], "doc_id long, text string")
    got = {r["id"]: r["class_id"] for r in near_duplicates(docs).collect()}
    assert got == {1: 1, 2: 1, 3: 3}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_prefix_length_reaches_the_recall():
    d = prefix_length(0.8, 0.995)
    assert 1 - (1 - 0.8**d) ** neardup.TREES >= 0.995 > 1 - (1 - 0.8 ** (d + 1)) ** neardup.TREES
