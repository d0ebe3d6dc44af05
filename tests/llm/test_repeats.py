"""Removal of repeated passages against a plain search over all windows."""

from __future__ import annotations

import random
import re

import pyarrow as pa

from gavel.llm import repeats, words
from gavel.llm.repeats import remove_repeats


def plain(rows, window):
    """doc_id -> (words, removed, kept), by looking at every window of every text in order."""
    seen, out = {}, []
    texts = [(d, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for d, t in rows]
    for d, w in texts:
        for i in range(len(w) - window + 1):
            key = tuple(w[i:i + window])
            seen[key] = min(seen.get(key, (d, i)), (d, i))
    for d, w in texts:
        gone = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i:i + window])] < (d, i):
                gone.update(range(i, i + window))
        out.append((d, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(out)


def made_up_rows(seed, n):
    """Invented texts with shared passages, copies, odd white space and repeated words."""
    r = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)] + ["é", "日本", "a"]
    words = lambda k: [r.choice(vocabulary) for _ in range(k)]
    shared = [words(r.randrange(15, 60)) for _ in range(6)]
    rows = []
    for d in range(n):
        w = words(r.randrange(0, 40))
        for _ in range(r.randrange(3)):
            p = r.choice(shared)
            w += p[r.randrange(5):] + words(r.randrange(4))
        rows.append((d * 3, "".join(x + r.choice([" ", "  ", "\n", "\t "]) for x in w)))
    rows += [(n * 3 + 1, None), (n * 3 + 2, ""), (n * 3 + 3, "a " * 90), (n * 3 + 4, rows[7][1]), (n * 3 + 5, " ".join(words(3000)) + " " + " ".join(shared[0] * 2))]
    return rows


def test_matches_plain_search(spark):
    rows = made_up_rows(1, 120)
    random.Random(2).shuffle(rows)
    docs = spark.createDataFrame([(d, t, i, "x") for i, (d, t) in enumerate(rows)], "doc_id long, text string, n_words int, row string")
    for shard_bytes in (1 << 30, 2000):
        got = remove_repeats(docs, shard_bytes=shard_bytes).select("row.doc_id", "n_words", "n_removed", "kept").collect()
        assert sorted(map(tuple, got)) == plain(rows, 20)


def test_empty_table_and_repeated_ids(spark):
    docs = spark.createDataFrame([(1, "b " * 30), (1, "b " * 30), (None, "b " * 25)], "doc_id long, text string")
    assert remove_repeats(docs.limit(0)).count() == 0
    got = sorted((r["row"]["doc_id"] or 0, r["n_removed"]) for r in remove_repeats(docs).collect())
    assert got == [(0, 25), (1, 29), (1, 29)]


def test_short_texts_need_little_memory(monkeypatch):
    monkeypatch.setattr(words, "_powers", {})
    words.words(next(words.slices(pa.array(["a few words"]))))
    assert sum(table.nbytes for table in words._powers.values()) < 8 << 20


def test_texts_of_a_shard_stay_in_pieces():
    texts = [f"{k} " + "some words " * 5000 for k in range(20)] + [None]
    docs = pa.table({"row": pa.array(range(21)), "id": pa.array(range(21)), "text": pa.array(texts)})
    nothing = pa.table({name: pa.array([], pa.int64()) for name in ("window", "id", "start")})
    kept = repeats._cut(20, True)(docs, nothing)["kept"]
    assert kept.num_chunks > 1 and kept.to_pylist() == texts
