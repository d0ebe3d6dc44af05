"""Planted benchmark passages, exact and altered, and clean texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from gavel.llm.benchmarks import Items, _matches, with_benchmark_matches


def test_finds_planted_items_and_leaves_clean_texts(spark):
    r = random.Random(9)
    syllables = "th er in an st on re ti ble he é".split()
    words = lambda n: " ".join("".join(r.choice(syllables) for _ in range(r.randrange(1, 5))) for _ in range(n))
    items = [(i, words(r.randrange(15, 50))) for i in range(30)] + [(90, None), (91, "ab"), (92, "")]
    rows, expected = [], {}
    for d in range(150):
        text = words(r.randrange(0, 300))
        if d % 3 == 0:
            i, passage = items[r.randrange(30)]
            if d % 2:
                # Made-up damage: upper case, other punctuation, and three edits.
                letters = list(passage.upper().replace(" ", ", "))
                for _ in range(3):
                    letters[r.randrange(len(letters))] = r.choice(["x", "", "yz"])
                passage = "".join(letters)
            expected[d] = i
            text = text + " " + passage + " " + words(20)
        rows.append((d, text, "other"))
    docs = spark.createDataFrame(rows + [(900, None, "x"), (901, "", "x")], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (1 << 20, 700):
        found = with_benchmark_matches(docs, benchmark, block_bytes=block).collect()
        got = {row["doc_id"]: {m["item_id"] for m in row["benchmark_matches"]} for row in found}
        assert {d: {i} for d, i in expected.items()} == {d: i for d, i in got.items() if i}
    for row in found:
        for m in row["benchmark_matches"]:
            assert m["edits"] or "".join(c for c in row["text"][m["start"]:m["end"]].lower() if c.isalnum()) == "".join(c for c in dict(items)[m["item_id"]] if c.isalnum())


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "some text")], "item_id long, text string")
    assert with_benchmark_matches(docs, benchmark.limit(0)).first()["benchmark_matches"] == []
    assert with_benchmark_matches(docs.limit(0), benchmark).count() == 0


def test_no_passage_within_the_budget_is_missed():
    """Against plain edit distance, with most edits near the ends of the item. All texts are made up."""
    draw = np.random.default_rng(6)
    letters = np.array(list("abcdefghijklmnopqrstuvwxyz"))
    write = lambda n: "".join(draw.choice(letters, n))
    tried = 0
    for _ in range(400):
        item = write(int(draw.integers(20, 120)))
        items = Items([1], [item], 0.1)
        altered = item
        for _ in range(int(draw.integers(0, items.edits[0] + 1))):
            at = int(min(draw.integers(0, 9), len(altered) - 1))
            at = at if draw.random() < 0.5 else len(altered) - 1 - at
            altered = altered[:at] + draw.choice(["", write(1), write(1) + altered[at]]) + altered[at + 1:]
        text = write(int(draw.integers(0, 50))) + altered + write(int(draw.integers(0, 50)))
        row = [0] * (len(text) + 1)
        for i, c in enumerate(item, 1):
            next_ = [i]
            for j, d in enumerate(text, 1):
                next_.append(min(row[j] + 1, next_[-1] + 1, row[j - 1] + (c != d)))
            row = next_
        tried += min(row) > 0
        (found,) = _matches(items, pa.array([text]))
        assert min(row) <= items.edits[0] and [m["edits"] for m in found] == [min(row)], (item, text)
    assert tried > 150
