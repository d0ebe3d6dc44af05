"""Nearest vectors by multiprobe hashing, against comparison with every vector."""

import numpy as np
from pyspark.sql import functions as F

from gavel.llm.nearest import Tables, likely_perturbations, nearest_vectors

SCHEMA = "vec_id bigint, embedding array<double>, rank int, cell string"


def brute(rows, query, k):
    own = dict(rows)[query]
    near = sorted((-float((np.array(own) * np.array(v)).sum()), i) for i, v in rows if i != query)
    return [(i, -s) for s, i in near[:k]]


def answers(found):
    out = {}
    for r in found.orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append((r["id"], r["score"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


def test_recall_and_exact_scores(spark):
    random = np.random.default_rng(2)
    centres = random.normal(size=(20, 8))
    rows = [(i, (centres[i % 20] * random.uniform(0.5, 2) + random.normal(size=8) / 5).tolist()) for i in range(1500)]
    rows += [(5000 + i, rows[20][1]) for i in range(60)]  # A group of copies, larger than what is asked for.
    odd = [(8000, None), (8020, [0.0] * 8), (8040, [1.0, None] * 4), (8060, [float("inf")] * 8), (8080, [1.0])]
    table = spark.createDataFrame([(i, v, 0, "x") for i, v in rows + odd], SCHEMA).repartition(5)
    found = answers(nearest_vectors(table, F.col("vec_id") % 20 == 0, k=10))
    assert set(found) == {i for i, _ in rows if i % 20 == 0}
    right = 0
    scores = {}
    for query, got in found.items():
        expected = brute(rows, query, 10)
        scores = dict(brute(rows, query, len(rows)))
        assert len(got) == 10 and all(scores[i] == s for i, s in got)
        assert got == sorted(got, key=lambda x: (-x[1], x[0]))
        right += len(set(got) & set(expected))
    assert right >= 0.9 * 10 * len(found)


def test_fewer_vectors_than_asked_for(spark):
    rows = [(0, [1.0, 0.0]), (1, [-1.0, 0.0]), (2, [0.0, 3.0])]
    table = spark.createDataFrame([(*r, 0, "") for r in rows + rows[1:2]], SCHEMA)
    assert answers(nearest_vectors(table, F.col("vec_id") == 0)) == {0: [(2, 0.0), (1, -1.0)]}
    assert nearest_vectors(table.where("vec_id = 0"), F.lit(True)).count() == 0
    assert nearest_vectors(table.limit(0), F.lit(True)).columns == ["query_id", "rank", "id", "score"]


def test_own_cell_comes_first_and_no_cell_twice():
    sets = likely_perturbations(4, 40)
    assert sets[0] == () and sets[1] == (0,) and len(set(sets)) == 40
    assert all(7 - r not in s for s in sets for r in s)
    tables = Tables.draw(3, 1.0, 2, 16, 1).cut(4, 0.7)
    unit = np.random.default_rng(3).normal(size=(50, 3))
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    visits, cells = tables.visits(unit), tables.cells(unit)
    assert (visits[:, :2] == cells).mean() > 0.95  # Apart from rounding, a vector begins in its own cell.
    assert all(len(set(row)) == len(row) for row in visits.tolist())
