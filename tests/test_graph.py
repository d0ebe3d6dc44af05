"""Connected components against hand-made graphs."""

from __future__ import annotations

import random

from gavel.operators import graph


def test_long_chain_needs_few_rounds(spark):
    nodes = list(range(1000))
    random.Random(3).shuffle(nodes)
    edges = spark.createDataFrame(list(zip(nodes, nodes[1:])), "a long, b long")
    rounds: list[int] = []
    labels = graph.components(edges, rounds).collect()
    assert len(labels) == 1000 and {r["component"] for r in labels} == {0}
    assert len(rounds) <= 20


def test_odd_edges(spark):
    edges = spark.createDataFrame([(5, 5), (1, 2), (2, 1), (2, 3), (None, 9), (7, None), (8, 6)], "x long, y long")
    got = {r["node"]: r["component"] for r in graph.components(edges).collect()}
    assert got == {5: 5, 1: 1, 2: 1, 3: 1, 8: 6, 6: 6}
    assert graph.components(edges.limit(0)).count() == 0


def test_sessions_with_one_user_add_no_edges(spark):
    # Sessions 1 to 50 have a user each; 60 and 61 share user 70, and 61 has user 71 too.
    pairs = [(s, (1, str(s))) for s in range(1, 51)] + [(60, (1, "70")), (61, (1, "70")), (61, (1, "71")), (62, (2, None)), (63, (2, None))]
    edges = spark.createDataFrame(pairs, "session_id long, user struct<house_id: long, user_id: string>")
    left: list[int] = []
    got = {r["session_id"]: (r["component_id"], r["sessions"], r["users"]) for r in graph.session_components(edges, left).collect()}
    assert got == {**{s: (s, 1, 1) for s in range(1, 51)}, 60: (60, 2, 2), 61: (60, 2, 2), 62: (62, 2, 1), 63: (62, 2, 1)}
    assert max(left) == 1
