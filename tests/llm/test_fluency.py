"""The network's gradient, and how it ranks natural and shuffled texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gavel.llm import fluency
from gavel.llm.fluency import SIDES, SIZE, WORDS, Network, _views, train_fluency, train_network


def test_gradient_matches_differences():
    r = np.random.default_rng(2)
    network = Network(np.zeros(0, np.uint64), np.zeros(0, np.int64), r.normal(0, 0.3, SIZE))
    word = r.integers(0, WORDS, 12)
    around = r.integers(0, WORDS, (12, len(SIDES))) + np.arange(len(SIDES)) * (WORDS + 1)
    slope = np.zeros(SIZE)
    network.step(word, around, _views(slope))
    for at in [*np.flatnonzero(slope)[::997], SIZE - 1]:
        costs = []
        for move in (1e-3, -1e-3):
            network.weights[at] += move
            costs.append(-network.step(word, around).sum())
            network.weights[at] -= move
        assert abs((costs[0] - costs[1]) / 2e-3 - slope[at]) < 2e-2


def test_shuffled_texts_are_less_likely(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")).where("lang = 'en' AND n_chars > 500")
    network = train_network(docs)
    # Made-up language in which each word follows from the one before.
    r = random.Random(7)
    chain = lambda n: " ".join(f"v{(start + 7 * k) % 60}" for start in [r.randrange(60)] for k in range(n))
    texts = [chain(200) for _ in range(400)]
    taught = train_network(spark.createDataFrame([(t,) for t in texts], "text string").repartition(2))
    mixed = [" ".join(r.sample(t.split(), 200)) for t in texts[:50]]
    rows = spark.createDataFrame([(t, i < 50) for i, t in enumerate(texts[:50] + mixed)], "text string, natural boolean")
    means = {x["natural"]: x["m"] for x in rows.select("natural", taught.likelihood(F.col("text")).alias("s")).groupBy("natural").agg(F.avg("s.log_likelihood").alias("m")).collect()}
    assert means[True] > means[False] + 100
    total = docs.select(network.likelihood(F.col("text")).alias("s")).agg(F.sum("s.log_likelihood") / F.sum("s.n_words")).first()[0]
    assert total > -np.log(WORDS) + 0.5
    odd = spark.createDataFrame([(None,), ("",)], "text string")
    assert [tuple(x["s"]) for x in odd.select(network.likelihood(odd.text).alias("s")).collect()] == [(0, 0.0)] * 2
    assert train_network(docs.limit(0)).weights.shape == (SIZE,)


@pytest.mark.parametrize("known", [fluency.KNOWN, 50])
def test_every_word_counts(spark, monkeypatch, known):
    monkeypatch.setattr(fluency, "KNOWN", known)
    # Made-up words: 900 that are frequent, 300 found five times each, and some that are never seen.
    texts = [" ".join(f"f{(k * 7 + i) % 900}" for i in range(300)) for k in range(40)] + [" ".join(f"r{i}" for i in range(300))] * 5
    model = train_fluency(spark.createDataFrame([(t,) for t in texts], "text string"))
    counts = {r["word"]: r["n"] for r in model.counts.collect()}
    frequent = set(model.network.frequent.view(np.int64).tolist())
    word = lambda t: int(next(fluency._count_words([{"text": fluency.pa.array([t])}]))["word"][0].as_py())
    rows = [(k, t) for k, t in enumerate(["r1", "r2 r2 r3", "never1", "f1 never2 r4", "", None])]
    docs = spark.createDataFrame(rows, "id long, text string")
    got = {r["id"]: tuple(r["likelihood"]) for r in model.likelihoods(docs).collect()}
    plain = {r["id"]: tuple(r["s"]) for r in docs.select("id", model.network.likelihood(docs.text).alias("s")).collect()}
    for k, text in rows:
        extra = 0.0
        for h in map(word, (text or "").split()):
            if h not in frequent:
                bucket = [n for w, n in counts.items() if w % fluency.BUCKETS == h % fluency.BUCKETS and w not in frequent]
                extra += np.log((counts.get(h, 0) + 0.5) / (sum(bucket) + 0.5 * (len(bucket) + 1)))
        assert got[k] == (plain[k][0], pytest.approx(plain[k][1] + extra))
