"""Ordinal regression: recovery of made-up grades, and held-out accuracy."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from gavel.llm.toxicity import SeverityModel, train_severity


def test_recovers_ordered_grades():
    r = np.random.default_rng(1)
    # Made-up texts: feature 0 adds one grade, feature 1 two, the others nothing.
    there = r.random((3000, 8)) < 0.4
    grade = np.minimum(3, there[:, 0] + 2 * there[:, 1]).astype(int)
    text, feature = np.nonzero(there)
    model = SeverityModel.fit(text, feature, grade)
    assert model.weights[1] > model.weights[0] > max(abs(model.weights[2:]))
    assert (np.diff(model.thresholds) > 0).all()


def test_held_out_accuracy(spark, data_dir):
    docs, labels = (spark.read.parquet(os.path.join(data_dir, "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    held = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0
    model = train_severity(docs, labels.where(~held))
    rows = docs.join(labels.where(held), "doc_id").select("toxic", model.severity(F.col("text")).alias("s")).collect()
    found = [r for r in rows if r["s"]["toxic"]]
    right = sum(r["toxic"] for r in found)
    assert right >= 0.95 * len(found) and right >= 0.75 * sum(r["toxic"] for r in rows)
    odd = spark.createDataFrame([(None,), ("",), ("idiot scum moron",)], "text string")
    assert [r["s"]["toxic"] for r in odd.select(model.severity(odd.text).alias("s")).collect()] == [False, False, True]
    nothing = train_severity(docs, labels.limit(0))
    assert not any(r["s"]["toxic"] for r in odd.select(nothing.severity(odd.text).alias("s")).collect())
