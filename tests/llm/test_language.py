"""Language models: probabilities that sum to one, held-out accuracy, and odd texts."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from gavel.llm.language import ALPHABET, Identifier, Models, _characters


def test_probabilities_sum_to_at_most_one():
    grams = next(_characters(pa.array(["abracadabra abra", "banana ab"])))[0]
    model = Models.fit(["x"], {"x": np.unique(grams, return_counts=True)})
    letters = np.array([ord(c) for c in " abcdrn"], np.uint64)
    for context in ("abr", "xyz", " ba"):
        high = sum(ord(c) << 16 * (3 - i) for i, c in enumerate(context))
        seen = np.exp(model.score(letters + np.uint64(high))[:, 0]).sum()
        unseen = np.exp(model.score(np.array([ord("q") + high], np.uint64))[0, 0]) * (ALPHABET - len(letters))
        assert abs(seen + unseen - 1) < 1e-3


def test_held_out_accuracy_and_odd_texts(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    identifier = Identifier.train(docs.where(~held_out))
    got = identifier.identify(docs.where(held_out)).select("lang", F.col("language.lang").alias("found"), "language.rejected").collect()
    assert sum(r["lang"] == r["found"] for r in got) >= 0.97 * len(got)
    assert sum(r["rejected"] for r in got) <= 0.01 * len(got)
    odd = spark.createDataFrame([(None,), ("",), ("123 !?",), ("\U00020000 漢字 漢字 漢字 漢字 漢字 漢字",), ("the and of",)], "text string")
    found = [r["language"] for r in identifier.identify(odd).collect()]
    assert [f["lang"] for f in found[:3]] == ["und"] * 3 and all(f["rejected"] for f in found[:4])
    assert found[4]["lang"] == "en" and not found[4]["rejected"]
    nothing = Identifier.train(docs.limit(0))
    assert {r["language"]["lang"] for r in nothing.identify(odd).collect()} == {"und"}


def test_small_languages_emoji_and_long_texts(spark):
    english = [f"the {a} of the {b} and some more {c} words in it" for a in ("cat", "house", "river") for b in ("town", "king", "year") for c in ("old", "new", "short", "plain")]
    rows = [(t, "en") for t in english] + [("der Hund und die Katze schlafen heute auf dem Dach", "de")]
    identifier = Identifier.train(spark.createDataFrame(rows, "text string, lang string"))
    long = (" ".join(english) + " ") * 400
    asked = spark.createDataFrame([(0, "\U0001F600\U0001F680"), (1, "die Katze und der Hund schlafen"), (2, long), (3, english[0])], "k int, text string")
    found = {r["k"]: r["language"] for r in identifier.identify(asked).collect()}
    assert found[0]["lang"] == "und" and found[0]["score"] == 0
    assert found[1]["lang"] == "de" and not found[1]["rejected"]
    assert found[3]["lang"] == "en" and not found[3]["rejected"]
    # The long text comes in several pieces, which count together like those of a shorter one.
    scores = asked.where("k = 2").select(identifier.models.entropies(F.col("text")).alias("long"), identifier.models.entropies(F.expr("left(text, 100000)")).alias("part")).first()
    assert scores["long"]["length"] == len(long) and found[2]["lang"] == "en"
    assert np.allclose(scores["long"]["entropy"], scores["part"]["entropy"], rtol=0.01)


def test_calibration_scores_each_text_once(spark, monkeypatch):
    # Made-up texts, enough of them for some to be set aside.
    docs = spark.createDataFrame([(f"{word} {k} {word[::-1]}", lang) for lang, word in (("en", "house"), ("sv", "hus")) for k in range(60)], "text string, lang string")
    plans, collect = [], type(docs).collect
    monkeypatch.setattr(type(docs), "collect", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or collect(df))
    Identifier.train(docs)
    assert max(plan.count("ArrowEvalPython") for plan in plans) == 1
