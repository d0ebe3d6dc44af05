"""Text counts against a plain count, and learned rules on labelled texts."""

from __future__ import annotations

import os
import random
import re

from pyspark.sql import functions as F

from gavel.llm.quality import text_counts, train_rules


def plain(text):
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
    inside = {i + k for i, x in enumerate(windows) if windows.count(x) > 1 for k in range(5)}
    lines, repeated = set(), 0
    for line in text.split("\n"):
        repeated += bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines
        lines.add(line)
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside)


def test_counts_match_plain_counts(spark):
    r = random.Random(3)
    parts = ["a", "b", "é#", "日", " ", " ", "\n", "\n", "\t", "\r\n", "a b\n", "x y z x y z ", "|"]
    texts = ["".join(r.choice(parts) for _ in range(r.randrange(60))) for _ in range(800)] + [None, "", "\n", "a\na", "a\na\n"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    for row in docs.select("text", text_counts(F.col("text")).alias("c")).collect():
        assert tuple(row["c"])[:5] == plain(row["text"]), repr(row["text"])


def test_learned_rules_keep_good_texts(spark, data_dir):
    docs, labels = (spark.read.parquet(os.path.join(data_dir, "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    held = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)) == 0
    rules = train_rules(docs, labels.where(~held))
    judged = docs.join(labels.where(held), "doc_id").select("quality", text_counts(F.col("text")).alias("c")).select("quality", "c.*")
    got = judged.groupBy("quality").agg(F.avg(rules.passes().cast("int"))).collect()
    kept = {r[0]: r[1] for r in got}
    assert rules.rules and kept[1] > 0.99 and kept[0] < 0.3
    assert train_rules(docs, labels.limit(0)).rules == []
