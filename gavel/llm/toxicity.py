"""Severity of toxic language, by ordinal regression on sparse text features.

A cumulative-link model gives a text one score, the sum of the weights of its words and word
beginnings, and ordered thresholds turn it into the probability of each grade: all grades
share the weights. Its expected grade is the severity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.llm.features import distinct, folded_words, stems
from gavel.llm.words import slices

BITS = 20
# Word beginnings of these many bytes are features, for words that differ only in their ending.
STEMS = (4, 5, 6, 7, 8)
GRADES = 4
# How many standard errors a feature must be more frequent in toxic texts than in all.
TELLING = 5.0


def _sparse(column: pa.Array, wanted: np.ndarray | None = None):
    """Per slice its first row, the (text, feature) pairs, and the number of texts; only ``wanted`` features, if given."""
    table = None
    if wanted is not None:
        table = np.zeros(1 << BITS, bool)
        table[wanted] = True
    for part in slices(column):
        w = folded_words(part)
        texts, features = [], []
        for hashes in (w.hashes, *(stems(w, length) for length in STEMS)):
            feature = (hashes >> np.uint64(64 - BITS)).astype(np.int64)
            at = slice(None) if table is None else np.flatnonzero(table[feature])
            texts.append(w.text[at])
            features.append(feature[at])
        yield part.first_row, *distinct(np.concatenate(texts), np.concatenate(features)), len(part)


def _labelled_features(batches):
    for batch in batches:
        ids = batch["id"].to_numpy(zero_copy_only=False)
        labels = batch["label"].to_numpy(zero_copy_only=False)
        for first, text, feature, _ in _sparse(batch["text"]):
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[first + text]), pa.array(labels[first + text], pa.int32()), pa.array(feature, pa.int32())], names=["id", "label", "feature"])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class SeverityModel:
    """Feature weights and the ordered thresholds between grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(cls, text: np.ndarray, feature: np.ndarray, grade: np.ndarray, rounds: int = 1500, shrink: float = 1e-5) -> "SeverityModel":
        """Maximum likelihood by adaptive gradient steps; ``text`` and ``feature`` are the sparse rows of ``grade``."""
        features, column = np.unique(feature, return_inverse=True)
        levels = int(grade.max()) if len(grade) else 0
        if not levels:
            return cls(np.zeros(0, np.int64), np.zeros(0), np.array([np.inf]))
        weights, cuts = np.zeros(len(features)), np.linspace(2, 2 + levels - 1, levels)
        seen_w, seen_c = np.full(len(features), 1e-8), np.full(levels, 1e-8)
        for _ in range(rounds):
            score = np.bincount(text, weights[column], len(grade))
            bounds = np.concatenate([[-np.inf], cuts, [np.inf]])
            upper, lower = _logistic(bounds[grade + 1] - score), _logistic(bounds[grade] - score)
            chance = np.maximum(upper - lower, 1e-9)
            slope = (1 - upper - lower) / len(grade)
            step = np.bincount(column, slope[text], len(features)) + shrink * weights
            high, low = upper * (1 - upper) / chance, lower * (1 - lower) / chance
            move = np.array([low[grade == k + 1].sum() - high[grade == k].sum() for k in range(levels)]) / len(grade)
            seen_w += step**2
            seen_c += move**2
            weights -= 0.3 * step / np.sqrt(seen_w)
            cuts = np.maximum.accumulate(cuts - 0.1 * move / np.sqrt(seen_c) + 1e-6 * np.arange(levels))
        return cls(features, weights, cuts)

    def scores(self, text: np.ndarray, feature: np.ndarray, count: int) -> np.ndarray:
        if not len(self.features):
            return np.zeros(count)
        at = np.minimum(np.searchsorted(self.features, feature), len(self.features) - 1)
        return np.bincount(text, np.where(self.features[at] == feature, self.weights[at], 0), count)

    def severity(self, text: Column) -> Column:
        """A struct: ``severity`` (expected grade), ``grade`` (likeliest) and ``toxic`` (likelier than not above grade 0).

        NULL and empty texts have no features and get the grade that this implies.
        """
        @F.arrow_udf("struct<severity: double, grade: int, toxic: boolean>")
        def judged(column: pa.Array) -> pa.Array:
            scores = np.concatenate([np.zeros(0), *(self.scores(t, f, n) for _, t, f, n in _sparse(column))])
            above = _logistic(scores[:, None] - self.thresholds[None, :])
            each = -np.diff(np.concatenate([np.ones((len(scores), 1)), above, np.zeros((len(scores), 1))], axis=1), axis=1)
            return pa.StructArray.from_arrays(
                [pa.array(above.sum(axis=1)), pa.array(each.argmax(axis=1), pa.int32()), pa.array(above[:, 0] >= 0.5)], ["severity", "grade", "toxic"])

        return judged(text)


def _grades(text: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Grade 0 for texts that aren't toxic; toxic ones in equal parts from 1 up, by how many telling features they have."""
    count = np.bincount(text, minlength=len(toxic))
    cuts = np.quantile(count[toxic], np.arange(1, GRADES - 1) / (GRADES - 1))
    return np.where(toxic, 1 + np.searchsorted(cuts, count, side="left"), 0)


def train_severity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", max_rows: int = 10_000, most_features: int = 5000) -> SeverityModel:
    """Learn from at most about ``max_rows`` labelled texts, chosen by a hash of their id.

    Labels may be grades (0, 1, 2, ...) or just 0 and 1; toxic texts are then graded by how
    many telling features they contain. Only features that are clearly more frequent in toxic
    texts enter the model, the ``most_features`` clearest of them. Rows
    without text, id or label teach nothing; without labelled toxic rows no text is toxic.
    """
    known = labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").cast("int").alias("label")).where("id IS NOT NULL AND label IS NOT NULL")
    share = min(1.0, max_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    texts = docs.select(F.col(f"`{id_col}`").cast("bigint").alias("id"), F.col(f"`{text_col}`").alias("text")).where("text IS NOT NULL")
    pairs = texts.join(F.broadcast(chosen), "id").select("id", "label", "text").mapInArrow(_labelled_features, "id long, label int, feature int")
    sizes = pairs.groupBy("feature").agg(F.count(F.lit(1)).alias("n"), F.sum((F.col("label") > 0).cast("int")).alias("toxic"))
    counts = sizes.where("n >= 5").toArrow()
    n, hits, feature = (counts[c].to_numpy().astype(np.int64) for c in ("n", "toxic", "feature"))
    rows = texts.join(F.broadcast(chosen), "id").agg(F.count(F.lit(1)), F.sum((F.col("label") > 0).cast("int"))).first()
    total, bad = rows[0], rows[1] or 0
    if not bad or bad == total:
        return SeverityModel.fit(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    rate = bad / total
    apart = (hits - n * rate) / np.sqrt(n * rate * (1 - rate))
    best = feature[np.lexsort((feature, -apart))[: min(most_features, int((apart >= TELLING).sum()))]]
    wanted = F.broadcast(docs.sparkSession.createDataFrame([(int(f),) for f in best], "feature int"))
    # A text without any of these features still counts: it comes with the feature -1.
    kept = pairs.join(wanted, "feature").select("id", "label", "feature").union(texts.join(F.broadcast(chosen), "id").select("id", "label", F.lit(-1)))
    table = kept.toArrow()
    ids, text = np.unique(table["id"].to_numpy(), return_inverse=True)
    label, feature = table["label"].to_numpy(), table["feature"].to_numpy().astype(np.int64)
    grade = np.zeros(len(ids), np.int64)
    grade[text] = label
    text, feature = text[feature >= 0], feature[feature >= 0]
    if grade.max() == 1:
        grade = _grades(text, grade == 1)
    return SeverityModel.fit(text, feature, grade)
