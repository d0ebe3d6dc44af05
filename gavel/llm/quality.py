"""Quality rules: text statistics, and a decision list learned from labelled ones.

Sequential covering learns one rule at a time for the texts labelled as poor. A rule is a
conjunction of thresholds, grown by information gain on two thirds of the rows and pruned on
the rest; texts that a rule covers are set aside before the next is learned. The finished list
is an ordered Spark conditional expression, so applying it needs no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.llm.words import Texts, mix, range_hashes, slices, words

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks")

# What the rules may ask about: shares and means, so that they hold for texts of any length.
FEATURES = {
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
}

_IN = {name: np.isin(np.arange(256), list(found)) for name, found in {
    "symbol": SYMBOLS, "capital": range(65, 91), "mark": [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]}.items()}


def _within(sums: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(sums, dtype=np.int64)])
    return np.diff(total[offsets])


def _repeat_words(w) -> np.ndarray:
    """Words that lie in a run of five words found at least twice in their text."""
    grams, whole = w.grams(WINDOW)
    at = np.flatnonzero(whole)
    keys = mix(grams[at] + w.text[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    twice = at[counts[which] > 1]
    cover = np.zeros(len(w.hashes) + 1, np.int64)
    cover[twice] += 1
    cover[twice + WINDOW] -= 1
    return _within(np.cumsum(cover[:-1]) > 0, w.first)


def _repeated_lines(texts: Texts, w) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    breaks = np.flatnonzero(texts.data == 0x0A)
    starts = np.union1d(texts.offsets[:-1][np.diff(texts.offsets) > 0], breaks + 1)
    starts = starts[starts < len(texts.data)]
    text = np.searchsorted(texts.offsets, starts, side="right") - 1
    ends = np.minimum(np.append(starts[1:], len(texts.data)), texts.offsets[text + 1])
    ends = ends - (texts.data[np.maximum(ends - 1, 0)] == 0x0A)
    full = np.searchsorted(w.starts, starts) < np.searchsorted(w.starts, ends)
    starts, ends, text = starts[full], ends[full], text[full]
    keys = mix(range_hashes(texts.data, starts, ends) + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    later = np.ones(len(keys), bool)
    later[np.unique(keys, return_index=True)[1]] = False
    return np.bincount(text[later], minlength=len(texts))


def text_counts(text: Column) -> Column:
    """A struct of counts over the whole text (``COUNTS``); all zero for a NULL or empty one."""

    @F.arrow_udf("struct<" + ", ".join(f"{c}: bigint" for c in COUNTS) + ">")
    def counted(column: pa.Array) -> pa.Array:
        out = [np.zeros((len(COUNTS), 0), np.int64)]
        for part in slices(column):
            w = words(part)
            inside = np.zeros(len(part.data) + 1, np.int8)
            inside[w.starts] += 1
            inside[w.ends] -= 1
            letters = np.cumsum(inside[:-1], dtype=np.int8).astype(bool) & ((part.data & 0xC0) != 0x80)
            out.append(np.stack([np.diff(w.first), _within(letters, part.offsets), _within(_IN["symbol"][part.data], part.offsets),
                                 _repeated_lines(part, w), _repeat_words(w), _within(_IN["capital"][part.data], part.offsets), _within(_IN["mark"][part.data], part.offsets)]))
        return pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(out, axis=1)], list(COUNTS))

    return counted(text)


@dataclass
class DecisionList:
    """Rules for poor texts, in the order learned: each a list of (feature, at least, threshold)."""

    rules: list[list[tuple[str, bool, float]]]

    def passes(self) -> Column:
        """True unless a rule covers the row; the row has the columns named in ``COUNTS``."""
        out = None
        for rule in self.rules:
            covered = F.lit(True)
            for name, above, threshold in rule:
                value = F.expr(FEATURES[name])
                covered = covered & (value >= threshold if above else value < threshold)
            out = F.when(covered, False) if out is None else out.when(covered, False)
        return F.lit(True) if out is None else out.otherwise(True)


def _covers(rule: list, x: np.ndarray, names: list[str]) -> np.ndarray:
    out = np.ones(len(x), bool)
    for name, above, threshold in rule:
        out &= (x[:, names.index(name)] >= threshold) == above
    return out


def _grow(x: np.ndarray, poor: np.ndarray, names: list[str]) -> list:
    """Add the threshold of the highest gain until the rule covers poor texts only."""
    rule, inside = [], np.ones(len(x), bool)
    while len(rule) < 4 and poor[inside].any() and not poor[inside].all():
        best = (0.0, None)
        base = np.log2(poor[inside].mean())
        for k, name in enumerate(names):
            for threshold in np.unique(np.quantile(x[inside & poor, k], np.linspace(0.02, 0.98, 33))).tolist():
                for above in (True, False):
                    now = inside & ((x[:, k] >= threshold) == above)
                    hits = (now & poor).sum()
                    if hits:
                        gain = hits * (np.log2(hits / now.sum()) - base)
                        best = max(best, (gain, (name, above, threshold)), key=lambda b: b[0])
        if best[1] is None:
            break
        rule.append(best[1])
        inside &= _covers([best[1]], x, names)
    return rule


def learn_rules(rows: np.ndarray, poor: np.ndarray, names: list[str], precision: float = 0.95, least: int = 5) -> DecisionList:
    """Learn a decision list; a rule must keep ``precision`` on rows that it was not grown on.

    Stops at the first rule that covers fewer than ``least`` poor rows or is less precise.
    """
    rules, left = [], np.ones(len(rows), bool)
    held = np.arange(len(rows)) % 3 == 0
    while (left & poor & ~held).sum() >= least:
        rule = _grow(rows[left & ~held], poor[left & ~held], names)
        x, y = rows[left & held], poor[left & held]

        def worth(r: list) -> float:
            covered = _covers(r, x, names)
            return ((covered & y).sum() - (covered & ~y).sum()) / max(1, covered.sum()) + 1e-6 * covered.sum()

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        covered = _covers(rule, rows, names) & left
        unseen = covered & held
        if not rule or (covered & poor).sum() < least or not unseen.any() or poor[unseen].mean() < precision or poor[covered].mean() < precision:
            break
        rules.append(rule)
        left &= ~covered
    return DecisionList(rules)


def train_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", max_rows: int = 20_000) -> DecisionList:
    """Learn from the texts labelled 1 (good) or 0 (poor), at most about ``max_rows`` of them.

    Which rows are taken depends on a hash of their id. Rows without a text, id or label teach
    nothing; without labelled rows the list is empty and passes every text.
    """
    known = labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").alias("label")).where("id IS NOT NULL AND label IS NOT NULL")
    share = min(1.0, max_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")).where("text IS NOT NULL")
    counts = texts.join(F.broadcast(chosen), "id").select("id", "label", text_counts(F.col("text")).alias("c")).select("id", "label", "c.*")
    rows = counts.selectExpr("id", "label", *[f"{e} AS {n}" for n, e in FEATURES.items()]).orderBy("id").toPandas()
    return learn_rules(rows[list(FEATURES)].to_numpy(float), rows["label"].to_numpy() == 0, list(FEATURES))
