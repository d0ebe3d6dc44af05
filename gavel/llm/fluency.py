"""Fluency of texts: the log-probability of every word given the words on both its sides.

A small network predicts a word from the two before and the two after it. The sum of these
conditional log-probabilities over a text is its masked pseudo-likelihood; per word, it tells
natural text from shuffled or garbled text.

The vocabulary is counted over the whole corpus. The network knows the most frequent words;
all others share a fixed number of buckets, and the probability of such a word is that of its
bucket times the word's share of the bucket, by the counts of all words. These counts grow with
the corpus and stay a table that texts are joined with; only the most frequent go to the tasks.

Training reads every text once: each task
trains a copy of the network on its own texts, and the copies are averaged, weighted by their
words, first over a small part of the corpus and then, from that start, over the rest. What
leaves a task is one copy of the parameters, combined before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.llm.features import folded_words
from gavel.llm.words import slices
from gavel.operators.graph import checkpointed

# Words are predicted in two steps, a group of words and then one of its members.
GROUPS = MEMBERS = 32
WORDS = GROUPS * MEMBERS
FREQUENT = WORDS * 3 // 4
BUCKETS = WORDS - FREQUENT
# So many further words have their counts sent to the tasks.
KNOWN = 1 << 16
# Added to the count of each word of a bucket, and of one word that the corpus does not have.
UNSEEN = 0.5
SIDES = (-2, -1, 1, 2)
HIDDEN = 16
BATCH = 4096
FIRST_PART = 8
SHAPES = {"inputs": (len(SIDES) * (WORDS + 1), HIDDEN), "group": (HIDDEN + 1, GROUPS), "member": (GROUPS, HIDDEN + 1, MEMBERS)}
SIZE = sum(int(np.prod(s)) for s in SHAPES.values())


def _views(flat: np.ndarray) -> list[np.ndarray]:
    out, at = [], 0
    for shape in SHAPES.values():
        size = int(np.prod(shape))
        out.append(flat[at: at + size].reshape(shape))
        at += size
    return out


def _count_words(batches):
    for batch in batches:
        for part in slices(batch["text"]):
            words, counts = np.unique(folded_words(part).hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"])


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


@dataclass
class Network:
    """``frequent`` has the hashes of words with a number of their own, sorted, and ``numbers`` those numbers."""

    frequent: np.ndarray
    numbers: np.ndarray
    weights: np.ndarray

    def batches(self, column: pa.Array):
        """Per slice the number of each word, the input rows around it, and the words."""
        for part in slices(column):
            w = folded_words(part)
            rare = FREQUENT + (w.hashes % np.uint64(BUCKETS)).astype(np.int64)
            if len(self.frequent):
                at = np.minimum(np.searchsorted(self.frequent, w.hashes), len(self.frequent) - 1)
                word = np.where(self.frequent[at] == w.hashes, self.numbers[at], rare)
            else:
                word = rare
            around = np.full((len(word), len(SIDES)), WORDS)
            for k, side in enumerate(SIDES):
                here = np.arange(max(0, -side), max(0, len(word) - max(0, side)))
                here = here[w.text[here] == w.text[here + side]]
                around[here, k] = word[here + side]
            yield word, around + np.arange(len(SIDES)) * (WORDS + 1), w

    def step(self, word: np.ndarray, around: np.ndarray, slopes: list[np.ndarray] | None = None) -> np.ndarray:
        """Log-probability of each word; with ``slopes``, also adds the gradient of their negative sum to them."""
        inputs, group, member = _views(self.weights)
        hidden = np.ones((len(word), HIDDEN + 1), np.float32)
        hidden[:, :HIDDEN] = np.tanh(inputs[around].sum(axis=1))
        chance = _softmax(hidden @ group)
        rows, own = np.arange(len(word)), word // MEMBERS
        out = np.log(chance[rows, own] + 1e-20)
        back = None
        if slopes is not None:
            chance[rows, own] -= 1
            slopes[1] += hidden.T @ chance
            back = chance @ group.T
        order = np.argsort(own, kind="stable")
        cuts = np.searchsorted(own[order], np.arange(GROUPS + 1))
        for g in range(GROUPS):
            at = order[cuts[g]: cuts[g + 1]]
            if len(at):
                inner, target = _softmax(hidden[at] @ member[g]), word[at] % MEMBERS
                place = np.arange(len(at))
                out[at] += np.log(inner[place, target] + 1e-20)
                if slopes is not None:
                    inner[place, target] -= 1
                    slopes[2][g] += hidden[at].T @ inner
                    back[at] += inner @ member[g].T
        if slopes is not None:
            back = back[:, :HIDDEN] * (1 - hidden[:, :HIDDEN] ** 2)
            cells = (around[:, :, None] * HIDDEN + np.arange(HIDDEN)).ravel()
            slopes[0] += np.bincount(cells, np.repeat(back[:, None, :], len(SIDES), axis=1).ravel(), slopes[0].size).reshape(slopes[0].shape)
        return out

    def each(self, word: np.ndarray, around: np.ndarray) -> np.ndarray:
        """``step`` for any number of words."""
        return np.concatenate([np.zeros(0), *(self.step(word[at: at + BATCH], around[at: at + BATCH]) for at in range(0, len(word), BATCH))])

    def trained(self, column_batches, rate: float):
        """The weights after one pass over the texts of a task, each times its number of words."""
        own = Network(self.frequent, self.numbers, self.weights.copy())
        seen, count = np.full(SIZE, 1e-3, np.float32), 0
        for batch in column_batches:
            for word, around, _ in self.batches(batch["text"]):
                for at in range(0, len(word), BATCH):
                    slope = np.zeros(SIZE, np.float32)
                    some = word[at: at + BATCH]
                    own.step(some, around[at: at + BATCH], _views(slope))
                    slope /= len(some)
                    seen += slope**2
                    own.weights -= rate * slope / np.sqrt(seen)
                    count += len(some)
        if count:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(SIZE), pa.int32()), pa.array(own.weights.astype(float) * count), pa.array(np.full(SIZE, float(count)))], names=["place", "value", "n"])

    def likelihood(self, text: Column) -> Column:
        """A struct: ``n_words`` and ``log_likelihood``, the summed log-probabilities of frequent words
        and of the buckets of all others. Both 0 for NULL and empty texts."""
        @F.arrow_udf("struct<n_words: bigint, log_likelihood: double>")
        def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                counts, sums = [np.zeros(0, np.int64)], [np.zeros(0)]
                for word, around, w in self.batches(batch):
                    each, first = self.each(word, around), w.first
                    total = np.concatenate([[0.0], np.cumsum(each)])
                    counts.append(np.diff(first))
                    sums.append(np.diff(total[first]))
                yield pa.StructArray.from_arrays([pa.array(np.concatenate(counts)), pa.array(np.concatenate(sums))], ["n_words", "log_likelihood"])

        return scored(text)


@dataclass
class Fluency:
    """A network, and the counts of all words: ``word`` and ``n``."""

    network: Network
    counts: DataFrame

    def likelihoods(self, docs: DataFrame, text_col: str = "text", into: str = "likelihood") -> DataFrame:
        """The columns of ``docs`` other than the text, and a struct ``into``: ``n_words`` and
        ``log_likelihood``, the summed log-probabilities of the words. Both 0 for NULL and empty texts."""
        network, row = self.network, f"{into}_row"
        bucket = F.pmod("word", F.lit(BUCKETS)).cast("int")  # The same as of the unsigned hash: BUCKETS is a power of two.
        top = self.counts.orderBy(F.desc("n"), "word").limit(FREQUENT + KNOWN).toArrow()
        known, n = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
        order = np.argsort(known)
        known, logs = known[order], np.log(n[order] + UNSEEN)
        totals = np.full(BUCKETS, UNSEEN)
        others = self.counts.where(~F.col("word").isin(network.frequent.view(np.int64).tolist()))
        for r in others.groupBy(bucket.alias("bucket")).agg((F.sum("n") + UNSEEN * F.count(F.lit(1))).alias("total")).collect():
            totals[r["bucket"]] += r["total"]

        @F.arrow_udf("struct<n_words: bigint, log_likelihood: double, others: array<bigint>>")
        def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                counts, sums, sizes, words = [np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(1, np.int64)], [np.zeros(0, np.int64)]
                for word, around, w in network.batches(batch):
                    each = network.each(word, around)
                    rare = np.flatnonzero(word >= FREQUENT)
                    hashes, count = w.hashes[rare], np.full(len(rare), np.log(UNSEEN))
                    found = np.zeros(len(rare), bool)
                    if len(known):
                        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                        found = known[at] == hashes
                        count[found] = logs[at[found]]
                    each[rare] += count - np.log(totals[word[rare] - FREQUENT])
                    total = np.concatenate([[0.0], np.cumsum(each)])
                    counts.append(np.diff(w.first))
                    sums.append(np.diff(total[w.first]))
                    sizes.append(np.bincount(w.text[rare[~found]], minlength=len(w.first) - 1))
                    words.append(hashes[~found].view(np.int64))
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), pa.array(np.concatenate(words)))
                yield pa.StructArray.from_arrays([pa.array(np.concatenate(counts)), pa.array(np.concatenate(sums)), lists], ["n_words", "log_likelihood", "others"])

        kept = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
        texts = checkpointed(docs.select(*kept, scored(F.col(f"`{text_col}`")).alias(into), F.monotonically_increasing_id().alias(row)))
        # Words that were not sent to the tasks were taken for unseen so far.
        more = (
            texts.select(row, F.explode(f"{into}.others").alias("word")).join(self.counts, "word")
            .groupBy(row).agg(F.sum(F.log((F.col("n") + UNSEEN) / UNSEEN)).alias("more"))
        )
        total = F.col(f"{into}.log_likelihood") + F.coalesce("more", F.lit(0.0))
        return texts.join(more, row, "left").select(*kept, F.struct(F.col(f"{into}.n_words").alias("n_words"), total.alias("log_likelihood")).alias(into))


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word``, a hash, and ``n``, how often ``docs`` have it."""
    texts = docs.select(F.col(f"`{text_col}`").alias("text")).where("text IS NOT NULL")
    return checkpointed(texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))


def train_fluency(docs: DataFrame, text_col: str = "text") -> Fluency:
    """Count all words and train the network on every text of ``docs``."""
    counts = count_words(docs, text_col)
    return Fluency(train_network(docs, text_col, counts=counts), counts)


def train_network(docs: DataFrame, text_col: str = "text", rate: float = 0.1, counts: DataFrame | None = None) -> Network:
    """Train the network on every text of ``docs``; ``counts`` has their words if they are counted already.

    NULL and empty texts teach nothing; without any words, all words are equally likely.
    """
    texts = docs.select(F.col(f"`{text_col}`").alias("text")).where("text IS NOT NULL")
    counts = count_words(docs, text_col) if counts is None else counts
    top = np.array([r["word"] for r in counts.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()], np.int64).view(np.uint64)
    order = np.argsort(top)
    start = np.zeros(SIZE, np.float32)
    _views(start)[0][:] = np.random.default_rng(5).normal(0, 0.1, SHAPES["inputs"])
    network = Network(top[order], order, start)
    early = F.pmod(F.xxhash64("text"), F.lit(FIRST_PART)) == 0
    for part in (early, ~early):
        now = network
        sums = texts.where(part).mapInArrow(lambda batches: now.trained(batches, rate), "place int, value double, n double")
        mean = sums.groupBy("place").agg((F.sum("value") / F.sum("n")).alias("value")).toArrow()
        if mean.num_rows:
            weights = np.zeros(SIZE, np.float32)
            weights[mean["place"].to_numpy()] = mean["value"].to_numpy()
            network = Network(network.frequent, network.numbers, weights)
    return network
