"""Language of a text, from character language models.

One interpolated Kneser-Ney model of character 4-grams is trained for each language. All
models share sorted arrays of n-grams, in which a gram's row holds its log-probability in
every language, so a text is scored for all languages with one search for each character.
The language with the lowest cross-entropy for each character wins. How far it must lie ahead
to be trusted, and what cross-entropy is still ordinary, is calibrated on further labelled
texts that the models have not seen.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import lru_cache
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.llm.words import stretches

ORDER = 4
DISCOUNT = 0.75
# Characters a text can be written in, for the share of those never seen.
ALPHABET = 1 << 12
TEXTS_PER_LANGUAGE = 1000
# Languages with fewer texts learn from all of them and are not calibrated.
FEW_TEXTS = 25
# Texts on other subjects differ by some share of the usual cross-entropy, however alike the calibrated ones are.
LEAST_SPREAD = 0.03


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _characters(column: pa.Array):
    """Per slice: packed 4-grams ending at each character, the rows and offsets of texts, and letters in each.

    Characters are in lower case; whatever is no letter counts as a blank. Each takes 16 bits.
    A long text comes in several pieces, each read as if it followed blanks.
    """
    for rows, part in stretches(pc.utf8_lower(column)):
        points = np.frombuffer(part.data.tobytes().decode().encode("utf-32-le"), np.uint32)
        offsets = np.concatenate([[0], np.cumsum((part.data & 0xC0) != 0x80)])[part.offsets]
        letter = _is_letter()[points]
        points = np.where(letter, points & 0xFFFF, 0x20).astype(np.uint64)
        grams = points.copy()
        for back in range(1, ORDER):
            before = np.full(len(points), 0x20, np.uint64)
            before[back:] = points[:-back]
            for k in range(back):
                at = offsets[:-1] + k
                before[at[at < len(points)]] = 0x20
            grams |= before << np.uint64(16 * back)
        yield grams, rows, offsets, np.diff(np.concatenate([[0], np.cumsum(letter)])[offsets])


def _count_grams(batches):
    for batch in batches:
        for language in pc.unique(batch["lang"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for grams, *_ in _characters(texts):
                keys, counts = np.unique(grams, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(counts)], names=["lang", "gram", "n"])


def _locate(ordered: np.ndarray, keys: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(ordered, keys), len(ordered) - 1)
    return np.where(ordered[at] == keys, at, -1)


@dataclass
class Models:
    """For each length from one character up: the sorted n-grams and their log-probabilities,
    and the sorted contexts with the logarithm of what they leave to shorter ones."""

    languages: list[str]
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    @classmethod
    def fit(cls, languages: list[str], counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> "Models":
        tables = {}
        for language in languages:
            grams, n = counts[language]
            for length in range(ORDER, 0, -1):
                tables[language, length] = grams, n
                # How many different characters come before the shorter gram.
                grams, n = np.unique(grams & np.uint64((1 << 16 * (length - 1)) - 1), return_counts=True)
        model = cls(languages)
        for length in range(1, ORDER + 1):
            every = np.unique(np.concatenate([tables[x, length][0] for x in languages]))
            contexts = np.unique(every >> np.uint64(16))
            scores, leaves = np.zeros((len(every), len(languages)), np.float32), np.zeros((len(contexts), len(languages)), np.float32)
            shorter = model.score(every & np.uint64((1 << 16 * (length - 1)) - 1), length - 1)
            inside = _locate(contexts, every >> np.uint64(16))
            for k, language in enumerate(languages):
                grams, n = tables[language, length]
                context = _locate(contexts, grams >> np.uint64(16))
                total = np.bincount(context, n, len(contexts))
                kinds = np.bincount(context, minlength=len(contexts))
                left = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1)
                own = np.zeros(len(every))
                own[_locate(every, grams)] = (n - DISCOUNT) / total[context]
                scores[:, k] = np.log(own + left[inside] * np.exp(shorter[:, k]))
                leaves[:, k] = np.log(left)
            model.levels.append((every, scores, contexts, leaves))
        return model

    def score(self, grams: np.ndarray, length: int = ORDER) -> np.ndarray:
        """Log-probability of each gram's last character after the ones before it, per language."""
        if length == 0:
            return np.full((len(grams), len(self.languages)), -np.log(ALPHABET), np.float32)
        every, scores, contexts, leaves = self.levels[length - 1]
        at = _locate(every, grams)
        out = scores[at]
        new = np.flatnonzero(at < 0)
        if len(new):
            unseen = grams[new]
            context = _locate(contexts, unseen >> np.uint64(16))
            out[new] = self.score(unseen & np.uint64((1 << 16 * (length - 1)) - 1), length - 1) + np.where(context[:, None] >= 0, leaves[context], 0)
        return out

    def entropies(self, text: Column) -> Column:
        """Letters, characters, and the cross-entropy for each character in every language."""
        languages = len(self.languages)

        @F.arrow_udf("struct<letters: bigint, length: bigint, entropy: array<double>>")
        def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                letters, lengths, values = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64), np.zeros((len(batch), languages))
                for grams, rows, offsets, known in _characters(batch):
                    sums = np.concatenate([np.zeros((1, languages)), np.cumsum(self.score(grams), axis=0, dtype=np.float64)])
                    letters[rows] += known
                    lengths[rows] += np.diff(offsets)
                    values[rows] += sums[offsets[:-1]] - sums[offsets[1:]]
                values /= np.maximum(lengths, 1)[:, None]
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * languages, pa.int32()), pa.array(values.ravel()))
                yield pa.StructArray.from_arrays([pa.array(letters), pa.array(lengths), lists], ["letters", "length", "entropy"])

        return scored(text)


def _share(counts: dict[str, int], most: int) -> Column:
    """Of how many of the 2**20 hash values texts of a language are taken, for about ``most`` texts."""
    shares = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1 << 20, (most << 20) // n + 1))])
    return shares[F.col("lang")]


@dataclass
class Identifier:
    """Trained models with their calibration."""

    models: Models
    sharpness: float
    usual: dict[str, tuple[float, float]]
    """Mean and spread of the cross-entropy of ordinary texts of each language."""

    @classmethod
    def train(cls, labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
              texts_per_language: int = TEXTS_PER_LANGUAGE) -> "Identifier":
        """Learn from about ``texts_per_language`` texts of each language, and calibrate on a quarter as many others.

        Which texts are taken depends on a hash of the text alone. A language with few texts learns
        from all of them, and no text is rejected as unusual for it. Rows without a text or
        language teach nothing; with no labelled rows at all, every text is undetermined.
        """
        rows = labelled.select(F.col(f"`{text_col}`").alias("text"), F.col(f"`{lang_col}`").alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
        counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
        if not counts:
            return cls(Models([]), 1.0, {})
        draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20))
        share = _share(counts, texts_per_language * 5 // 4)
        set_aside = (draw % 5 == 0) & ~F.col("lang").isin([x for x, n in counts.items() if n < FEW_TEXTS])
        grams = (
            rows.where((draw < share) & ~set_aside).mapInArrow(_count_grams, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
        )
        tables = {}
        for language in sorted(counts):
            own = grams.filter(pc.equal(grams["lang"], language))
            keys = own["gram"].to_numpy().view(np.uint64)
            order = np.argsort(keys)
            if len(keys):
                tables[language] = keys[order], own["n"].to_numpy()[order]
        if not tables:
            return cls(Models([]), 1.0, {})
        models = Models.fit(list(tables), tables)
        scored = rows.where((draw < share) & set_aside).select("lang", models.entropies(F.col("text")).alias("s")).select("lang", "s.*").collect()
        names = {x: k for k, x in enumerate(models.languages)}
        # A filter on letters in the query would score each text twice, with two Python workers for each task.
        kept = [r for r in scored if r["lang"] in names and r["letters"] > 0]
        own = {x: np.array([r["entropy"][k] for r in kept if r["lang"] == x]) for x, k in names.items()}
        own = {x: values for x, values in own.items() if len(values)}
        means = {x: float(values.mean()) for x, values in own.items()}
        pooled = float(np.concatenate([values - means[x] for x, values in own.items()]).std()) if own else 0.0
        # Without texts to calibrate on, nothing is out of the ordinary.
        usual = {x: (means[x], max(pooled, float(own[x].std()), LEAST_SPREAD * means[x])) if x in own else (float(np.log(ALPHABET)), 1.0) for x in names}
        return cls(models, cls._sharpness(kept, names), usual)

    @staticmethod
    def _sharpness(rows: list, names: dict[str, int]) -> float:
        """How strongly a lead in cross-entropy counts, by the likelihood of the true languages."""
        if not rows or len(names) < 2:
            return 10.0
        values = -np.array([r["entropy"] for r in rows]) * np.sqrt([[r["length"]] for r in rows])
        truth = np.array([names[r["lang"]] for r in rows])

        def loss(a: float) -> float:
            z = values * a
            z = z - z.max(axis=1, keepdims=True)
            return float((np.log(np.exp(z).sum(axis=1)) - z[np.arange(len(z)), truth]).mean())

        return min((float(a) for a in np.geomspace(0.05, 50, 40)), key=loss)

    def identify(self, docs: DataFrame, text_col: str = "text", into: str = "language") -> DataFrame:
        """``docs`` with a struct ``into``: ``lang``, ``score`` (0 to 1) and ``rejected``.

        A NULL text, or one without letters, has the language ``und``, the score 0, and is
        rejected. Other texts always get the likeliest language; they are rejected if even that
        explains them far worse than ordinary texts of it. Of equally likely languages the first
        by name wins. A column already called ``into`` is replaced.
        """
        unknown = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
        if not self.models.languages:
            return docs.withColumn(into, unknown)
        languages = F.array(*[F.lit(x) for x in self.models.languages])
        means = F.array(*[F.lit(self.usual[x][0]) for x in self.models.languages])
        spreads = F.array(*[F.lit(self.usual[x][1]) for x in self.models.languages])
        s = F.col(into)
        best = F.array_min(s.entropy)
        place = F.array_position(s.entropy, best).cast("int")
        weight = F.aggregate(s.entropy, F.lit(0.0), lambda sum_, e: sum_ + F.exp((best - e) * F.sqrt(s.length) * self.sharpness))
        mean, spread = F.element_at(means, place), F.element_at(spreads, place)
        # Six times the spread of whole texts and of a single character's share in a short one.
        odd = best > mean + 6 * F.sqrt(spread * spread + mean * mean / s.length)
        found = F.struct(F.element_at(languages, place).alias("lang"), (1 / weight).alias("score"), odd.alias("rejected"))
        scored = docs.withColumn(into, self.models.entropies(F.col(f"`{text_col}`")))
        return scored.withColumn(into, F.when(s.letters > 0, found).otherwise(unknown))
