"""Licence notices in texts: which licence family a line or paragraph names or grants.

A logistic regression over words and word pairs tells the families and ordinary text apart.
It is trained on notices in several wordings, on the standard paragraphs of the licences and
on lines of the corpus, and the probability from which a family is believed is calibrated on
lines that it was not trained on. A prediction counts only if the text also shares enough
with a template of that family: words with the licence's name, or word pairs with one of its
standard paragraphs. Names are looked for in each line and across line breaks; paragraphs
(lines between blank lines) that share enough with a standard one are judged as a whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.llm.features import folded_words
from gavel.llm.words import Texts, mix, slices

# How notices name the common public licences.
NAMES = {
    "MIT": ["MIT License", "MIT Licence", "The MIT License (MIT)"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0 license"],
    "GPL": ["GNU General Public License, version 3", "GNU General Public License, version 2", "GNU GPL v3", "GPL-3.0 license"],
    "LGPL": ["GNU Lesser General Public License", "GNU Lesser General Public License, version 3", "LGPL-2.1 license"],
    "AGPL": ["GNU Affero General Public License", "GNU Affero General Public License, version 3"],
    "BSD": ["BSD License", "BSD 3-Clause License", "BSD 2-Clause License", "modified BSD license"],
    "MPL": ["Mozilla Public License", "Mozilla Public License, version 2.0"],
    "CC-BY": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC0": ["CC0 1.0", "Creative Commons Zero public domain dedication"],
    "ISC": ["ISC License"],
    "Unlicense": ["the Unlicense"],
}
WORDINGS = ("Licensed under the {}.", "Licensed under {}.", "Released under the {}.", "This work is licensed under the {}.", "{}",
            "This program is free software under the terms of the {}.", "Distributed under the {}, see the file LICENSE.",
            "This file is made available under {}.", "The source code is available under the {}.", "Copyright (c) 2020 the authors, {}.")
# Standard paragraphs that tell the family, also where they do not name it. The disclaimer of
# warranty is not among them, as several families share it.
PARAGRAPHS = {
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
            "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at",
                   "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."],
    "GPL": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "LGPL": ["This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."],
    "AGPL": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
            "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
            "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."],
    "CC-BY": ["This work is licensed under the Creative Commons Attribution 4.0 International License. To view a copy of this license, visit http://creativecommons.org/licenses/by/4.0/ or send a letter to Creative Commons."],
    "CC-BY-SA": ["This work is licensed under the Creative Commons Attribution-ShareAlike 4.0 International License. To view a copy of this license, visit http://creativecommons.org/licenses/by-sa/4.0/ or send a letter to Creative Commons."],
    "CC-BY-NC": ["This work is licensed under the Creative Commons Attribution-NonCommercial 4.0 International License. To view a copy of this license, visit http://creativecommons.org/licenses/by-nc/4.0/ or send a letter to Creative Commons."],
    "CC0": ["To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide. This software is distributed without any warranty."],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "Unlicense": ["This is free and unencumbered software released into the public domain.",
                  "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."],
}
BITS = 16


def _lines(texts: Texts) -> tuple[Texts, np.ndarray, np.ndarray]:
    """The lines of a slice as texts of their own, the text of each, and its number within it."""
    starts = np.union1d(texts.offsets[:-1], np.flatnonzero(texts.data == 0x0A) + 1)
    starts = starts[starts < len(texts.data)]
    text = np.searchsorted(texts.offsets, starts, side="right") - 1
    return Texts(0, texts.data, np.append(starts, len(texts.data))), text, np.arange(len(starts)) - np.searchsorted(text, text)


def _features(lines: Texts):
    """(line, feature) of each word and each two neighbouring words, and the words."""
    w = folded_words(lines)
    pairs, whole = w.grams(2)
    line = np.concatenate([w.text, w.text[whole]])
    return line, (np.concatenate([w.hashes, mix(pairs[whole])]) >> np.uint64(64 - BITS)).astype(np.int64), w


def _pairs(text: str) -> np.ndarray:
    """The distinct pairs of neighbouring words of a text."""
    pairs, whole = folded_words(next(slices(pa.array([text])))).grams(2)
    return np.unique(pairs[whole])


@dataclass
class LicenceModel:
    families: list[str]
    weights: np.ndarray
    """One row for each feature, one column for ordinary text and for each family."""
    believed: float
    templates: list[np.ndarray]

    @classmethod
    def train(cls, corpus: DataFrame, text_col: str = "text", max_texts: int = 400, rounds: int = 200) -> "LicenceModel":
        """Learn the families from ``NAMES`` and ordinary lines from about ``max_texts`` texts, chosen by a hash.

        Lines of the corpus that share most of their words with a notice teach nothing. A
        corpus without texts leaves the notices alone to learn from.
        """
        families = list(NAMES)
        notices = [(k, w.format(n)) for k, f in enumerate(families, 1) for n in NAMES[f] for w in WORDINGS]
        notices += [(k, p) for k, f in enumerate(families, 1) for p in PARAGRAPHS[f]]
        texts = corpus.select(F.col(f"`{text_col}`").alias("text")).where("text IS NOT NULL")
        share = min(1.0, max_texts / max(1, texts.count()))
        sample = texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
        ordinary = [r[0] for r in sample.select(F.explode(F.split("text", "\n")).alias("line")).where("length(line) > 0").limit(max_texts * 50).collect()]
        model = cls(families, np.zeros((1 << BITS, len(families) + 1)), 0.5, [
            np.unique(np.concatenate([folded_words(next(slices(pa.array([n])))).hashes for n in NAMES[f]])) for f in families])
        rows = [(0, line) for line in ordinary] + notices
        truth = np.array([k for k, _ in rows])
        parts = [(_features(part)[:2], part.first_row) for part in slices(pa.array([t for _, t in rows], pa.string()))]
        line, feature = np.concatenate([f[0] + first for f, first in parts]), np.concatenate([f[1] for f, _ in parts])
        close = np.zeros(len(rows), bool)
        for part in slices(pa.array([t for _, t in rows], pa.string())):
            w = folded_words(part)
            near = np.stack([model._shared(w, len(part), k) for k in range(len(families))]).max(axis=0)
            close[part.first_row: part.first_row + len(part)] = near >= 0.75
        used = (truth > 0) | ~close
        trained, held = used & ((truth > 0) | (np.arange(len(rows)) % 5 > 0)), used & (np.arange(len(rows)) % 5 == 0)
        features, column = np.unique(feature, return_inverse=True)
        own = np.zeros((len(features), len(families) + 1))
        target = np.eye(len(families) + 1)[truth]
        # Families and ordinary text weigh the same, however many lines each has.
        weight = np.where(trained, np.where(truth == 0, 1 / max(1, (trained & (truth == 0)).sum()), 1 / max(1, (trained & (truth > 0)).sum())), 0)[:, None]
        seen = np.full(own.shape, 1e-8)
        for _ in range(rounds):
            step = (model._chances(line, column, own, len(rows)) - target) * weight
            slope = np.stack([np.bincount(column, step[line, k], len(features)) for k in range(step.shape[1])], axis=1) + 1e-6 * own
            seen += slope**2
            own -= 0.3 * slope / np.sqrt(seen)
        model.weights[features] = own
        chance = model._chances(line, feature, model.weights, len(rows))
        wrong = chance[held & (truth == 0)][:, 1:].max(initial=0.0)
        model.believed = float(np.clip(wrong + 0.05, 0.5, 0.9))
        return model

    @staticmethod
    def _chances(line: np.ndarray, column: np.ndarray, weights: np.ndarray, count: int) -> np.ndarray:
        scores = np.stack([np.bincount(line, weights[column, k], count) for k in range(weights.shape[1])], axis=1)
        scores[:, 0] += 0.5
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def _shared(self, w, count: int, family: int) -> np.ndarray:
        """Share of a line's words, five at least, that notices of the family use in the licence's name."""
        known = np.isin(w.hashes, self.templates[family])
        return np.bincount(w.text[known], minlength=count) / np.clip(np.diff(w.first), 1, 4)

    def _named(self, lines: Texts, feature_rows) -> dict[int, tuple[int, float, float]]:
        """For each line that names a licence: the family's number, the probability, and the share of words."""
        line, feature, w = feature_rows
        # Only lines with two words of some licence's name, or with nothing else, can share enough with it.
        known = np.bincount(w.text[np.isin(w.hashes, np.unique(np.concatenate(self.templates)))], minlength=len(lines))
        likely = (known > 0) & (known >= np.minimum(2, np.diff(w.first)))
        if not likely.any():
            return {}
        keep = np.flatnonzero(likely[line])
        place = np.cumsum(likely) - 1
        chance = self._chances(place[line[keep]], feature[keep], self.weights, int(likely.sum()))
        out = {}
        for at, family, probability in zip(np.flatnonzero(likely).tolist(), chance.argmax(axis=1).tolist(), chance.max(axis=1).tolist()):
            if family and probability >= self.believed:
                mine = np.isin(w.hashes[w.first[at]: w.first[at + 1]], self.templates[family - 1]).sum()
                shared = float(min(1.0, mine / min(4, w.first[at + 1] - w.first[at])))
                if shared >= 0.5:
                    out[at] = family, probability, shared
        return out

    def _granted(self, paragraph: str, standard: list[list[np.ndarray]]) -> tuple[int, float, float] | None:
        """The same for a paragraph, with the share of a standard paragraph's word pairs that it has."""
        _, feature, _ = _features(next(slices(pa.array([paragraph]))))
        chance = self._chances(np.zeros(len(feature), np.int64), feature, self.weights, 1)[0]
        family, own = int(chance.argmax()), _pairs(paragraph)
        if not family or chance[family] < self.believed:
            return None
        shared = max(float(np.isin(p, own).mean()) for p in standard[family - 1])
        return (family, float(chance[family]), shared) if shared >= 0.5 else None

    def notices(self, text: Column) -> Column:
        """An array of the notices of a text: ``line`` (from 0) in which the name, or else the paragraph, begins,
        ``family``, ``probability`` and ``shared`` (with the family's template). Empty for NULL and empty texts."""
        standard = [[_pairs(p) for p in PARAGRAPHS[f]] for f in self.families]
        in_standard = np.unique(np.concatenate([p for family in standard for p in family]))
        fewest = min(len(p) for family in standard for p in family) / 2
        in_names = np.unique(np.concatenate([_pairs(n) for f in self.families for n in NAMES[f]]))

        @F.arrow_udf("array<struct<line: int, family: string, probability: double, shared: double>>")
        def found(column: pa.Array) -> pa.Array:
            out: list[list[dict]] = []
            kind = pa.list_(pa.struct([("line", pa.int32()), ("family", pa.string()), ("probability", pa.float64()), ("shared", pa.float64())]))
            for part in slices(column):
                rows: list[list[dict]] = [[] for _ in range(len(part))]
                lines, text_of, number = _lines(part)
                features = _features(lines)
                w = features[2]
                hits = self._named(lines, features)
                read = lambda first, end: lines.data[lines.offsets[first]: lines.offsets[end]].tobytes().decode("utf-8", "replace").replace("\n", " ")
                # A paragraph ends with its text and at lines without words.
                blank = np.diff(w.first) == 0
                new = np.ones(len(lines), bool)
                new[1:] = (text_of[1:] != text_of[:-1]) | blank[1:] | blank[:-1]
                paragraph = np.cumsum(new) - 1
                begins = np.append(np.flatnonzero(new), len(lines))
                pairs, _ = w.grams(2)
                own = paragraph[w.text]
                inside = np.flatnonzero(own[1:] == own[:-1])
                # Names that go on in the next line.
                broken = inside[(w.text[inside] != w.text[inside + 1])]
                for at in np.unique(w.text[broken[np.isin(pairs[broken], in_names)]]).tolist():
                    if at not in hits and at + 1 not in hits:
                        both = next(slices(pa.array([read(at, at + 2)])))
                        hits |= {at: hit for hit in self._named(both, _features(both)).values()}
                grants = []
                common = np.bincount(own[inside[np.isin(pairs[inside], in_standard)]], minlength=len(begins) - 1)
                for at in np.flatnonzero(common >= fewest).tolist():
                    if hit := self._granted(read(begins[at], begins[at + 1]), standard):
                        # One notice for the paragraph, not one more for each of its lines.
                        hits = {k: h for k, h in hits.items() if paragraph[k] != at or h[0] != hit[0]}
                        grants.append((int(begins[at]), hit))
                for at, (family, probability, shared) in sorted([*hits.items(), *grants]):
                    rows[text_of[at]].append({"line": int(number[at]), "family": self.families[family - 1], "probability": probability, "shared": shared})
                out += rows
            return pa.array(out, kind)

        return found(text)
