"""Hashed word features of texts, for the classifiers."""

from __future__ import annotations

import numpy as np

from gavel.llm.words import Texts, Words, mix, range_hashes, words

# Letters and digits in lower case; everything else separates words.
_FOLDED = np.array([b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)], np.uint8)
_FOLDED[65:91] += 32


def folded_words(texts: Texts) -> Words:
    """Words of ASCII letters, digits and other characters, A-Z in lower case, without punctuation."""
    return words(Texts(texts.first_row, _FOLDED[texts.data], texts.offsets))


def stems(w: Words, length: int) -> np.ndarray:
    """A hash of the first ``length`` bytes of each longer word, and of shorter words whole."""
    return mix(range_hashes(w.texts.data, w.starts, np.minimum(w.ends, w.starts + length)) + np.uint64(1))


def distinct(text: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each pair of a text and a feature once, in order."""
    order = np.lexsort((feature, text))
    text, feature = text[order], feature[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (feature[1:] != feature[:-1])
    return text[new], feature[new]
