"""Token alignment, against both tokenizers over whole texts and plain counting."""

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gavel.llm.alignment import BYTE_FILE, PIECE_FILE, Tokenizers, byte_vocabulary, cut_groups, piece_bytes, with_support

FOLDER = os.environ.get("TOKENIZER_DIR")
needs_files = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


def test_groups_end_where_both_sides_do():
    random = np.random.default_rng(4)
    for _ in range(300):
        size = int(random.integers(1, 400))
        share = random.uniform(0, 0.5)
        a, b = (np.append(np.flatnonzero(random.uniform(size=size) > share), size) for _ in "ab")
        both = np.intersect1d(a, b)
        expected = np.stack([np.searchsorted(a, both) + 1, np.searchsorted(b, both) + 1], axis=1)
        assert (cut_groups(a.tolist(), b.tolist()) == expected).all()


def plain(texts):
    """Tokens, groups and links of each text, by the tokenizers' own encoders."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(os.path.join(FOLDER, BYTE_FILE))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(FOLDER, PIECE_FILE))
    with open(os.path.join(FOLDER, BYTE_FILE), "rb") as file:
        spelled = {k: v for v, k in byte_vocabulary(file.read()).items()}
    out = []
    for text in texts:
        a = [(k, spelled[k]) for k in first.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(k, piece_bytes(second.id_to_piece(k))) for k in second.encode(text)] if text else []
        groups, whole = [], (" " + text).encode()
        if not text or b"".join(s for _, s in a) != whole or b"".join(s for _, s in b) != whole:
            out.append([])
            continue
        while a:
            left, right = [a.pop(0)], [b.pop(0)]
            while (d := sum(len(s) for _, s in left) - sum(len(s) for _, s in right)) != 0:
                (right if d > 0 else left).append((b if d > 0 else a).pop(0))
            groups.append(([k for k, _ in left], [k for k, _ in right]))
        out.append(groups)
    return out


@needs_files
def test_texts_equal_whole_encoding(spark):
    texts = ["The cat sat on the mat.", "the cat  sat\n\n on\tthe  mat ", "", None, " ", "   leading", "trailing   ", "naïve façade 🙂 東京 ab́ ́x",
             "a▁b stands for a blank", "<|endoftext|> <s> <0x41> it's we'll 12345", "don't  'tis", "a b  c", "x" * 3000 + " y" * 500,
             "The cat sat on the mat."]
    rows = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id int, text string, links string")
    tokenizers = Tokenizers(spark)
    aligned = rows.select("doc_id", tokenizers.align(F.col("text")).alias("t")).select("doc_id", "t.*")
    got = {r["doc_id"]: r for r in with_support(aligned, tokenizers.second_size).collect()}
    expected = plain([t or "" for t in texts])
    links = [[(x, y) for a, b in groups for x in a for y in b] for groups in expected]
    counts = Counter(pair for own in links for pair in set(own))
    highest = Counter()
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    assert sum(map(bool, expected)) == 11
    for k, groups in enumerate(expected):
        r = got[k]
        assert r["groups"] == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups), texts[k]
        assert (r["n_a"], r["n_b"], r["n_groups"]) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups))
        assert (r["n_links"], r["count_sum"]) == (len(links[k]), sum(counts[p] for p in links[k]))
        assert r["n_best"] == sum(counts[p] == highest[p[0]] for p in links[k])


@needs_files
def test_empty_table(spark):
    tokenizers = Tokenizers(spark)
    aligned = spark.createDataFrame([], "text string").select(tokenizers.align(F.col("text")).alias("t")).select("t.*")
    assert with_support(aligned, tokenizers.second_size).count() == 0
