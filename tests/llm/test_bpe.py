"""Encoding against the tiktoken library, and exact round trips."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken

from gavel.llm.bpe import Merges, Vocabulary, read_ranks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def rank_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.tiktoken")


def made_up_texts():
    """Invented texts: mixed scripts, white space, very long pieces, control characters."""
    r = random.Random(5)
    letters = "abcdefgh  \n\té日本ñ1234'!?🙂st"
    quotes = ["'", "''", "s", "re", "ll", "v", "e", " ", "  ", "\n", "!", "1", "'S", "d", "²", "\u2028"]
    return ["", "a" * 5000, "".join(chr(c) + "a" for c in range(1, 0x3100)),
            *["".join(r.choice(quotes) for _ in range(r.randrange(30))) for _ in range(2000)], "ab" * 9000 + " x", "The cat's hat  is\n1 of 2 é hats. " * 30_000, "the cat's  mat\n\n ", "\x00\x1f  　x", "<|endoftext|>",
            *["".join(r.choice(letters) for _ in range(r.randrange(200))) for _ in range(300)]]


def test_same_ids_as_the_library(spark, rank_file):
    with open(rank_file, "rb") as f:
        library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=read_ranks(f.read()), special_tokens={})
    texts = made_up_texts()
    vocabulary = Vocabulary(spark, rank_file)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(len(texts), None)], "id long, text string")
    coded = docs.withColumn("ids", vocabulary.encode(docs.text)).withColumn("both", vocabulary.round_trip(docs.text))
    rows = coded.withColumn("back", vocabulary.decode(coded.ids)).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        text = row["text"] or ""
        assert row["ids"] == library.encode_ordinary(text)
        assert bytes(row["back"]) == text.encode()
        assert row["both"]["ids"] == row["ids"] and row["both"]["decoded"] == row["back"]
    assert docs.limit(0).select(vocabulary.encode(docs.text)).count() == 0


def test_overlapping_pairs_merge_from_the_left():
    # A made-up vocabulary in which "aa" overlaps itself.
    ranks = {bytes([b]): b for b in range(256)} | {b"aa": 256, b"aaaa": 257, b"ab": 258}
    ids, offsets = Merges(ranks).encode([b"aaaaab", b"aaa", b"", b"ab", b"b"])
    assert ids.tolist() == [257, 258, 256, 97, 258, 98] and offsets.tolist() == [0, 2, 4, 4, 5, 6]
