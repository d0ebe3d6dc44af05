"""Preparation of a text corpus for training: from raw documents to token ids.

``STAGES`` are applied in order. Each takes what the one before kept; all but the last return
the columns of the documents they were given. ``run`` writes the result of each stage as
Parquet in the session's shared folder and reads it again, so a lost executor costs no more
than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.benchmarks import with_benchmark_matches
from gavel.llm.language import Identifier
from gavel.llm.neardup import near_duplicates
from gavel.llm.queries import read, taught, vocabulary
from gavel.llm.repeats import remove_repeats
from gavel.session import run_folder


def beside_text(docs: DataFrame) -> DataFrame:
    """Whole rows as ``row`` next to their text, so that no column of theirs can clash with a new one."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("text"))


def known_languages(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Keeps documents in a language that the labelled ones teach; others, and texts without letters, go."""
    identifier = Identifier.train(docs.where(taught()))
    return identifier.identify(beside_text(docs)).where("NOT language.rejected").select("row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates.

    Rows are told apart by a number of their own, so of rows that repeat an id, or have none, only
    near duplicates go. Documents without an id come last.
    """
    folder = run_folder(spark, "numbered")
    beside_text(docs).select(F.monotonically_increasing_id().alias("number"), "row").write.parquet(folder)
    rows = spark.read.parquet(folder)
    classes = near_duplicates(rows.select("number", "row.text"), "number").where("n_links > 0")
    ids = spark.read.parquet(folder).select(F.col("number").alias("id"), F.struct(F.isnull("row.doc_id"), "row.doc_id", "number").alias("place"))
    grouped = classes.join(ids, "id").select("id", "class_id", "place")
    first = grouped.groupBy("class_id").agg(F.min("place").getField("number").alias("first"))
    copies = grouped.join(first, "class_id").where("id != first").select(F.col("id").alias("number"))
    return rows.join(copies, "number", "left_anti").select("row.*")


def without_repeats(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Cuts passages of 20 words that an earlier document has; ``n_chars`` is counted anew."""
    cut = remove_repeats(docs, layout=True).select("row.*", F.col("kept").alias("text"))
    return cut.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    found = with_benchmark_matches(beside_text(docs), read(spark, input_dir, "benchmark"))
    return found.where(F.size("benchmark_matches") == 0).select("row.*")


def tokens(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """The token ids of each document, with its language and source."""
    return docs.select("doc_id", "lang", "source", vocabulary(spark).encode(F.col("text")).alias("token_ids"))


STAGES = [
    ("language", known_languages),
    ("near duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("benchmark passages", without_benchmarks),
    ("tokens", tokens),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    folder, docs = run_folder(spark, "corpus"), read(spark, input_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, input_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
