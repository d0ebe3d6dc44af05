"""The corpus operators applied to whole tables.

Each function takes a session and the folder holding ``documents``, ``pages``, ``benchmark``,
``labels`` and ``embeddings`` (one ``<name>.parquet`` each) and returns the full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.alignment import Tokenizers, with_support
from gavel.llm.benchmarks import with_benchmark_matches
from gavel.llm.bpe import Vocabulary
from gavel.llm.clusters import cluster_vectors
from gavel.llm.fluency import train_fluency
from gavel.llm.language import Identifier
from gavel.llm.licences import LicenceModel
from gavel.llm.neardup import near_duplicates
from gavel.llm.nearest import nearest_vectors
from gavel.llm.quality import text_counts, train_rules
from gavel.llm.repeats import remove_repeats
from gavel.llm.toxicity import train_severity
from gavel.llm.urls import judge_urls

BATCH_ROWS = 1000
RANK_FILE = "byte_bpe_50k.tiktoken"
URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def read(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """An input table. Its rows go to Python workers in small batches, as texts can be long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return spark.read.parquet(f"{input_dir.rstrip('/')}/{name}.parquet")


def vocabulary(spark: SparkSession, folder: str | None = None) -> Vocabulary:
    """The vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)
    return Vocabulary(spark, path if "://" in path else f"file://{path}")


def benchmark_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every benchmark item found in a document: ids, character positions and edits."""
    docs = read(spark, input_dir, "documents").select("doc_id", "text")
    found = with_benchmark_matches(docs, read(spark, input_dir, "benchmark"))
    return found.select("doc_id", F.explode("benchmark_matches").alias("m")).select("doc_id", "m.*")


def token_digests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per document the number of its tokens, and digests of the token ids and of the decoded text."""
    coded = read(spark, input_dir, "documents").select("doc_id", vocabulary(spark).round_trip(F.col("text")).alias("t"))
    return coded.select("doc_id", "t.*").select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def toxic_severity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per document its expected severity (0 to 3), its likeliest grade, and whether it is toxic."""
    docs = read(spark, input_dir, "documents").select("doc_id", "text")
    model = train_severity(docs, read(spark, input_dir, "labels"))
    return docs.select("doc_id", model.severity(F.col("text")).alias("s")).select("doc_id", "s.*")


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per page the host and path of its URL, the rule that decides on it, and the verdict."""
    pages = read(spark, input_dir, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).select("row.page_id", "host", "path", "rule", "verdict")


def fluency(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per document the log-probability of its words given their neighbours, in total and for each word."""
    docs = read(spark, input_dir, "documents").select("doc_id", "text")
    return train_fluency(docs).likelihoods(docs, into="s").select(
        "doc_id", "s.*", F.when(F.col("s.n_words") > 0, F.col("s.log_likelihood") / F.col("s.n_words")).alias("mean_log_likelihood"))


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per document its counts, whether it fails the fixed limits, and whether it is kept.

    The fixed limits ask for ten words, and for at most a fifth of them in repeated runs; what
    passes is judged by the rules learned from the labelled documents.
    """
    docs = read(spark, input_dir, "documents").select("doc_id", "text")
    rules = train_rules(docs, read(spark, input_dir, "labels"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        docs.select("doc_id", text_counts(F.col("text")).alias("c")).select("doc_id", "c.*")
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                failed.alias("base_failed"), (~failed & rules.passes()).alias("kept"))
    )


def licence_notices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every line or paragraph of a document that names or grants a licence: the family, its probability and the share of its template."""
    docs = read(spark, input_dir, "documents").select("doc_id", "text")
    model = LicenceModel.train(docs)
    return docs.select("doc_id", F.explode(model.notices(F.col("text"))).alias("n")).select("doc_id", "n.*")


def near_duplicate_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per document the class of documents that it is linked to, and the number of its links."""
    return near_duplicates(read(spark, input_dir, "documents")).withColumnRenamed("id", "doc_id")


def texts_without_repeats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per document its words, those removed as repeats of earlier passages, and a digest of the rest."""
    docs = read(spark, input_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def taught() -> Column:
    """Documents that the language models may learn from; a third is held out by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 != 1


def languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per document its predicted language with a score, and whether it was held out from training."""
    docs = read(spark, input_dir, "documents").select("doc_id", "text", "lang")
    identifier = Identifier.train(docs.where(taught()))
    return identifier.identify(docs).select(
        "doc_id", F.coalesce(~taught(), F.lit(False)).alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score", "language.rejected")


def token_alignment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per document how the tokens of two tokenizers align, and how common its links are in the corpus."""
    tokenizers = Tokenizers(spark)
    aligned = read(spark, input_dir, "documents").select("doc_id", tokenizers.align(F.col("text")).alias("t")).select("doc_id", "t.*")
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    return with_support(aligned.withColumn("groups_sha256", digest).drop("groups"), tokenizers.second_size).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def vector_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per vector its cluster and squared distance, with the sums of distances and a digest of the centroid."""
    found = cluster_vectors(read(spark, input_dir, "embeddings"))
    sums = found.assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = sums.agg(F.sum("cluster_inertia").alias("inertia"))
    digests = spark.createDataFrame([(k, ",".join(map(str, c))) for k, c in enumerate(found.centroids)], "cluster int, components string")
    digests = digests.select("cluster", F.sha2(F.col("components").cast("binary"), 256).alias("centroid_sha256"))
    # One row for each centroid.
    about = sums.crossJoin(total).join(digests, "cluster")
    return found.assigned.withColumnRenamed("id", "vec_id").join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def similar_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """For every twentieth vector by id its 20 nearest by inner product."""
    found = nearest_vectors(read(spark, input_dir, "embeddings"), F.col("vec_id") % 20 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
