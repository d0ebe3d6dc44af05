"""Allow and block rules for URLs, by host and path, with DataFrame functions only.

A host is written backwards by labels (``blog.example.net`` as ``net.example.blog.``), so a
rule for a host and all its subdomains covers one interval of these keys. Intervals of rules
are nested or apart. The rules' bounds and the hosts are sorted together; a sweep over them
keeps the stack of rules whose interval is open, and each URL takes the first rule of the
stack, longest first, whose path its own begins with.

URLs are dealt to the sweeps at random, and each sweep gets all bounds of the rules, so a
host or suffix that most URLs share does not gather in one task.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URLS_PER_SWEEP = 200_000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case,
    and from there up to ``?``, ``#`` or the end. Both empty for NULL or a URL without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def rule_bounds(rules: DataFrame) -> DataFrame:
    """(key, stack): the rules open from each bound on, longest first.

    ``rules`` has ``rule`` (host and path in one text, like ``example.net/en/``) and
    ``verdict``. An interval opens at the host's key and closes before the next character
    after its final dot. What is open at a bound are the rules of the hosts above it, found
    by its own leading labels.
    """
    split = rules.where("rule IS NOT NULL").select(
        F.translate(F.substring_index("rule", "/", 1), UPPER, LOWER).alias("host"),
        F.expr("substring(rule, length(substring_index(rule, '/', 1)) + 1)").alias("path"), "rule", "verdict")
    hosts = split.withColumn("opens", host_key(F.col("host"))).groupBy("opens").agg(
        F.collect_set(F.struct((-F.length("rule")).alias("order"), "rule", "path", "verdict")).alias("own"))
    labels = F.split("opens", r"\.", -1)
    above = hosts.select("opens", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(labels) - 1), lambda k: F.concat(F.array_join(F.slice(labels, 1, k), "."), F.lit(".")))).alias("up"))
    open_rules = above.join(hosts.select(F.col("opens").alias("up"), "own"), "up")
    at_open = open_rules.groupBy("opens").agg(F.array_sort(F.flatten(F.collect_list("own"))).alias("stack")).select(F.col("opens").alias("key"), "stack")
    closed = F.concat(F.expr("substring(opens, 1, length(opens) - 1)"), F.lit("/"))
    outside = open_rules.groupBy("opens").agg(
        F.array_sort(F.flatten(F.collect_list(F.when(F.col("up") != F.col("opens"), F.col("own"))))).alias("stack")).select(closed.alias("key"), "stack")
    # Where one interval closes and another opens, the opened one counts.
    return at_open.withColumn("rank", F.lit(1)).union(outside.withColumn("rank", F.lit(0))).groupBy("key").agg(F.max_by("stack", "rank").alias("stack"))


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], url_col: str = "url", default: str = "allow") -> DataFrame:
    """``row`` (a struct of all input columns but the URL), ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` are pairs of a rule and its verdict, a list small enough to be written out. A
    rule fits its host and all subdomains if the URL's path begins with the rule's path; the
    longest rule wins, then the first by name. Without a fitting rule, ``rule`` is NULL and the
    verdict is ``default``. NULL URLs and those without ``://`` have an empty host and path
    and fit no rule.
    """
    spark = pages.sparkSession
    written = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(v).alias("verdict")) for r, v in rules]).cast("array<struct<rule:string,verdict:string>>")
    host, path = host_and_path(F.col(f"`{url_col}`"))
    row = F.struct(*[F.col(f"`{c}`") for c in pages.columns if c != url_col])
    sweeps = 1 + pages.select(F.count(F.lit(1))).first()[0] // URLS_PER_SWEEP
    sweeps = max(sweeps, int(spark.conf.get("spark.sql.shuffle.partitions")))
    urls = pages.select(row.alias("row"), host.alias("host"), path.alias("path")).select(
        F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(sweeps)).alias("sweep"), host_key(F.col("host")).alias("key"),
        F.lit(1).alias("kind"), F.lit(None).cast("array<struct<order:int,rule:string,path:string,verdict:string>>").alias("stack"),
        "row", "host", "path")
    bounds = rule_bounds(spark.range(1).select(F.inline(written))).select(
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(sweeps - 1).cast("bigint"))).alias("sweep"), "key", F.lit(0).alias("kind"), "stack")
    sweep = Window.partitionBy("sweep").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    fitting = F.filter(F.col("open"), lambda r: F.startswith(F.col("path"), r.path))
    return (
        urls.unionByName(bounds, allowMissingColumns=True)
        .withColumn("open", F.last("stack", ignorenulls=True).over(sweep)).where("kind = 1")
        .withColumn("fit", F.get(fitting, F.lit(0)))
        .select("row", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", F.lit(default)).alias("verdict"))
    )
