"""Connected components, and the session–user graph built on them.

Matched bids link a browser session to a ledger user; sessions and users that
link up (directly or through each other) likely belong to one bidder.

``components`` contracts the graph by alternating two steps: every node passes
the smallest neighbour it knows to its larger neighbours, then to its smaller
ones. Paths halve in length each time, so the number of rounds grows with the
logarithm of the longest chain, not with the chain. The edge list never grows,
every step is one aggregation and one join (so a node with very many
neighbours is combined map-side and its join partition can be split), and each
round is checkpointed to keep the lineage short and survive lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.session import checkpoint_root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the session's shared checkpoint folder and read back."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _pass_on(edges: DataFrame, toward_larger: bool) -> DataFrame:
    """One contraction step over edges (a, b) with a > b.

    Toward larger: each node links its larger neighbours to the smallest node
    it sees. Toward smaller: each node links its smaller neighbours, and
    itself, to the smallest of them.
    """
    if toward_larger:
        around = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        return around.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b")))


def components(edges: DataFrame, counts: list | None = None) -> DataFrame:
    """(node, component): the smallest node each node of the graph is connected to.

    ``edges`` has two columns of one orderable type; direction, repeats and
    self-links do not matter, and edges with a NULL end are ignored. Nodes that
    have only self-links get themselves. ``counts`` receives the number of edges
    left after each round.
    """
    left, right = edges.columns
    both = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    loops = both.where("a = b").select("a").distinct()
    current = checkpointed(both.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        mark = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or mark[0] == 0:
            break
        if counts is not None:
            counts.append(mark[0])
        seen = mark
        larger = _pass_on(current, toward_larger=True).distinct()
        current = checkpointed(_pass_on(larger, toward_larger=False).distinct())
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = stars.select("component").distinct().select(F.col("component").alias("node"), "component")
    alone = loops.select(F.col("a").alias("node"), F.col("a").alias("component"))
    return stars.union(roots).union(alone).groupBy("node").agg(F.min("component").alias("component"))


def matched_edges(cascade: DataFrame) -> DataFrame:
    """Distinct (session, user) edges from strict and relaxed ledger matches."""
    return (
        cascade.where(F.col("match_type").isin("strict", "relaxed") & F.col("session_id").isNotNull())
        .select("session_id", F.struct("house_id", "user_id").alias("user"))
        .distinct()
    )


def session_components(edges: DataFrame, counts: list | None = None) -> DataFrame:
    """Per session: the smallest session id of its component, and the number of
    sessions and users in that component.

    Only users are nodes of the graph that is contracted: a session links its
    smallest user to its others, so sessions with one user, mostly the greater
    part, add no edge and take part in no round.
    """
    def known(column: str):
        return F.coalesce(F.col(f"user.{column}").cast("bigint"), F.lit(-1).cast("bigint"))

    # Read by the graph and again to label the sessions.
    pairs = checkpointed(edges.where("session_id IS NOT NULL").select(
        "session_id", F.struct(known("user_id").alias("id"), known("house_id").alias("house")).alias("user")))
    sessions = pairs.groupBy("session_id").agg(F.min("user").alias("first"))
    links = pairs.join(sessions, "session_id").where("user != first").select("first", "user")
    labels = components(links, counts)
    # Users who share no session with others are components of their own.
    users = labels.groupBy("component").agg(F.count(F.lit(1)).alias("users"))
    labelled = sessions.join(labels.withColumnRenamed("node", "first"), "first", "left").select(
        "session_id", F.coalesce("component", "first").alias("component"))
    groups = labelled.groupBy("component").agg(F.min("session_id").alias("component_id"), F.count(F.lit(1)).alias("sessions"))
    sized = groups.join(users, "component", "left").select("component", "component_id", "sessions", F.coalesce("users", F.lit(1).cast("bigint")).alias("users"))
    return labelled.join(sized, "component").select("session_id", "component_id", "sessions", "users")
