"""Matching tracked bids to the authoritative bid ledger.

A tracked bid carries a traffic source and session but no user; a ledger bid
carries the user. Both are keyed by house, lot and amount, so the match is an
equi-join on those three columns with a ranking of each tracked bid's
candidates:

* strict: a candidate whose time gap (both times cut to whole seconds) is at
  most the tolerance; among those, the smallest ledger id as decimal text;
* relaxed: otherwise the candidate nearest in time, either direction, ties to
  the smallest ledger id as text;
* unmatched: no same-amount ledger bid on the lot.

One left join and one ranking window replace three separate passes; the window
is partitioned on the join keys, so it reuses the join's shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions import decimal_text
from gavel.operators.cleaning import LOT_BID_COLUMNS
from gavel.settings import DEFAULT, Settings

MATCH_KEY = ["house_id", "lot_id", "amount"]


def tracked_rows(lot_bids: DataFrame) -> DataFrame:
    """Lot-bid rows that came from a tracked URL."""
    return lot_bids.where(F.col("url").isNotNull())


def match_bids(lot_bids: DataFrame, ledger: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Every tracked row with its chosen ledger bid, match type and gap in seconds."""
    tracked = tracked_rows(lot_bids)
    candidates = ledger.select(
        "house_id", "lot_id", "amount",
        F.col("ledger_bid_id").alias("l_id"),
        F.col("user_id").alias("l_user"),
        F.col("bid_type").alias("l_type"),
        F.col("bid_ts").alias("l_ts"),
    )
    joined = tracked.join(candidates, MATCH_KEY, "left")
    gap = F.abs(F.unix_seconds(F.col("ts")) - F.unix_seconds(F.col("l_ts")))
    joined = joined.withColumn("gap_s", gap).withColumn(
        "is_strict", F.col("gap_s") <= F.lit(settings.strict_tolerance_s)
    )
    order = Window.partitionBy(*MATCH_KEY).orderBy(
        F.col("l_id").isNull().asc(),
        F.col("is_strict").desc_nulls_last(),
        F.when(F.col("is_strict"), F.lit(0)).otherwise(F.col("gap_s")).asc_nulls_last(),
        decimal_text(F.col("l_id")).asc_nulls_last(),
    )
    best = joined.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") == 1)
    match_type = (
        F.when(F.col("l_id").isNull(), F.lit("unmatched"))
        .when(F.col("is_strict"), F.lit("strict"))
        .otherwise(F.lit("relaxed"))
    )
    return best.select(
        *LOT_BID_COLUMNS,
        decimal_text(F.col("l_id")).alias("ledger_bid_id"),
        decimal_text(F.col("l_user")).alias("user_id"),
        F.col("l_type").alias("bid_type"),
        F.col("l_id").isNotNull().alias("has_ledger_match"),
        match_type.alias("match_type"),
        F.col("gap_s"),
    )


def strict_matches(cascade: DataFrame) -> DataFrame:
    return cascade.where(F.col("match_type") == "strict").select(
        *MATCH_KEY, "ts", "ledger_bid_id", "user_id", "bid_type", "gap_s"
    )


def nearest_matches(cascade: DataFrame) -> DataFrame:
    return cascade.where(F.col("match_type") == "relaxed").select(
        *MATCH_KEY, "ts", "ledger_bid_id", "user_id", "bid_type", "gap_s"
    )


def house_currencies(clean: DataFrame, single: bool = False) -> DataFrame:
    """Distinct non-NULL currencies each house's clean tracked bids were recorded in.

    A house seen in two currencies has two rows, so its placeholder wins double.
    With ``single`` each house keeps only its most frequent currency (ties to
    the smallest code).
    """
    seen = clean.where(F.col("currency").isNotNull())
    if not single:
        return seen.select("house_id", "currency").distinct()
    counts = seen.groupBy("house_id", "currency").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("house_id").agg(
        F.min_by("currency", F.struct((-F.col("n")).alias("n"), F.col("currency"))).alias("currency")
    )


def placeholder_wins(lot_bids: DataFrame, currencies: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Each lot-bid row without a tracked URL becomes a win at the hammer price.

    One row per currency the house was tracked in (the default currency if
    none), so a house seen in two currencies yields two rows.
    """
    rows = lot_bids.where(F.col("url").isNull()).drop("currency")
    # Keyed by house alone, so the (houses x currency codes) table is broadcast
    # after a size check; a shuffle join would put a hot house in one task.
    with_currency = rows.join(currencies, "house_id", "left").withColumn(
        "currency", F.coalesce(F.col("currency"), F.lit(settings.default_currency))
    )
    return (
        with_currency.withColumn("amount", F.col("hammer_price"))
        .withColumn("is_client", F.lit(True))
        .select(
            *LOT_BID_COLUMNS,
            decimal_text(F.col("winning_bid_id")).alias("ledger_bid_id"),
            decimal_text(F.col("winner_id")).alias("user_id"),
            F.lit(None).cast("string").alias("bid_type"),
            F.lit(False).alias("has_ledger_match"),
            F.lit("winning").alias("match_type"),
        )
    )


def matched_rows(cascade: DataFrame, placeholders: DataFrame) -> DataFrame:
    """Tracked rows with their ledger match plus the placeholder wins."""
    return cascade.drop("gap_s").unionByName(placeholders)
