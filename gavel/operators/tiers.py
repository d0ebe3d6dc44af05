"""Lot price tiers from the distribution of lot prices.

Exact quantiles are found without pulling the distribution into one task: passes
over the prices count them in ranges and narrow down the range that holds a rank.
"""

from __future__ import annotations

import math
from decimal import Decimal
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.functions.money import MONEY
from gavel.settings import DEFAULT, Settings

LOT = ["house_id", "lot_id"]


def lot_prices(attributed: DataFrame, fx_rates: DataFrame | None = None) -> DataFrame:
    """One price per lot: its EUR hammer price, else its highest bid.

    By default the highest bid of an unsold lot stays in its bid currency, so
    unsold lots are tiered in local units beside EUR prices. Passing
    ``fx_rates`` converts that bid to EUR as well.
    """
    rows = attributed
    fallback = F.col("amount")
    if fx_rates is not None:
        from gavel.operators.attribution import convert_currency

        rows = convert_currency(attributed, fx_rates, {"_amount_eur": "amount"})
        fallback = F.col("_amount_eur")
    return rows.groupBy(*LOT).agg(
        F.max("house_name").alias("house_name"),
        F.coalesce(F.max("hammer_price_eur"), F.max(fallback)).cast(MONEY).alias("lot_price"),
    )


def _rank_targets(n: int, qs: Sequence[float]) -> list[int]:
    # 1-based rank ceil(q × N), at least 1.
    return [max(1, math.ceil(q * n - 1e-9)) for q in qs]


def exact_quantiles(df: DataFrame, column: str, qs: Sequence[float], cells: int = 4096) -> dict:
    """Exact ``percentile_disc``-style quantiles of a decimal column: the value at rank ceil(q × N).

    Returns ``{"n", "min", "max", "values": [...]}``. Each pass counts the values in at most
    ``cells`` equal ranges and goes on in the one that holds the rank, until it holds one value.
    A pass is a partial aggregate, however often values repeat.
    """
    scale = df.schema[column].dataType.scale
    values = df.where(F.col(column).isNotNull()).select((F.col(column) * F.lit(10**scale)).cast("bigint").alias("v"))
    n, least, most = values.agg(F.count("v"), F.min("v"), F.max("v")).first()
    if n == 0:
        return {"n": 0, "min": None, "max": None, "values": [None for _ in qs]}

    def at_rank(rank: int) -> int:
        low, high = least, most
        while low < high:
            width = (high - low) // cells + 1
            cell = F.expr(f"(v - {low}L) div {width}L")
            counts = values.where(F.col("v").between(low, high)).groupBy(cell.alias("cell")).count().collect()
            for found, count in sorted(counts):
                if rank <= count:
                    break
                rank -= count
            low, high = low + found * width, min(high, low + (found + 1) * width - 1)
        return low

    def price(units: int) -> Decimal:
        return Decimal(units).scaleb(-scale)

    return {"n": n, "min": price(least), "max": price(most), "values": [price(at_rank(k)) for k in _rank_targets(n, qs)]}


def price_thresholds(spark: SparkSession, prices: DataFrame, settings: Settings = DEFAULT,
                     exact: bool = True) -> DataFrame:
    """One row: p50, p80 (the configured cuts), min and max of lot prices."""
    q_low, q_high = settings.tier_cuts
    if exact:
        found = exact_quantiles(prices, "lot_price", [q_low, q_high])
        row = [(found["values"][0], found["values"][1], found["min"], found["max"])]
        return spark.createDataFrame(row, "p50 decimal(18,4), p80 decimal(18,4), min_price decimal(18,4), max_price decimal(18,4)")
    cuts = F.percentile_approx("lot_price", [q_low, q_high], settings.quantile_accuracy)
    return prices.agg(
        cuts.getItem(0).cast(MONEY).alias("p50"),
        cuts.getItem(1).cast(MONEY).alias("p80"),
        F.min("lot_price").cast(MONEY).alias("min_price"),
        F.max("lot_price").cast(MONEY).alias("max_price"),
    )


def price_tiers(prices: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Low below p50, Mid below p80, else High (a NULL price is High).

    ``thresholds`` is one row, so the cross join is a broadcast of one row.
    """
    joined = prices.crossJoin(F.broadcast(thresholds))

    def whole(c: str):
        return F.floor(F.col(c)).cast("bigint").cast("string")

    top = F.ceil(F.col("max_price")).cast("bigint").cast("string")
    tier = (
        F.when(F.col("lot_price") < F.col("p50"), F.lit("Low"))
        .when(F.col("lot_price") < F.col("p80"), F.lit("Mid"))
        .otherwise(F.lit("High"))
    )
    return joined.select(
        *LOT, "house_name", "lot_price",
        tier.alias("price_tier"),
        F.when(tier == "Low", 1).when(tier == "Mid", 2).otherwise(3).cast("int").alias("tier_order"),
        F.when(tier == "Low", F.concat_ws(" - ", whole("min_price"), whole("p50")))
        .when(tier == "Mid", F.concat_ws(" - ", whole("p50"), whole("p80")))
        .otherwise(F.concat_ws(" - ", whole("p80"), top)).alias("tier_range"),
        F.when(tier == "Low", F.lit("Bottom 50%"))
        .when(tier == "Mid", F.lit("50% – 80%"))
        .otherwise(F.lit("Top 20%")).alias("percentile_range"),
        "p50", "p80",
    )


def bids_by_tier(attributed: DataFrame, tiers: DataFrame) -> DataFrame:
    """Every attributed bid with its lot's tier, range, price and thresholds."""
    t = tiers.select(*LOT, "price_tier", "tier_order", "tier_range", "lot_price", "p50", "p80")
    return attributed.join(t, LOT, "left").select(
        *LOT, "month", "amount", "ts", "user_id", "match_type", "attributed_source",
        "price_tier", "tier_order", "tier_range", "lot_price", "p50", "p80",
    )


def settled_by_tier(settled: DataFrame, tiers: DataFrame, wins_only: bool = False) -> DataFrame:
    """Every settled bid, wins and losses (or only wins), with its lot's tier."""
    t = tiers.select(*LOT, "price_tier", "tier_order", "tier_range", "lot_price", "p50", "p80")
    rows = settled.where(F.col("outcome") == "win") if wins_only else settled
    return rows.join(t, LOT, "left").select(
        *LOT, "month", "outcome", "amount", "opening_price", "opening_price_eur", "hammer_price_eur",
        "attributed_source", "price_tier", "tier_order", "tier_range", "lot_price", "p50", "p80",
    )
