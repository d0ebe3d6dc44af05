"""Price uplift credited to focal-source bidders on each sold lot.

The baseline is what the lot had reached before focal bidders joined: the
opening price when the first bid was focal, otherwise the best bid that is
both earlier and lower than the first focal bid, else the opening price.
Uplift is the highest valid focal bid (at most the hammer price) minus the
baseline; it is not clamped at zero and also accrues when a focal bidder
loses.

Plan: one window over the lot finds the first focal bid; one aggregate over
the same key produces the summary and the earlier-bid baseline together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions import times_rate
from gavel.operators.attribution import with_rate
from gavel.settings import DEFAULT, Settings

LOT = ["house_id", "lot_id"]


def lot_bid_facts(settled: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per sold lot: the bid summary and the earlier-lower bid before focal entry."""
    focal = settings.focal_source
    src = F.col("attributed_source")
    is_focal = F.coalesce(src == focal, F.lit(False))
    # Row order within a lot: time (NULL first), then lower amount.
    lot = Window.partitionBy(*LOT)
    rows = settled.withColumn("_ff_ts", F.min(F.when(is_focal, F.col("ts"))).over(lot)).withColumn(
        "_ff_amount", F.min(F.when(is_focal, F.struct("ts", "amount"))).over(lot).getField("amount")
    )
    ff_ts = F.col("_ff_ts")
    ff_amount = F.col("_ff_amount")
    earlier = F.max(
        F.when((F.col("ts") < ff_ts) & (F.col("amount") < ff_amount), F.col("amount"))
    )
    return rows.groupBy(*LOT).agg(
        F.max("hammer_price").alias("hammer_price"),
        F.max("opening_price").alias("opening_price"),
        F.max("currency").alias("currency"),
        F.max("month").alias("month"),
        F.min(F.struct("ts", "amount", src.alias("source"))).getField("source").alias("first_bid_source"),
        F.max(is_focal).cast("int").alias("has_focal_bid"),
        F.min(F.when(is_focal, F.col("ts"))).alias("first_focal_ts"),
        F.min(F.when(is_focal, F.struct("ts", "amount"))).getField("amount").alias("first_focal_amount"),
        F.max(F.when(is_focal & (F.col("amount") <= F.col("hammer_price")), F.col("amount"))).alias("focal_final_bid"),
        F.max(F.when(F.col("outcome") == "win", src)).alias("winner_source"),
        earlier.alias("earlier_bid"),
    )


def lot_bid_summary(facts: DataFrame) -> DataFrame:
    return facts.select(
        *LOT, "hammer_price", "opening_price", "currency", "month", "first_bid_source",
        "has_focal_bid", "first_focal_ts", "first_focal_amount", "focal_final_bid", "winner_source",
    )


def _with_baseline(facts: DataFrame, settings: Settings) -> DataFrame:
    focal_first = F.coalesce(F.col("first_bid_source") == settings.focal_source, F.lit(False))
    found = ~focal_first & F.col("earlier_bid").isNotNull()
    return facts.withColumn(
        "baseline", F.when(found, F.col("earlier_bid")).otherwise(F.col("opening_price"))
    ).withColumn("earlier_bid_found", found)


def uplift_baseline(facts: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Baseline price per sold lot and whether an earlier, lower bid set it."""
    return _with_baseline(facts, settings).select(*LOT, "baseline", "earlier_bid_found")


def lot_uplift(facts: DataFrame, tiers: DataFrame, fx_rates: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Uplift per sold lot, local and EUR, with tier and method label."""
    focal = settings.focal_source
    base = _with_baseline(facts, settings).where(F.col("month").isNotNull())
    uplift = (F.col("focal_final_bid") - F.col("baseline")).cast("decimal(18,4)")
    method = (
        F.when(F.col("has_focal_bid") == 0, F.lit("no_focal_bid"))
        .when(F.col("focal_final_bid").isNull(), F.lit("no_valid_focal_bid"))
        .when(F.coalesce(F.col("first_bid_source") == focal, F.lit(False)), F.lit("focal_first"))
        .when(F.col("earlier_bid_found"), F.lit("earlier_lower_bid"))
        .otherwise(F.lit("opening_price"))
    )
    rated = with_rate(base.withColumn("uplift", uplift), fx_rates, "currency", "_rate")
    t = tiers.select(*LOT, "price_tier", "tier_order", "tier_range")
    return rated.join(t, LOT, "left").select(
        *LOT, "month", "hammer_price",
        times_rate(F.col("hammer_price"), F.col("_rate")).alias("hammer_price_eur"),
        "opening_price", "has_focal_bid", "baseline", "focal_final_bid", "uplift",
        times_rate(F.col("uplift"), F.col("_rate")).alias("uplift_eur"),
        F.coalesce(F.col("winner_source") == focal, F.lit(False)).cast("int").alias("is_focal_win"),
        "winner_source", "price_tier", "tier_order", "tier_range", "first_bid_source",
        method.alias("method"),
    )
