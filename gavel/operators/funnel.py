"""The conversion funnel per house and traffic source, with totals.

Bid-level inputs are reduced to per-(house, source) aggregates first (partial
aggregation, no bid-level joins); only these small aggregates are joined.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from gavel.functions import month_of, ratio
from gavel.settings import DEFAULT, Settings

GROUP = ["house_id", "source"]

# Funnel metrics in display order.
METRICS = [
    "clicks", "registered", "bidders", "winners", "bids", "winning_lots", "winning_value",
    "bids_per_bidder", "lots_per_winner", "lots_with_bids", "underbidders", "multi_lot_bidders",
    "buyers_premium", "commission", "total_commission", "uplift", "winning_value_eur",
    "total_commission_eur", "uplift_eur",
]

WIDE_COLUMNS = [
    "house_id", "source", "clicks", "registered", "bidders", "winners", "bids", "winning_lots",
    "winning_value", "bids_per_bidder", "lots_per_winner", "lots_with_bids", "underbidders",
    "multi_lot_bidders", "buyers_premium", "commission", "total_commission", "uplift",
    "winning_value_eur", "total_commission_eur", "uplift_eur",
]

# Metrics the report divides by the house total, and those it divides by focal clicks.
SHARE_METRICS = ["registered", "bidders", "bids", "winners", "winning_lots", "winning_value"]
PER_CLICK_METRICS = ["registered", "bidders", "winners"]

DECIMAL_TYPES = {
    "winning_value": DecimalType(28, 4), "winning_value_eur": DecimalType(28, 4),
    "buyers_premium": DecimalType(28, 2), "commission": DecimalType(28, 2),
    "total_commission": DecimalType(28, 2), "total_commission_eur": DecimalType(28, 4),
    "uplift": DecimalType(28, 4), "uplift_eur": DecimalType(28, 4),
    "bids_per_bidder": DecimalType(18, 2), "lots_per_winner": DecimalType(18, 2),
}


def in_period(month: Column, settings: Settings = DEFAULT) -> Column:
    """Funnel months: the inclusive range minus the excluded months."""
    return month.between(settings.funnel_first_month, settings.funnel_last_month) & ~month.isin(
        list(settings.excluded_months)
    )


def source_group(col: Column, settings: Settings = DEFAULT) -> Column:
    return F.coalesce(col, F.lit(settings.unknown_source))


def zero_sum(col: Column, dtype: DecimalType) -> Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(dtype)


def period_registrations(regs: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Registrations in funnel months with a session id."""
    return regs.where(in_period(month_of(F.col("ts")), settings) & F.col("session_id").isNotNull())


def traffic_stats(clicks: DataFrame, regs: DataFrame, attributed: DataFrame,
                  settings: Settings = DEFAULT) -> DataFrame:
    """Per house: clicks, lots with bids, registrations and focal registrations."""
    c = clicks.where(in_period(F.col("month"), settings)).groupBy("house_id").agg(
        F.sum("clicks").alias("clicks")
    )
    lots = attributed.where(in_period(F.col("month"), settings)).groupBy("house_id").agg(
        F.count_distinct("lot_id").alias("lots_with_bids")
    )
    r = period_registrations(regs, settings).groupBy("house_id").agg(
        F.count(F.lit(1)).alias("registered"),
        F.count_if(F.col("source") == settings.focal_source).alias("registered_focal"),
    )
    joined = c.join(lots, "house_id", "full").join(r, "house_id", "full")
    cols = ["clicks", "lots_with_bids", "registered", "registered_focal"]
    out = joined.select("house_id", *[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k) for k in cols])
    return out.where(reduce(lambda a, b: a | b, [F.col(k) != 0 for k in cols]))


def bidder_summary(attributed: DataFrame, settled: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per house and source: bidders, bids, underbidders and multi-lot bidders.

    One pass over the bid rows reduces them to one row per (house, source,
    user) with bid and distinct-lot counts; everything else is computed on that
    small table (a user's win flag comes from a join on house and user).
    """
    rows = attributed.where(in_period(F.col("month"), settings)).withColumn(
        "source", source_group(F.col("attributed_source"), settings)
    )
    per_user = rows.groupBy(*GROUP, "user_id").agg(
        F.count(F.lit(1)).alias("bids"), F.count_distinct("lot_id").alias("lots")
    )
    won = house_winners(settled, settings).withColumn("_won", F.lit(True))
    flagged = per_user.join(won, ["house_id", "user_id"], "left")
    known = F.col("user_id").isNotNull()
    summary = flagged.groupBy(*GROUP).agg(
        F.count("user_id").alias("bidders"),
        F.sum("bids").cast("bigint").alias("bids"),
        F.count_if(known & F.col("_won").isNull()).alias("underbidders"),
        F.count_if(known & (F.col("lots") > 1)).alias("multi_lot_bidders"),
    )
    per = F.coalesce(ratio(F.col("bids"), F.col("bidders"), 2, as_double=False), F.lit(0))
    return summary.withColumn("bids_per_bidder", per.cast(DecimalType(18, 2)))


def bidder_stats(summary: DataFrame) -> DataFrame:
    """Per house and source: distinct bidders, bid rows and bids per bidder."""
    return summary.select(*GROUP, "bidders", "bids", "bids_per_bidder")


def house_winners(settled: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """(house_id, user_id) pairs with a win in the funnel period."""
    return (
        settled.where(in_period(F.col("month"), settings) & (F.col("outcome") == "win") & F.col("user_id").isNotNull())
        .select("house_id", "user_id")
        .distinct()
    )


def underbidders(summary: DataFrame) -> DataFrame:
    """Per house and source: distinct bidders who won nothing at that house."""
    return summary.select(*GROUP, "underbidders")


def multi_lot_bidders(summary: DataFrame) -> DataFrame:
    """Per house and source with any: users with bids on two or more distinct lots."""
    return summary.where(F.col("multi_lot_bidders") > 0).select(*GROUP, "multi_lot_bidders")


def winner_stats(settled: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per house and source: winners, won lots and value, premium and commission sums."""
    rows = settled.where(in_period(F.col("month"), settings)).withColumn(
        "source", source_group(F.col("attributed_source"), settings)
    )
    win = F.col("outcome") == "win"

    def on_win(c: Column) -> Column:
        return F.when(win, c)

    return rows.groupBy(*GROUP).agg(
        F.count_distinct(on_win(F.col("user_id"))).alias("winners"),
        F.count_distinct(on_win(F.col("lot_id"))).alias("winning_lots"),
        zero_sum(on_win(F.col("hammer_price")), DecimalType(28, 4)).alias("winning_value"),
        zero_sum(on_win(F.col("hammer_price_eur")), DecimalType(28, 4)).alias("winning_value_eur"),
        zero_sum(on_win(F.col("buyers_premium")), DecimalType(28, 2)).alias("buyers_premium"),
        zero_sum(on_win(F.col("commission")), DecimalType(28, 2)).alias("commission"),
        zero_sum(on_win(F.col("buyers_premium") + F.col("commission")), DecimalType(28, 2)).alias("total_commission"),
        zero_sum(on_win(F.col("total_commission_eur")), DecimalType(28, 4)).alias("total_commission_eur"),
    )


def uplift_by_source(lot_uplift: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Uplift per house, credited to the source of the lot's winner."""
    rows = lot_uplift.where(in_period(F.col("month"), settings) & F.col("uplift").isNotNull())
    return rows.groupBy("house_id", source_group(F.col("winner_source"), settings).alias("source")).agg(
        F.sum("uplift").cast(DecimalType(28, 4)).alias("uplift"),
        F.sum("uplift_eur").cast(DecimalType(28, 4)).alias("uplift_eur"),
    )


def registrations_by_source(regs: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return (
        period_registrations(regs, settings)
        .groupBy("house_id", source_group(F.col("source"), settings).alias("source"))
        .agg(F.count(F.lit(1)).alias("registered"))
    )


def funnel_stats(traffic: DataFrame, regs_by_source: DataFrame, bidders: DataFrame, under: DataFrame,
                 multi: DataFrame, winners: DataFrame, uplift: DataFrame) -> DataFrame:
    """The nineteen metrics per (house, source); absent parts are 0.

    Clicks and lots with bids are house figures, shown on every pair that has
    bidders (so they repeat across a house's sources).
    """
    pairs = (
        bidders.select(*GROUP)
        .unionByName(winners.select(*GROUP))
        .unionByName(regs_by_source.select(*GROUP))
        .distinct()
    )
    house = traffic.select("house_id", "clicks", "lots_with_bids")
    bidder_house = bidders.select(*GROUP, "bidders", "bids", "bids_per_bidder").join(house, "house_id", "left")
    joined = (
        pairs.join(bidder_house, GROUP, "left")
        .join(regs_by_source, GROUP, "left")
        .join(under, GROUP, "left")
        .join(multi, GROUP, "left")
        .join(winners, GROUP, "left")
        .join(uplift, GROUP, "left")
    )
    zero = {m: F.coalesce(F.col(m), F.lit(0)) for m in METRICS if m != "lots_per_winner"}
    out = joined.select(
        F.col("house_id").cast("string").alias("house_id"),
        "source",
        *[
            zero[m].cast(DECIMAL_TYPES.get(m, "bigint")).alias(m) if m in zero else F.col(m)
            for m in METRICS if m != "lots_per_winner"
        ],
    )
    return out.withColumn("lots_per_winner", ratio(F.col("winning_lots"), F.col("winners"), 2, as_double=False)).select(
        *WIDE_COLUMNS
    )


def funnel_totals(stats: DataFrame, settings: Settings = DEFAULT, dedupe_house_metrics: bool = False) -> DataFrame:
    """Detail rows plus per-house, per-source and overall ``Total`` rows.

    One grouping-sets aggregate over the (small) detail table. A house total
    takes the greatest clicks and lots with bids over its rows (they repeat
    per source); per-source and overall totals sum them, repeats included.
    Ratios are recomputed from the summed parts. With ``dedupe_house_metrics``
    the overall total takes clicks and lots with bids once per house instead.
    """
    total = settings.total_label
    sums = [m for m in METRICS if m not in ("bids_per_bidder", "lots_per_winner")]
    house_max = ["clicks", "lots_with_bids"]
    grouped = stats.groupingSets([["house_id"], ["source"], []], "house_id", "source").agg(
        F.grouping_id().alias("_gid"),
        *[F.sum(m).alias(m) for m in sums],
        *[F.max(m).alias(f"_max_{m}") for m in house_max],
    )
    per_house = F.col("_gid") == 1  # grouped by house only (source aggregated away)
    totals = grouped.select(
        F.coalesce(F.col("house_id"), F.lit(total)).alias("house_id"),
        F.coalesce(F.col("source"), F.lit(total)).alias("source"),
        *[
            (F.when(per_house, F.col(f"_max_{m}")).otherwise(F.col(m)) if m in house_max else F.col(m))
            .cast(DECIMAL_TYPES.get(m, "bigint")).alias(m)
            for m in sums
        ],
    )
    if dedupe_house_metrics:
        per_house = stats.groupBy("house_id").agg(*[F.max(m).alias(m) for m in house_max]).agg(
            *[F.sum(m).alias(f"_once_{m}") for m in house_max]
        )
        overall = (F.col("house_id") == total) & (F.col("source") == total)
        totals = totals.crossJoin(F.broadcast(per_house))
        for m in house_max:
            totals = totals.withColumn(m, F.when(overall, F.col(f"_once_{m}")).otherwise(F.col(m)).cast("bigint"))
        totals = totals.drop(*[f"_once_{m}" for m in house_max])
    totals = totals.withColumn(
        "bids_per_bidder",
        F.coalesce(ratio(F.col("bids"), F.col("bidders"), 2, as_double=False), F.lit(0)).cast(DecimalType(18, 2)),
    ).withColumn("lots_per_winner", ratio(F.col("winning_lots"), F.col("winners"), 2, as_double=False))
    return stats.select(*WIDE_COLUMNS).unionByName(totals.select(*WIDE_COLUMNS))


def funnel_long(wide: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per house, source and metric; NULL values are kept.

    Clicks are a house figure, so they are shown only on focal and Total rows.
    """
    value_type = DecimalType(28, 4)
    show_clicks = F.col("source").isin(settings.focal_source, settings.total_label)
    typed = wide.select(
        "house_id", "source",
        *[
            (F.when(show_clicks, F.col(m)) if m == "clicks" else F.col(m)).cast(value_type).alias(m)
            for m in METRICS
        ],
    )
    return typed.unpivot(["house_id", "source"], METRICS, "metric", "value")


def funnel_denominators(long: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per house: focal clicks and the house totals the report divides by."""
    focal, total = settings.focal_source, settings.total_label

    def pick(source: str, metric: str) -> Column:
        return F.max(F.when((F.col("source") == source) & (F.col("metric") == metric), F.col("value")))

    return long.groupBy("house_id").agg(
        pick(focal, "clicks").alias("clicks"),
        *[pick(total, m).alias(m) for m in SHARE_METRICS],
    )


def funnel_report(long: DataFrame, houses: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Focal share of house totals and per-click conversion, in display order."""
    focal, total = settings.focal_source, settings.total_label
    totals = long.where(
        ((F.col("source") == total) & (F.col("metric") != "clicks"))
        | ((F.col("source") == focal) & (F.col("metric") == "clicks"))
    ).select("house_id", "metric", F.col("value").alias("total_value"))
    clicks = long.where((F.col("source") == focal) & (F.col("metric") == "clicks")).select(
        "house_id", F.col("value").alias("_focal_clicks")
    )
    names = houses.select(F.col("house_id").cast("string").alias("house_id"), "house_name")
    order_pairs = []
    for i, m in enumerate(METRICS, start=1):
        order_pairs += [F.lit(m), F.lit(i)]
    metric_order = F.element_at(F.create_map(*order_pairs), F.col("metric")).cast("int")
    on_focal = F.col("source") == focal
    share = F.when(on_focal & F.col("metric").isin(SHARE_METRICS), ratio(F.col("value"), F.col("total_value"), 4))
    per_click = F.when(
        on_focal & F.col("metric").isin(PER_CLICK_METRICS), ratio(F.col("value"), F.col("_focal_clicks"), 4)
    )
    out = (
        long.join(totals, ["house_id", "metric"], "left")
        .join(clicks, "house_id", "left")
        .join(names, "house_id", "left")
        .select(
            "house_id",
            F.when(F.col("house_id") == total, F.lit(total)).otherwise(F.col("house_name")).alias("house_name"),
            "source", "metric", metric_order.alias("metric_order"), "value", "total_value",
            share.alias("share_of_total"), per_click.alias("per_click"),
        )
    )
    return out


def in_display_order(report: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The funnel report sorted by house, metric and source: focal, other, unknown, total."""
    names = [settings.focal_source, settings.other_source, settings.unknown_source, settings.total_label]
    place = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("source"))
    return report.orderBy("house_id", "metric_order", F.when(place > 0, place).otherwise(len(names) + 1), "source")
