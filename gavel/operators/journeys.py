"""Bidders over time: credit for a win along its touches, cohorts, and what prices owe to a source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.money import SUM_MONEY, times_rate
from gavel.operators.attribution import with_rate
from gavel.settings import DEFAULT, Settings

BIDDER = ["house_id", "user_id"]


def won(settled: DataFrame) -> DataFrame:
    return settled.where(F.col("outcome") == "win")


def touches_of_wins(wins: DataFrame, cascade: DataFrame) -> DataFrame:
    """Per win and source with touches: their number, and the earliest and the latest one.

    Touches are the winner's sourced bids on the won lot at any time, and on other lots until the
    won lot ended. Instead of pairing each win with all bids of its bidder, wins are sorted in
    between the bids of each bidder and source, and read running totals.
    """
    touch = cascade.where("user_id IS NOT NULL AND source IS NOT NULL").select(*BIDDER, "source", "lot_id", "ts", "amount")
    first, last = F.struct("ts", "lot_id", "amount"), F.struct("ts", (-F.col("lot_id")).alias("lot_id"), (-F.col("amount")).alias("amount"))
    asked = (
        wins.where("user_id IS NOT NULL").select(*BIDDER, "lot_id", F.col("lot_end_ts").alias("ts"))
        .join(touch.select(*BIDDER, "source").distinct(), BIDDER).withColumns({"amount": F.lit(None).cast("decimal(18,4)"), "is_win": F.lit(1)})
    )
    timeline = touch.where("ts IS NOT NULL").withColumn("is_win", F.lit(0)).unionByName(asked)
    # At the same time, touches come before wins.
    until = Window.partitionBy(*BIDDER, "source").orderBy("ts", "is_win").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_touch = F.col("is_win") == 0
    before = timeline.select(
        *BIDDER, "source", "lot_id", "is_win", F.count_if(is_touch).over(until).alias("n"),
        F.min(F.when(is_touch, first)).over(until).alias("first"), F.max(F.when(is_touch, last)).over(until).alias("last"),
    ).where("is_win = 1 AND n > 0").drop("is_win")
    on_lot = touch.join(wins.select(*BIDDER, "lot_id", "lot_end_ts"), [*BIDDER, "lot_id"])
    after = on_lot.where("ts IS NULL OR lot_end_ts IS NULL OR ts > lot_end_ts").groupBy(*BIDDER, "source", "lot_id").agg(
        F.count(F.lit(1)).alias("n"), F.min(first).alias("first"), F.max(last).alias("last"))
    return before.unionByName(after).groupBy("house_id", "lot_id", "source").agg(
        F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"))


def compare_models(settled: DataFrame, cascade: DataFrame, lots: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Won lots and their value per house, attribution model and source.

    Every model gives out one credit for each win: to the source of the first or last touch, in
    equal parts to all touches, or to the source that is published with the win. Wins without
    touches go to the unknown source.
    """
    wins = won(settled).select("house_id", "lot_id", "user_id", "attributed_source", "hammer_price_eur")
    wins = wins.join(lots.select("house_id", "lot_id", "lot_end_ts"), ["house_id", "lot_id"], "left")
    of_win = Window.partitionBy("house_id", "lot_id")
    found = touches_of_wins(wins, cascade).select(
        "house_id", "lot_id", "source",
        (F.col("first") == F.min("first").over(of_win)).cast("double").alias("first"),
        (F.col("last") == F.max("last").over(of_win)).cast("double").alias("last"),
        (F.col("n") / F.sum("n").over(of_win)).alias("linear"))
    unknown = F.lit(settings.unknown_source)
    touched = wins.select("house_id", "lot_id", "hammer_price_eur").join(found, ["house_id", "lot_id"], "left").withColumn("source", F.coalesce("source", unknown))
    credits = F.array(*[F.struct(F.lit(m).alias("model"), F.coalesce(m, F.lit(1.0)).alias("credit")) for m in ("first", "last", "linear")])
    published = wins.select("house_id", F.coalesce("attributed_source", unknown).alias("source"), "hammer_price_eur", F.lit("published").alias("model"), F.lit(1.0).alias("credit"))
    every = touched.select("house_id", "source", "hammer_price_eur", F.inline(credits)).unionByName(published).where("credit > 0")
    return every.groupBy("house_id", "model", "source").agg(
        F.sum("credit").alias("lots"), F.coalesce(F.sum(F.col("credit") * F.col("hammer_price_eur").cast("double")), F.lit(0.0)).alias("hammer_eur"))


def _months(month: Column) -> Column:
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")


def cohort_value(attributed: DataFrame, settled: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Bidders by month and source of their first activity, followed over later months.

    Bids and wins are first reduced to one row for each bidder and month, so copies of a bid and
    busy bidders weigh no more than others.
    """
    columns = [*BIDDER, "month", "ts", "amount", "attributed_source"]
    bids = attributed.select(*columns, F.lit(0).alias("won"), F.lit(None).cast("decimal(18,4)").alias("eur"))
    wins = won(settled).select(*columns, F.lit(1).alias("won"), F.col("hammer_price_eur").alias("eur"))
    ordered = F.struct(*[x for c in ("ts", "amount", "attributed_source") for x in (F.isnull(c).alias(f"no_{c}"), F.col(c))])
    monthly = bids.unionByName(wins).where("user_id IS NOT NULL").groupBy(*BIDDER, "month").agg(
        F.min(ordered).alias("first"), F.sum("won").alias("lots"), F.sum("eur").alias("eur"))
    cohort = F.min(F.struct("month", F.col("first.attributed_source").alias("source"))).over(Window.partitionBy(*BIDDER))
    placed = monthly.withColumn("cohort", cohort)
    return placed.groupBy(
        "house_id", F.col("cohort.month").alias("cohort_month"), F.coalesce("cohort.source", F.lit(settings.unknown_source)).alias("first_source"),
        (_months(F.col("month")) - _months(F.col("cohort.month"))).alias("months_since"),
    ).agg(F.count(F.lit(1)).alias("active_bidders"), F.count_if(F.col("lots") > 0).alias("winners"), F.sum("lots").alias("lots_won"),
          F.coalesce(F.sum("eur"), F.lit(0)).cast(SUM_MONEY).alias("hammer_eur"))


def price_without_source(ledger_sources: DataFrame, lots: DataFrame, houses: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """How much of the prices of sold lots would be missing without the bids of each source.

    A source adds to a lot what its highest bid lies above that of all other sources. Bids above
    the hammer price do not count.
    """
    sold = lots.where("hammer_price IS NOT NULL").select("house_id", "lot_id", "hammer_price")
    highest = ledger_sources.join(sold, ["house_id", "lot_id"]).where("amount > 0 AND amount <= hammer_price").groupBy(
        "house_id", "lot_id", F.col("attributed_source").alias("source")).agg(F.max("amount").alias("own"))
    of_lot = F.sort_array(F.collect_list("own").over(Window.partitionBy("house_id", "lot_id")), asc=False)
    none = F.lit(0).cast("decimal(18,4)")
    best, second = F.get("all", F.lit(0)), F.coalesce(F.get("all", F.lit(1)), none)
    added = highest.withColumn("all", of_lot).select(
        "house_id", "source", best.alias("reached"), (F.size("all") == 1).alias("sole"),
        F.when(F.col("own") == best, best - second).otherwise(none).cast("decimal(18,4)").alias("added"))
    rated = with_rate(added.join(houses.select("house_id", "currency"), "house_id", "left"), fx_rates)
    total = lambda c: F.coalesce(F.sum(times_rate(F.col(c), F.col("eur_rate"))), F.lit(0)).cast(SUM_MONEY)
    return rated.groupBy("house_id", "source").agg(
        F.count(F.lit(1)).alias("lots"), F.count_if(F.col("added") > 0).alias("decisive_lots"), F.count_if("sole").alias("sole_lots"),
        total("added").alias("added_eur"), total("reached").alias("reached_eur"))
