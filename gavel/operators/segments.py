"""What the focal source brings to segments of lots: by house, lot category and price tier."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from gavel.operators.funnel import in_period, zero_sum
from gavel.operators.graph import checkpointed
from gavel.settings import DEFAULT, Settings

SEGMENT = ["house_id", "category", "price_tier"]
SUM_MONEY = DecimalType(28, 4)


def exact_medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The exact median of ``value`` for each group of ``keys``, as ``median``; NULL values do not count.

    No task holds a group: equal values are counted first, then the distinct values of all groups are
    dealt out in ranges, and a value's place follows from the totals of the ranges before its own.
    Groups without a value are left out. The middle two values of an even number are averaged.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    ranges = checkpointed(counts.repartitionByRange(*keys, "value").withColumn("part", F.spark_partition_id()))
    # One row for each group and range that holds some of it.
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy(*keys, "part").agg(F.sum("n").alias("held")).select(
        *[F.col(k).alias(f"of_{k}") for k in keys], F.col("part").alias("of_part"),
        F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"), F.sum("held").over(group).alias("size"))
    same = [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in keys]
    last = F.col("before") + F.sum("n").over(Window.partitionBy("part", *keys).orderBy("value"))
    placed = ranges.join(totals, [F.col("part") == F.col("of_part"), *same]).withColumn("last", last)
    holds = lambda place: ((F.col("last") >= place) & (F.col("last") - F.col("n") < place)).cast("int")
    times = holds(F.floor((F.col("size") + 1) / 2)) + holds(F.floor(F.col("size") / 2) + 1)
    return placed.withColumn("times", times).where("times > 0").groupBy(*keys).agg((F.sum(F.col("value") * F.col("times")) / 2).alias("median"))


def with_totals(lots: DataFrame) -> DataFrame:
    """Each lot once for every way of leaving out some of its segment's columns, which then read 'Total'."""
    kept = F.explode(F.sequence(F.lit(0), F.lit(2 ** len(SEGMENT) - 1))).alias("kept")
    value = lambda k, c: F.when(F.col("kept").bitwiseAND(1 << k) > 0, F.col(c)).otherwise(F.lit("Total"))
    return lots.select("*", kept).withColumns({c: value(k, c) for k, c in enumerate(SEGMENT)}).drop("kept")


def segment_influence(uplift: DataFrame, lots: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Sold lots of the funnel months by segment, with all totals: those that the focal source bid on
    and won, their value and uplift in EUR, and the median rise of the price over the opening price
    with and without a focal bid. Medians of totals are taken over the lots themselves.
    """
    cleaned = F.lower(F.trim("house_category"))
    rise = F.when(F.col("opening_price") > 0, F.col("hammer_price").cast("double") / F.col("opening_price").cast("double"))
    sold = (
        uplift.where(in_period(F.col("month"), settings))
        .join(lots.select("house_id", "lot_id", "house_category"), ["house_id", "lot_id"], "left")
        .select(F.col("house_id").cast("string").alias("house_id"),
                F.when(cleaned != "", cleaned).otherwise(F.lit("unknown")).alias("category"), "price_tier",
                (F.col("has_focal_bid") == 1).alias("focal_bid"), (F.col("is_focal_win") == 1).alias("focal_win"),
                "hammer_price_eur", "uplift_eur", rise.alias("rise"))
    )
    value = F.col("hammer_price_eur")
    # Sums are taken per segment first, and added up for the totals.
    parts = sold.groupBy(*SEGMENT).agg(
        F.count(F.lit(1)).alias("sold_lots"), F.count_if("focal_bid").alias("focal_lots"), F.count_if("focal_win").alias("focal_wins"),
        zero_sum(value, SUM_MONEY).alias("sold_eur"), zero_sum(F.when(F.col("focal_bid"), value), SUM_MONEY).alias("focal_lots_eur"),
        zero_sum(F.when(F.col("focal_win"), value), SUM_MONEY).alias("focal_wins_eur"), zero_sum(F.col("uplift_eur"), SUM_MONEY).alias("uplift_eur"))
    sums = with_totals(parts).groupBy(*SEGMENT).agg(*[
        F.sum(c).cast(SUM_MONEY if c.endswith("_eur") else "bigint").alias(c) for c in parts.columns[len(SEGMENT):]])
    medians = exact_medians(with_totals(sold.select(*SEGMENT, "focal_bid", "rise")), [*SEGMENT, "focal_bid"], "rise")
    rises = medians.groupBy(*[F.col(c).alias(f"of_{c}") for c in SEGMENT]).agg(
        F.max(F.when(F.col("focal_bid"), F.col("median"))).alias("focal_rise"), F.max(F.when(~F.col("focal_bid"), F.col("median"))).alias("other_rise"))
    return sums.join(rises, [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in SEGMENT], "left").drop(*[f"of_{c}" for c in SEGMENT])
