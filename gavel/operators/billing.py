"""Monthly platform fees per house, with focal-source activity and uplift tier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from gavel.functions import half_up, month_of, ratio
from gavel.operators.attribution import with_rate
from gavel.settings import DEFAULT, Settings

HOUSE_MONTH = ["house_id", "month"]
SUM4 = DecimalType(28, 4)

FEE_COLUMNS = [
    "house_id", "house_name", "month", "turnover", "turnover_eur", "pricing_type", "rate", "min_fee",
    "min_fee_eur", "fixed_fee", "fixed_fee_eur", "fee_currency", "fee_eur", "uplift_eur",
    "focal_turnover_eur", "clicks", "registrations", "bidders", "winners",
]
KPI_COLUMNS = ["uplift_eur", "focal_turnover_eur", "clicks", "registrations", "bidders", "winners"]


def monthly_turnover(settled: DataFrame) -> DataFrame:
    """Winning hammer totals per house and lot month, local and EUR (0 without wins)."""
    win = F.col("outcome") == "win"
    return settled.where(F.col("month").isNotNull()).groupBy(*HOUSE_MONTH).agg(
        F.max("house_name").alias("house_name"),
        F.coalesce(F.sum(F.when(win, F.col("hammer_price"))), F.lit(0)).cast(SUM4).alias("turnover"),
        F.coalesce(F.sum(F.when(win, F.col("hammer_price_eur"))), F.lit(0)).cast(SUM4).alias("turnover_eur"),
    ).select("house_id", "house_name", "month", "turnover", "turnover_eur")


def fee_terms(pricing: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Each house's fee terms with the flat and minimum fees in EUR."""
    terms = pricing.select(
        "house_id", "pricing_type", "rate", "min_fee", "fixed_fee",
        F.col("currency").alias("fee_currency"), "billing_months",
    )
    rated = with_rate(terms, fx_rates, "fee_currency", "_fee_rate")
    return rated.select(
        "house_id", "pricing_type", "rate", "min_fee",
        half_up(F.col("min_fee") * F.col("_fee_rate"), 2).alias("min_fee_eur"),
        "fixed_fee",
        half_up(F.col("fixed_fee") * F.col("_fee_rate"), 2).alias("fixed_fee_eur"),
        "fee_currency", "billing_months",
    )


def fee_eur(turnover_eur: Column) -> Column:
    """The fee by pricing type, in EUR to 2 places.

    Hybrid takes the greater of the percentage fee and the minimum, and is
    NULL when either is NULL (Spark's ``greatest`` would skip a NULL).
    """
    # (24,4) x (12,8) is exact in decimal(37,12).
    percent = F.col("rate") * turnover_eur.cast(DecimalType(24, 4))
    hybrid = F.when(percent.isNotNull() & F.col("min_fee_eur").isNotNull(), F.greatest(percent, F.col("min_fee_eur")))
    return (
        F.when(F.col("pricing_type") == "Percent", half_up(percent, 2))
        .when(F.col("pricing_type") == "Fixed", F.col("fixed_fee_eur"))
        .when(F.col("pricing_type") == "Hybrid", half_up(hybrid, 2))
    )


def platform_fee(turnover: DataFrame, pricing: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """The monthly fee of each house month with turnover."""
    terms = fee_terms(pricing, fx_rates).drop("billing_months")
    joined = turnover.join(terms, "house_id", "left")
    return joined.select(
        "house_id", "month", "turnover_eur", "pricing_type", "rate", "min_fee", "min_fee_eur",
        "fixed_fee", "fixed_fee_eur", "fee_currency", fee_eur(F.col("turnover_eur")).alias("fee_eur"),
    )


def monthly_kpis(turnover: DataFrame, lot_uplift: DataFrame, settled: DataFrame, attributed: DataFrame,
                 clicks: DataFrame, regs: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Focal uplift, focal turnover, clicks, focal registrations, bidders and winners."""
    focal = settings.focal_source
    is_focal = F.col("attributed_source") == focal
    uplift = lot_uplift.groupBy(*HOUSE_MONTH).agg(F.sum("uplift_eur").alias("uplift_eur"))
    focal_wins = settled.where((F.col("outcome") == "win") & is_focal)
    won = focal_wins.groupBy(*HOUSE_MONTH).agg(
        F.sum("hammer_price_eur").alias("focal_turnover_eur"),
        F.count_distinct("user_id").alias("winners"),
    )
    bidders = attributed.where(is_focal).groupBy(*HOUSE_MONTH).agg(F.count_distinct("user_id").alias("bidders"))
    reg = (
        regs.where((F.col("source") == focal) & F.col("session_id").isNotNull())
        .groupBy("house_id", month_of(F.col("ts")).alias("month"))
        .agg(F.count(F.lit(1)).alias("registrations"))
    )
    c = clicks.select(*HOUSE_MONTH, "clicks")
    out = turnover.select(*HOUSE_MONTH)
    for part in (uplift, won, bidders, reg, c):
        out = out.join(part, HOUSE_MONTH, "left")
    types = {"uplift_eur": SUM4, "focal_turnover_eur": SUM4}
    return out.select(
        *HOUSE_MONTH,
        *[F.coalesce(F.col(k), F.lit(0)).cast(types.get(k, "bigint")).alias(k) for k in KPI_COLUMNS],
    )


def owed_months(pricing: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """(house_id, month) pairs in which a flat or minimum fee is owed.

    Listed billing months apply to any type (an empty list owes none); without a
    list, Fixed and Hybrid owe every month of the year and Percent none.
    """
    every = F.array(*[F.lit(m) for m in settings.billing_months])
    months = (
        F.when(F.col("billing_months").isNotNull(), F.col("billing_months"))
        .when(F.col("pricing_type").isin("Fixed", "Hybrid"), every)
        .otherwise(F.array().cast("array<string>"))
    )
    return pricing.select("house_id", F.explode(months).alias("month")).distinct()


def billing_month_fill(turnover: DataFrame, pricing: DataFrame, fx_rates: DataFrame, settled: DataFrame,
                       settings: Settings = DEFAULT) -> DataFrame:
    """Owed months without sales, at the flat or minimum fee with zero activity."""
    missing = owed_months(pricing, settings).join(turnover.select(*HOUSE_MONTH), HOUSE_MONTH, "left_anti")
    terms = fee_terms(pricing, fx_rates).drop("billing_months")
    names = settled.groupBy("house_id").agg(F.max("house_name").alias("house_name"))
    rows = missing.join(terms, "house_id", "left").join(names, "house_id", "left")
    fee = (
        F.when(F.col("pricing_type") == "Fixed", F.col("fixed_fee_eur"))
        .when(F.col("pricing_type") == "Hybrid", F.col("min_fee_eur"))
    )
    zero4 = F.lit(0).cast(SUM4)
    return rows.select(
        "house_id", "house_name", "month",
        zero4.alias("turnover"), zero4.alias("turnover_eur"),
        "pricing_type", "rate", "min_fee", "min_fee_eur", "fixed_fee", "fixed_fee_eur", "fee_currency",
        fee.cast(DecimalType(18, 2)).alias("fee_eur"),
        zero4.alias("uplift_eur"), zero4.alias("focal_turnover_eur"),
        *[F.lit(0).cast("bigint").alias(k) for k in ("clicks", "registrations", "bidders", "winners")],
    )


def fee_rows(turnover: DataFrame, fees: DataFrame, kpis: DataFrame, filled: DataFrame) -> DataFrame:
    """Monthly fee rows before tiering: sales months plus filled months."""
    sales = (
        turnover.join(fees.drop("turnover_eur"), HOUSE_MONTH, "left")
        .join(kpis, HOUSE_MONTH, "left")
        .select(*FEE_COLUMNS)
    )
    return sales.unionByName(filled.select(*FEE_COLUMNS))


def tier_months(settings: Settings = DEFAULT) -> Column:
    """Whether the uplift of a row's month counts for the house's tier."""
    excluded = F.lit(False)
    for suffix in settings.tier_excluded_suffixes:
        excluded = excluded | F.col("month").endswith(suffix)
    return ~excluded


def uplift_tier(total: Column, settings: Settings = DEFAULT) -> Column:
    """The tier of a house with this yearly uplift in EUR."""
    return (
        F.when(total >= settings.uplift_tier_high, F.lit("High"))
        .when(total < settings.uplift_tier_low, F.lit("Low"))
        .otherwise(F.lit("Mid"))
    )


def house_uplift_tier(rows: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Tier each house by its EUR uplift outside the excluded months."""
    totals = rows.groupBy("house_id").agg(
        F.coalesce(F.sum(F.when(tier_months(settings), F.col("uplift_eur"))), F.lit(0)).cast(SUM4).alias("uplift_eur_total")
    )
    return totals.withColumn("house_tier", uplift_tier(F.col("uplift_eur_total"), settings))


def monthly_fees(rows: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Fee rows with the house's uplift tier repeated on each month.

    The tier is a windowed sum per house over the fee rows (a few hundred rows
    per house at most: one per month), so no extra join is needed.
    """
    total = F.coalesce(F.sum(F.when(tier_months(settings), F.col("uplift_eur"))).over(Window.partitionBy("house_id")), F.lit(0))
    return rows.withColumn("house_tier", uplift_tier(total, settings)).select(*FEE_COLUMNS, "house_tier")


def focal_fee_return(fees: DataFrame) -> DataFrame:
    """Per house: fees paid in the year against focal uplift and turnover."""
    out = fees.groupBy("house_id").agg(
        F.sum("fee_eur").cast(DecimalType(28, 2)).alias("fees_eur"),
        F.sum("uplift_eur").cast(SUM4).alias("uplift_eur"),
        F.sum("focal_turnover_eur").cast(SUM4).alias("focal_turnover_eur"),
        F.max("house_tier").alias("house_tier"),
    )
    return out.select(
        "house_id", "fees_eur", "uplift_eur", "focal_turnover_eur",
        ratio(F.col("uplift_eur"), F.col("fees_eur"), 4).alias("return_ratio"), "house_tier",
    )

