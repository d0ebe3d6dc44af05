"""Winner resolution on sold lots, and commissions.

All per-lot logic runs on windows or aggregates keyed by (house_id, lot_id).
After the first shuffle on that key, every later window or aggregate keyed on
the lot (or a superset, such as lot and user) reuses the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions import decimal_text, half_up, times_rate
from gavel.functions.money import MONEY
from gavel.operators.attribution import ATTRIBUTED_COLUMNS, with_rate
from gavel.settings import DEFAULT, Settings

LOT = ["house_id", "lot_id"]
WIN, NOT_WIN = "win", "not_win"

SETTLED_COLUMNS = [
    "house_id", "house_name", "month", "lot_id", "house_category", "category_name",
    "hammer_price", "opening_price", "winning_bid_id", "winner_id", "buyers_premium", "commission",
    "is_client", "url", "amount", "currency", "source", "session_id", "ts", "ledger_bid_id",
    "user_id", "bid_type", "has_ledger_match", "match_type", "attributed_source", "outcome",
    "total_commission", "house_commission", "hammer_price_eur", "opening_price_eur",
    "total_commission_eur",
]


def mark_winners(attributed: DataFrame) -> DataFrame:
    """``outcome`` on bids of sold lots.

    If any bid of the lot carries the recorded winning bid id, exactly those
    win; otherwise every bid at or above the hammer price is a candidate.
    """
    sold = attributed.where(F.col("hammer_price").isNotNull())
    carries_id = F.coalesce(F.col("ledger_bid_id") == decimal_text(F.col("winning_bid_id")), F.lit(False))
    lot_has_id = F.max(carries_id).over(Window.partitionBy(*LOT))
    at_or_above = F.coalesce(F.col("amount") >= F.col("hammer_price"), F.lit(False))
    wins = F.when(lot_has_id, carries_id).otherwise(at_or_above)
    return sold.withColumn("outcome", F.when(wins, F.lit(WIN)).otherwise(F.lit(NOT_WIN)))


def single_winner(marked: DataFrame) -> DataFrame:
    """Reduce each lot's candidates to one winner; the other candidates vanish.

    Each user first keeps only their lowest winning amount (NULL users form one
    group); the lot then keeps the earliest candidate (NULL time first), ties
    by user id text, ledger id, amount, currency and category.
    """
    is_win = F.col("outcome") == WIN
    user_low = F.min(F.when(is_win, F.col("amount"))).over(Window.partitionBy(*LOT, "user_id"))
    candidate = is_win & F.col("amount").eqNullSafe(user_low)
    rank_order = Window.partitionBy(*LOT).orderBy(
        F.when(F.col("_candidate"), F.lit(0)).otherwise(F.lit(1)),
        F.col("ts").asc_nulls_first(),
        F.col("user_id").asc_nulls_first(),
        F.col("ledger_bid_id").asc_nulls_first(),
        F.col("amount").asc_nulls_first(),
        F.col("currency").asc_nulls_first(),
        F.col("category_name").asc_nulls_first(),
    )
    ranked = marked.withColumn("_candidate", candidate).withColumn("_rank", F.row_number().over(rank_order))
    kept = ranked.where(~is_win | (F.col("_candidate") & (F.col("_rank") == 1)))
    return kept.drop("_candidate", "_rank")


def settle_amounts(single: DataFrame) -> DataFrame:
    """Drop anonymous losing bids above hammer; winners pay the hammer price."""
    anonymous_over = (
        (F.col("outcome") == NOT_WIN)
        & F.col("user_id").isNull()
        & F.coalesce(F.col("amount") > F.col("hammer_price"), F.lit(False))
    )
    return single.where(~anonymous_over).withColumn(
        "amount", F.when(F.col("outcome") == WIN, F.col("hammer_price")).otherwise(F.col("amount"))
    )


def with_synthetic_wins(settled: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The settled rows, and a win at the hammer price for lots whose winning bid was never tracked.

    For a lot without a win whose top non-NULL amount is below hammer, the
    lot's highest row (ties: earliest time, then lowest ledger id) is copied
    with the recorded winner and winning bid. Its attributed source is the
    greatest non-focal value on the lot, else the focal one if present.
    ``_synthetic`` marks the copies. The lot's rows are read once and stay in
    their partition.
    """
    focal = settings.focal_source
    columns = [c for c in settled.columns if c != "outcome"]
    lot = Window.partitionBy(*LOT)
    highest_first = lot.orderBy(
        F.col("amount").desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in ("ts", "ledger_bid_id", *columns)]
    )
    non_focal = F.max(F.when(F.col("attributed_source") != focal, F.col("attributed_source"))).over(lot)
    any_focal = F.max(F.col("attributed_source") == focal).over(lot)
    facts = settled.withColumns({
        "_place": F.row_number().over(highest_first),
        "_has_win": F.max(F.col("outcome") == WIN).over(lot),
        "_lot_source": F.coalesce(non_focal, F.when(any_focal, F.lit(focal))),
    })
    # The first row has the lot's top amount.
    needs = (F.col("_place") == 1) & ~F.col("_has_win") & (F.col("amount") < F.col("hammer_price"))
    copies = F.when(needs, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    replaced = {
        "amount": F.col("hammer_price"),
        "ledger_bid_id": decimal_text(F.col("winning_bid_id")),
        "user_id": decimal_text(F.col("winner_id")),
        "bid_type": F.lit(None).cast("string"),
        "has_ledger_match": F.lit(False),
        "match_type": F.lit("synthetic"),
        "attributed_source": F.col("_lot_source"),
        "outcome": F.lit(WIN),
    }
    return facts.withColumn("_synthetic", F.explode(copies)).select(
        *[F.when(F.col("_synthetic"), replaced[c]).otherwise(F.col(c)).alias(c) if c in replaced else F.col(c)
          for c in (*columns, "outcome")],
        "_synthetic",
    )


def synthetic_wins(settled: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Only the wins that ``with_synthetic_wins`` adds."""
    return with_synthetic_wins(settled, settings).where("_synthetic").drop("_synthetic")


def commissions(rows: DataFrame, fx_rates: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Rounded premium and commission, totals, house commission and EUR prices.

    The row total adds the unrounded parts and is computed in the same
    projection as the rounding, before anything is rounded.
    """
    rated = with_rate(rows, fx_rates, "currency", "_rate")
    is_win = F.col("outcome") == WIN
    total = F.col("buyers_premium") + F.col("commission")
    house_rate = F.lit(settings.house_commission_rate).cast("decimal(6,4)")
    return rated.select(
        *[c for c in rows.columns if c not in ("buyers_premium", "commission", "hammer_price_eur")],
        half_up(F.col("buyers_premium"), 2).alias("buyers_premium"),
        half_up(F.col("commission"), 2).alias("commission"),
        F.when(is_win, total.cast(MONEY)).alias("total_commission"),
        F.when(is_win, half_up(F.col("hammer_price") * house_rate, 2)).alias("house_commission"),
        times_rate(F.col("hammer_price"), F.col("_rate")).alias("hammer_price_eur"),
        times_rate(F.col("opening_price"), F.col("_rate")).alias("opening_price_eur"),
        F.when(is_win, times_rate(total, F.col("_rate"))).alias("total_commission_eur"),
    )


def settled_bids(attributed: DataFrame, fx_rates: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Bids of sold lots with one winner per lot, settled amounts and commissions."""
    settled = settle_amounts(single_winner(mark_winners(attributed.select(*ATTRIBUTED_COLUMNS))))
    return commissions(with_synthetic_wins(settled, settings), fx_rates, settings).select(*SETTLED_COLUMNS)
