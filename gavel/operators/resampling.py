"""How firm a house's yearly uplift is: its sum over resampled lots (the bootstrap).

A resample draws as many lots of a house as it has, with replacement. A house's lots are dealt into
blocks, so that no task holds a large house. How many draws fall to a block is settled by halving:
the draws of all blocks are split between two halves by the lots these have, and so on down to one
block. Every block follows its own path from seeds that the halves share, so blocks agree without
exchanging anything, and a task that runs again draws the same lots.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.operators.billing import SUM4, tier_months, uplift_tier
from gavel.settings import DEFAULT, Settings

RESAMPLES = 2000
# A house with more lots than this is dealt into blocks of about half to all of it.
BLOCK_LOTS = 1 << 15
# The interval leaves out this share of the resamples on either side.
TAIL = 0.025


def block_draws(house: int, block: int, sizes: list[int], resamples: int) -> np.ndarray:
    """Per resample how many lots are drawn from ``block``; ``sizes`` has the lots of the whole house,
    of the half with the block, and so on to those of the block itself."""
    draws = np.full(resamples, sizes[0], np.int64)
    for level in range(1, len(sizes)):
        part = block >> (len(sizes) - 1 - level)
        upper, own, whole = part & 1, sizes[level], sizes[level - 1]
        lower = np.random.default_rng([house % 2**64, level, part >> 1]).binomial(draws, (whole - own if upper else own) / whole)
        draws = draws - lower if upper else lower
    return draws


def resampled_sums(lots: DataFrame, value: str, resamples: int = RESAMPLES, block_lots: int = BLOCK_LOTS) -> DataFrame:
    """``house_id``, ``resample`` and ``total``: the sum of ``value``, a decimal with four places, over
    each resample of a house's lots. Lots without a house or a value do not count."""
    lots = lots.where(F.col("house_id").isNotNull() & F.col(value).isNotNull())
    halvings = F.greatest(F.lit(0), F.ceil(F.log2(F.count(F.lit(1)) / block_lots))).cast("int")
    dealt = lots.join(lots.groupBy("house_id").agg(halvings.alias("halvings")), "house_id").select(
        "house_id", "halvings", F.expr("xxhash64(lot_id) & (shiftleft(1L, halvings) - 1)").alias("block"),
        (F.col(value) * 10000).cast("bigint").alias("units"))
    # The lots of every half, quarter and so on that a block is in.
    blocks = dealt.groupBy("house_id", "halvings", "block").agg(F.count(F.lit(1)).alias("n"))
    levels = blocks.withColumn("level", F.explode(F.sequence(F.lit(0), "halvings"))).withColumn(
        "part", F.expr("shiftright(block, halvings - level)"))
    parts = levels.groupBy("house_id", "level", "part").agg(F.sum("n").alias("size"))
    paths = levels.join(parts, ["house_id", "level", "part"]).select(
        F.col("house_id").alias("of_house"), F.col("block").alias("of_block"), "level", "size")

    def drawn(key, own: pa.Table, path: pa.Table) -> pa.Table:
        house, block = (k.as_py() for k in key)
        draws = block_draws(house, block, path.sort_by("level")["size"].to_pylist(), resamples)
        units = np.sort(own["units"].to_numpy())
        if np.abs(units).max() >= 2**46:
            units = units.astype(object)  # Their sum may not fit into 64 bits.
        pick = np.random.default_rng([house % 2**64, block])
        sums = [Decimal(int(units[pick.integers(0, len(units), n)].sum())).scaleb(-4) for n in draws]
        return pa.table({"house_id": pa.array([house] * resamples, pa.int64()), "resample": pa.array(range(resamples), pa.int32()),
                         "total": pa.array(sums, pa.decimal128(28, 4))})

    drawings = dealt.groupBy("house_id", "block").cogroup(paths.groupBy("of_house", "of_block")).applyInArrow(
        drawn, "house_id long, resample int, total decimal(28,4)")
    return drawings.groupBy("house_id", "resample").agg(F.sum("total").cast(SUM4).alias("total"))


def uplift_confidence(uplift: DataFrame, settings: Settings = DEFAULT, resamples: int = RESAMPLES, block_lots: int = BLOCK_LOTS) -> DataFrame:
    """Per house its lots with an uplift, their sum and tier, the interval that holds 95 % of the
    resampled sums, and the share of these sums that fall into the same tier.

    The months that do not count for the tier are left out, and so are houses without such lots.
    """
    lots = uplift.where(tier_months(settings) & F.col("uplift_eur").isNotNull()).select("house_id", "lot_id", "uplift_eur")
    found = lots.groupBy("house_id").agg(F.count(F.lit(1)).alias("lots"), F.sum("uplift_eur").cast(SUM4).alias("uplift_eur_total"))
    found = found.withColumn("house_tier", uplift_tier(F.col("uplift_eur_total"), settings))
    place = int(np.ceil(TAIL * resamples))
    return resampled_sums(lots, "uplift_eur", resamples, block_lots).join(found, "house_id").groupBy(*found.columns).agg(
        F.sort_array(F.collect_list("total")).alias("totals"),
        F.avg((uplift_tier(F.col("total"), settings) == F.col("house_tier")).cast("int")).alias("tier_share"),
    ).select("house_id", "lots", "uplift_eur_total", F.element_at("totals", place).alias("low"),
             F.element_at("totals", -place).alias("high"), "house_tier", "tier_share")
