"""A model that predicts the traffic source of tracked bids that lack one.

Features come from the bid itself (house, hour and weekday, price, price
relative to the lot's hammer, time left before the auction ended, tags on the
landing URL) and from its session (tracked bids and distinct lots in the session). Bids with a known
focal or ``other`` source are split by session into training and held-out
sets (a hash split, so all bids of one session fall on one side); a logistic
regression is trained with Spark ML and scored on the held-out set.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline as MLPipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.settings import DEFAULT, Settings

NUMERIC = [
    "log_amount", "price_ratio", "hours_to_end", "session_bids", "session_lots", "hour", "weekday",
    "campaign_tag", "referral_tag", "query_string", "session_focal_share",
]


def bid_features(lot_bids: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Tracked bids with model features; session figures come from one aggregate.

    ``session_focal_share`` is the focal share among the *other* sourced bids
    of the same session (the bid's own source is subtracted out), 0.5 when
    there are none.
    """
    focal, other = settings.focal_source, settings.other_source
    tracked = lot_bids.where(F.col("url").isNotNull())
    per_session = (
        tracked.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.count(F.lit(1)).alias("session_bids"),
            F.count_distinct("house_id", "lot_id").alias("session_lots"),
            F.count_if(F.col("source") == focal).alias("_s_focal"),
            F.count_if(F.col("source").isin(focal, other)).alias("_s_sourced"),
        )
    )
    # Bids without a session skip the join, so NULL sessions never gather in one task.
    with_session = tracked.where(F.col("session_id").isNotNull()).join(per_session, "session_id", "left")
    rows = with_session.unionByName(tracked.where(F.col("session_id").isNull()), allowMissingColumns=True)
    own_focal = (F.col("source") == focal).cast("int")
    own_sourced = F.col("source").isin(focal, other).cast("int")
    others_focal = F.coalesce(F.col("_s_focal"), F.lit(0)) - F.coalesce(own_focal, F.lit(0))
    others_sourced = F.coalesce(F.col("_s_sourced"), F.lit(0)) - F.coalesce(own_sourced, F.lit(0))
    share = F.when(others_sourced > 0, others_focal / others_sourced).otherwise(F.lit(0.5))
    amount = F.coalesce(F.col("amount").cast("double"), F.lit(0.0))
    hammer = F.col("hammer_price").cast("double")
    return rows.select(
        "house_id", "lot_id", "amount", "ts", "session_id", "source",
        F.col("house_id").cast("string").alias("house"),
        share.cast("double").alias("session_focal_share"),
        F.log1p(F.greatest(amount, F.lit(0.0))).alias("log_amount"),
        F.coalesce(F.try_divide(amount, hammer), F.lit(0.0)).alias("price_ratio"),
        F.coalesce((F.unix_seconds(F.col("end_ts")) - F.unix_seconds(F.col("ts"))) / 3600.0, F.lit(0.0)).alias("hours_to_end"),
        F.coalesce(F.col("session_bids"), F.lit(1)).cast("double").alias("session_bids"),
        F.coalesce(F.col("session_lots"), F.lit(1)).cast("double").alias("session_lots"),
        F.hour("ts").cast("double").alias("hour"),
        F.dayofweek("ts").cast("double").alias("weekday"),
        # Landing-URL tags: campaign parameters and internal referral links.
        F.col("url").contains("utm_source=").cast("double").alias("campaign_tag"),
        F.col("url").contains("ref=").cast("double").alias("referral_tag"),
        F.col("url").contains("?").cast("double").alias("query_string"),
    )


@dataclass
class SourceModel:
    model: object
    held_out_accuracy: float
    majority_accuracy: float
    held_out_rows: int


def train_source_model(features: DataFrame, settings: Settings = DEFAULT, held_out_percent: int = 20) -> tuple[SourceModel, DataFrame]:
    """Fit on labelled bids; returns the model summary and scored held-out rows."""
    focal = settings.focal_source
    labelled = features.where(F.col("source").isin(focal, settings.other_source)).withColumn(
        "label", (F.col("source") == focal).cast("double")
    )
    bucket = F.abs(F.xxhash64(F.coalesce(F.col("session_id"), F.col("lot_id")))) % 100
    train = labelled.where(bucket >= held_out_percent)
    test = labelled.where(bucket < held_out_percent)
    stages = [
        StringIndexer(inputCol="house", outputCol="house_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["house_ix"], outputCols=["house_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=NUMERIC + ["house_vec"], outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.01),
    ]
    fitted = MLPipeline(stages=stages).fit(train)
    scored = fitted.transform(test)
    stats = scored.agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc"),
        F.avg("label").alias("focal_share"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    share = stats["focal_share"] or 0.0
    summary = SourceModel(fitted, stats["acc"] or 0.0, max(share, 1 - share), stats["n"])
    return summary, scored


def predict_missing_sources(model: SourceModel, features: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Predicted source and focal probability for tracked bids without a source."""
    missing = features.where(F.col("source").isNull())
    scored = model.model.transform(missing)
    return scored.select(
        "house_id", "lot_id", "amount", "ts", "session_id",
        F.when(F.col("prediction") == 1.0, F.lit(settings.focal_source)).otherwise(F.lit(settings.other_source)).alias("predicted_source"),
        F.round(vector_to_array(F.col("probability")).getItem(1), 4).alias("focal_probability"),
    )
