"""Segment sender accounts by payment behaviour."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.payments import RECEIVER_COLUMN, SENDER_COLUMN, payments
from tallyhouse.scratch import checkpoint

_NIGHT_END_HOUR = 6
_TRANSFER_TYPES = ("transfer_incoming", "transfer_outgoing")


def build_account_profiles(transactions: DataFrame) -> DataFrame:
    """Compute each sender's payment count, distinct receivers, and night and transfer shares."""
    is_night = F.hour("transaction_dt") < _NIGHT_END_HOUR
    is_transfer = F.col("transaction_type").isin(*_TRANSFER_TYPES)
    return (
        payments(transactions)
        .groupBy(SENDER_COLUMN)
        .agg(
            F.count("*").alias("payments"),
            F.count_distinct(RECEIVER_COLUMN).alias("receivers"),
            (F.count_if(is_night) / F.count("*")).alias("night_share"),
            (F.count_if(is_transfer) / F.count("*")).alias("transfer_share"),
        )
    )


def train_segments(
    profiles: DataFrame, model_folder: str, num_segments: int = 5
) -> PipelineModel:
    """Fit k-means on the standardised profiles and save the fitted pipeline."""
    log_features_sql = (
        "SELECT *, ln(payments) AS activity, ln(receivers) AS reach FROM __THIS__"
    )
    feature_columns = ["activity", "reach", "night_share", "transfer_share"]
    stages = [
        SQLTransformer(statement=log_features_sql),
        VectorAssembler(inputCols=feature_columns, outputCol="traits"),
        StandardScaler(inputCol="traits", outputCol="features", withMean=True),
        # The default solver fails if there are fewer distinct profiles than segments.
        KMeans(
            k=num_segments,
            predictionCol="segment",
            maxIter=30,
            tol=0.01,
            seed=0,
            solver="row",
        ),
    ]
    model = Pipeline(stages=stages).fit(profiles)
    model.save(f"{model_folder}/model")
    return model


def assign_segments(profiles: DataFrame, model_folder: str) -> DataFrame:
    """Assign each profile to a segment using the saved model."""
    model = PipelineModel.load(f"{model_folder}/model")
    return model.transform(profiles).select(*profiles.columns, "segment")


def account_segments(
    transactions: DataFrame, model_folder: str, num_segments: int = 5
) -> DataFrame:
    """Train a model on all senders and return each sender's profile with its ``segment``."""
    profiles = checkpoint(build_account_profiles(transactions))
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    model = train_segments(profiles, model_folder, num_segments)
    return model.transform(profiles).select(*profiles.columns, "segment")
