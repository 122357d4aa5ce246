"""A generalised linear model that predicts an operation's outcome from a single status row.

Features come only from that row, which prevents leakage from later events. Categorical features are
hashed, so no vocabulary is collected and nulls and unseen values need no special handling. Similar
examples are aggregated into weighted bins in one pass. Fitting then iterates over these bins, whose
number plateaus as the history grows.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.scratch import ScratchSpace
from tallyhouse.session import create_small_df

logger = logging.getLogger(__name__)

# Status row columns required by the model, in addition to ``transaction_dt``.
INPUT_COLUMNS = ("currency_code", "country", "transaction_type", "amount")

_CATEGORICAL_FEATURES = {
    "kind": "transaction_type",
    "currency": "CAST(currency_code AS string)",
    "origin": "lower(trim(country))",
    "hour": "CAST(hour(transaction_dt) AS string)",
}
_NUMERIC_FEATURES = {
    "size": "log1p(abs(CAST(amount AS double)))",
    "size_unknown": "CAST(amount IS NULL AS double)",
}
_NUM_HASHED_FEATURES = 512
_RIDGE_PENALTY = 1e-3


def train(
    examples: DataFrame,
    family: Literal["binomial", "gaussian"],
    model_folder: str,
    extra_numbers: Sequence[str] = (),
) -> None:
    """Fit a model to predict ``label`` and save it to ``model_folder``, which must be new.

    If the label is constant, the model predicts that value, or 0 if there are no examples.
    """
    numeric_cols = [*_NUMERIC_FEATURES, *extra_numbers]
    feature_transformer = _build_sql_transformer(
        {**_CATEGORICAL_FEATURES, **_NUMERIC_FEATURES}
    )
    hasher = FeatureHasher(
        inputCols=[*_CATEGORICAL_FEATURES, *numeric_cols],
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    binned_df = (
        feature_transformer.transform(examples)
        .groupBy(
            *_CATEGORICAL_FEATURES,
            *[F.floor(name).alias(f"{name}_band") for name in numeric_cols],
        )
        .agg(
            F.count("*").alias("weight"),
            *[F.avg(c).alias(c) for c in ("label", *numeric_cols)],
        )
    )
    with ScratchSpace(examples.sparkSession) as scratch:
        encoded_df, label_stats = scratch.keep_and_measure(
            hasher.transform(binned_df).select("features", "label", "weight"),
            lowest=F.min("label"),
            highest=F.max("label"),
        )
        if label_stats["lowest"] == label_stats["highest"]:
            stages = [
                _build_sql_transformer(
                    {"prediction": f"CAST({label_stats['lowest'] or 0} AS double)"}
                )
            ]
        else:
            regression = GeneralizedLinearRegression(
                family=family, weightCol="weight", regParam=_RIDGE_PENALTY, tol=0.01
            )
            stages = [feature_transformer, hasher, regression.fit(encoded_df)]
        PipelineModel(stages).save(f"{model_folder}/model")


def predict(df: DataFrame, model_folder: str) -> DataFrame:
    """Add a ``prediction`` column using the model saved in ``model_folder``."""
    return (
        PipelineModel.load(f"{model_folder}/model")
        .transform(df)
        .select(*df.columns, "prediction")
    )


def report_metrics(
    spark: SparkSession, model_folder: str, metrics: Mapping[str, float | None]
) -> None:
    """Log out-of-time evaluation metrics and save them alongside the model."""
    logger.info("quality of the model in %s: %s", model_folder, dict(metrics))
    records = [{"measure": name, "value": value} for name, value in metrics.items()]
    metrics_df = create_small_df(spark, records, "measure string, value double")
    metrics_df.coalesce(1).write.mode("append").json(f"{model_folder}/quality")


def _build_sql_transformer(expressions: Mapping[str, str]) -> SQLTransformer:
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in expressions.items())
    return SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")
