"""Predict chargeback risk for paid operations and block risk for queued operations."""

from __future__ import annotations

from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import (
    SECONDS_PER_DAY,
    DayRange,
    day_start,
    seconds_between,
)
from tallyhouse.functions.payments import earliest_time_when, has_status, is_payment
from tallyhouse.models.operation_model import (
    INPUT_COLUMNS,
    predict,
    report_metrics,
    train,
)
from tallyhouse.scratch import ScratchSpace, checkpoint

# Nearly all chargebacks arrive within this many days of the payment.
_LABEL_MATURITY_DAYS = 45


def paid_operations(transactions: DataFrame) -> DataFrame:
    """Return each operation's earliest payment, with ``outcome`` flagging a chargeback."""
    return _label_operations(transactions, is_payment(), has_status("chargeback"))


def train_chargeback_risk(paid: DataFrame, cutoff: date, model_folder: str) -> None:
    """Train the chargeback model on :func:`paid_operations`, using only data before ``cutoff``.

    Labels of payments made shortly before the cutoff are right-censored, which would bias all
    scores downwards. Label maturity is included as a feature to correct for this.
    """
    cutoff_ts = day_start(cutoff)
    days_observed = seconds_between("transaction_dt", cutoff_ts) / SECONDS_PER_DAY
    maturity = F.log(F.least((days_observed + 1) / _LABEL_MATURITY_DAYS, F.lit(1.0)))
    known_chargeback = (F.col("outcome_dt") < cutoff_ts).eqNullSafe(True)
    examples = paid.where(F.col("transaction_dt") < cutoff_ts).withColumns(
        {"label": known_chargeback.cast("double"), "maturity": maturity}
    )
    train(examples, "binomial", model_folder, extra_numbers=["maturity"])


def score_chargeback_risk(paid: DataFrame, since: date, model_folder: str) -> DataFrame:
    """Predict chargeback probability at full maturity for operations paid on or after ``since``."""
    scoring_df = paid.where(DayRange(since).covers("transaction_dt")).withColumn(
        "maturity", F.lit(0.0)
    )
    return _score_and_evaluate(scoring_df, model_folder).toDF(
        "operation_id", "paid_dt", "charged_back", "score"
    )


def chargeback_risk(
    transactions: DataFrame, cutoff: date, model_folder: str
) -> DataFrame:
    """Train on data before ``cutoff`` and score the operations paid on or after it."""
    with ScratchSpace(transactions.sparkSession) as scratch:
        paid = scratch.keep(paid_operations(transactions))
        train_chargeback_risk(paid, cutoff, model_folder)
        return score_chargeback_risk(paid, cutoff, model_folder)


def queued_operations(transactions: DataFrame) -> DataFrame:
    """Return each operation's earliest queued row, with ``outcome`` flagging a block."""
    return _label_operations(transactions, has_status("queued"), has_status("blocked"))


def train_block_risk(queued: DataFrame, cutoff: date, model_folder: str) -> None:
    """Train the block risk model on :func:`queued_operations`, using only data before ``cutoff``."""
    known_block = (F.col("outcome_dt") < day_start(cutoff)).eqNullSafe(True)
    examples = queued.where(F.col("transaction_dt") < day_start(cutoff))
    train(
        examples.withColumn("label", known_block.cast("double")),
        "binomial",
        model_folder,
    )


def score_block_risk(queued: DataFrame, since: date, model_folder: str) -> DataFrame:
    """Predict block probability for operations with a non-empty id queued on or after ``since``."""
    scoring_df = queued.where(
        DayRange(since).covers("transaction_dt") & (F.col("operation_id") != "")
    )
    return _score_and_evaluate(scoring_df, model_folder).toDF(
        "operation_id", "queued_dt", "blocked", "score"
    )


def block_risk(
    staged_df: DataFrame, source_df: DataFrame, cutoff: date, model_folder: str
) -> DataFrame:
    """Train on staged rows before ``cutoff`` and score source requests queued on or after it."""
    train_block_risk(queued_operations(staged_df), cutoff, model_folder)
    return score_block_risk(queued_operations(source_df), cutoff, model_folder)


def _label_operations(
    transactions: DataFrame, is_start: Column, is_outcome: Column
) -> DataFrame:
    """Return each operation's earliest ``is_start`` row, with an outcome flag and timestamp."""
    is_valid_start = is_start & F.col("transaction_dt").isNotNull()
    return (
        transactions.where(is_start | is_outcome)
        .groupBy("operation_id")
        .agg(
            F.min(
                F.when(is_valid_start, F.struct("transaction_dt", *INPUT_COLUMNS))
            ).alias("start"),
            F.bool_or(is_outcome).alias("outcome"),
            earliest_time_when(is_outcome).alias("outcome_dt"),
        )
        .where(F.col("start").isNotNull())
        .select("operation_id", "start.*", "outcome", "outcome_dt")
    )


def _score_and_evaluate(operations: DataFrame, model_folder: str) -> DataFrame:
    """Score operations with the saved model and report metrics against the actual outcomes."""
    predictions = predict(operations, model_folder)
    scored_df = checkpoint(
        predictions.select("operation_id", "transaction_dt", "outcome", "prediction")
    )
    labelled_df = scored_df.withColumn("label", F.col("outcome").cast("double"))
    count, outcome_rate, mean_score = labelled_df.agg(
        F.count("*"), F.avg("label"), F.avg("prediction")
    ).first()
    metrics = {
        "operations": count,
        "outcome_rate": outcome_rate,
        "mean_score": mean_score,
    }
    if count and 0 < outcome_rate < 1:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="prediction")
        metrics["area_under_roc"] = evaluator.evaluate(labelled_df)
    report_metrics(scored_df.sparkSession, model_folder, metrics)
    return scored_df
