"""Predict an operation's settlement time from the data available when it is queued."""

from __future__ import annotations

import math
import sys
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import DayRange, day_start, seconds_between
from tallyhouse.functions.payments import has_status
from tallyhouse.models.operation_model import (
    INPUT_COLUMNS,
    predict,
    report_metrics,
    train,
)
from tallyhouse.reports.lifecycle import compute_time_to_next
from tallyhouse.scratch import ScratchSpace, checkpoint

# Log-scale predictions above this would overflow a double when converted back to seconds.
_MAX_LOG = math.floor(math.log(sys.float_info.max))


def waits(transactions: DataFrame) -> DataFrame:
    """Return each operation's earliest queued row, with the ``seconds`` to completion, if any."""
    return compute_time_to_next(
        transactions, has_status("queued"), has_status("done"), INPUT_COLUMNS
    )


def train_waits(requests: DataFrame, cutoff: date, model_folder: str) -> None:
    """Train the model on the :func:`waits` that ended before ``cutoff``.

    Wait times range from seconds to days, so the label and the reported error use a log scale.
    """
    completed = requests.where(
        F.col("seconds") < seconds_between("transaction_dt", day_start(cutoff))
    )
    train(completed.withColumn("label", F.log1p("seconds")), "gaussian", model_folder)


def predict_waits(requests: DataFrame, since: date, model_folder: str) -> DataFrame:
    """Return predicted and actual wait times for operations queued on or after ``since``."""
    test_requests = requests.where(DayRange(since).covers("transaction_dt"))
    clipped_prediction = F.least(F.greatest("prediction", F.lit(0.0)), F.lit(_MAX_LOG))
    predictions = checkpoint(
        predict(test_requests, model_folder).select(
            "operation_id",
            F.col("transaction_dt").alias("queued_dt"),
            F.col("seconds").alias("actual_seconds"),
            F.expm1(clipped_prediction).alias("predicted_seconds"),
        )
    )
    log_actual = F.log1p("actual_seconds")
    metrics = predictions.agg(
        F.count(log_actual).alias("operations"),
        F.avg((log_actual - F.log1p("predicted_seconds")) ** 2).alias(
            "mean_squared_log_error"
        ),
        F.var_pop(log_actual).alias("log_variance"),
    )
    report_metrics(requests.sparkSession, model_folder, metrics.first().asDict())
    return predictions


def settlement_time_estimate(
    transactions: DataFrame, cutoff: date, model_folder: str
) -> DataFrame:
    """Train on operations completed before ``cutoff`` and predict for those queued since."""
    with ScratchSpace(transactions.sparkSession) as scratch:
        requests = scratch.keep(waits(transactions))
        train_waits(requests, cutoff, model_folder)
        return predict_waits(requests, cutoff, model_folder)
