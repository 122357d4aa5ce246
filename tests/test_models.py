"""Tests for the models on held-out data."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.payments import RECEIVER_COLUMN, SENDER_COLUMN, payments
from tallyhouse.models import anomalies, forecast, risk, segments, settlement
from tallyhouse.plans import models as plans
from tallyhouse.schemas import TRANSACTIONS
from tallyhouse.sources.snapshots import Snapshots
from tests.rows import (
    parse_timestamp,
    listed,
    rate,
    rates,
    transactions,
    make_transaction,
)

CUTOFF = date(2022, 12, 1)


@pytest.fixture(scope="module")
def data(spark, data_dir) -> Snapshots:
    return Snapshots(spark, str(data_dir / "sf0.01"))


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positive_count = labels.sum()
    u_statistic = (
        scores.rank()[labels].sum() - positive_count * (positive_count + 1) / 2
    )
    return u_statistic / (positive_count * (~labels).sum())


def test_chargeback_risk_meets_auc_threshold_on_holdout(spark, data, tmp_path):
    scored_pdf = risk.chargeback_risk(
        data.transactions, CUTOFF, str(tmp_path)
    ).toPandas()
    auc = area_under_roc(scored_pdf.charged_back, scored_pdf.score)
    assert auc > 0.7
    assert scored_pdf.score.between(0, 1).all()
    reported_metrics = dict(
        listed(spark.read.json(str(tmp_path / "quality")), "measure", "value")
    )
    assert reported_metrics["area_under_roc"] == pytest.approx(auc, abs=0.01)


def test_block_risk_meets_auc_threshold_on_holdout(spark, data):
    scored_pdf = plans.block_risk(spark, data.folder).toPandas()
    assert area_under_roc(scored_pdf.blocked, scored_pdf.score) > 0.7
    assert scored_pdf.score.mean() == pytest.approx(scored_pdf.blocked.mean(), rel=0.25)


def test_settlement_estimates_halve_msle_of_constant_baseline(spark, data):
    settled_pdf = plans.settlement_time_estimate(spark, data.folder).toPandas().dropna()
    log_actual = np.log1p(settled_pdf.actual_seconds)
    log_predicted = np.log1p(settled_pdf.predicted_seconds)
    assert ((log_actual - log_predicted) ** 2).mean() < 0.5 * log_actual.var()


def test_post_cutoff_chargebacks_do_not_leak_into_scores(data, tmp_path):
    censored_df = data.transactions.where(
        f"status != 'chargeback' OR transaction_dt < '{CUTOFF}'"
    )
    full_scores_df = risk.chargeback_risk(
        data.transactions, CUTOFF, str(tmp_path / "with")
    )
    censored_scores_df = risk.chargeback_risk(
        censored_df, CUTOFF, str(tmp_path / "without")
    )
    expected = dict(listed(full_scores_df, "operation_id", "score"))
    assert dict(listed(censored_scores_df, "operation_id", "score")) == pytest.approx(
        expected
    )


def test_block_risk_scores_each_edge_case_request_once(spark, tmp_path):
    training_rows = [
        make_transaction(str(n), "2022-10-01", "queued", amount=10**n) for n in range(8)
    ]
    training_rows += [make_transaction(str(n), "2022-10-02", "blocked") for n in (5, 7)]
    null_fields = dict.fromkeys(
        ["sender", "receiver", "currency", "kind", "country", "amount"]
    )
    source_df = transactions(
        *[
            make_transaction(
                "copied", "2022-12-01 00:00:00.250", "queued", amount=-(2**63)
            )
        ]
        * 2,
        make_transaction("copied", None, "blocked"),
        make_transaction("blank", "2022-12-02", "queued", **null_fields),
        make_transaction("blank", None, "queued"),
        make_transaction(
            "unseen", "2022-12-03", "queued", currency=1, kind="new", country="y" * 3000
        ),
        *[
            make_transaction("older", timestamp, "queued")
            for timestamp in ("2022-11-30 23:59:59.999", "2022-12-05")
        ],
        *[
            make_transaction(operation_id, "2022-12-05", "queued")
            for operation_id in ("", None)
        ],
    )
    scored_rows = listed(
        risk.block_risk(transactions(*training_rows), source_df, CUTOFF, str(tmp_path))
    )
    assert [row[:3] for row in scored_rows] == [
        ("blank", parse_timestamp("2022-12-02"), False),
        ("copied", parse_timestamp("2022-12-01 00:00:00.250"), True),
        ("unseen", parse_timestamp("2022-12-03"), False),
    ]
    assert all(0 <= row[3] <= 1 for row in scored_rows)


def test_single_class_training_data_yields_constant_scores(spark, tmp_path):
    transactions_df = transactions(
        make_transaction("a", "2022-11-30 23:59:59"),
        make_transaction("a", "2022-12-01", "chargeback"),
        make_transaction("a", "2022-12-02"),
        make_transaction("b", "2022-12-01", amount=1),
        make_transaction("b", "2022-12-09", "chargeback"),
        make_transaction("c", "2022-12-02", amount=10**9),
    )
    assert listed(risk.chargeback_risk(transactions_df, CUTOFF, str(tmp_path))) == [
        ("b", parse_timestamp("2022-12-01"), True, 0),
        ("c", parse_timestamp("2022-12-02"), False, 0),
    ]


def test_settlement_estimate_is_zero_without_training_data(spark, tmp_path):
    transactions_df = transactions(
        make_transaction("a", "2022-11-30", "queued"),
        make_transaction("a", "2022-12-01"),
        make_transaction("b", "2022-12-01 10:00:00"),
        make_transaction("b", "2022-12-01 10:00:05", "queued"),
        make_transaction("b", "2022-12-01 10:00:06", "queued"),
        make_transaction("b", "2022-12-01 10:00:09"),
        make_transaction("c", "2022-12-02", "queued"),
    )
    estimates_df = settlement.settlement_time_estimate(
        transactions_df, CUTOFF, str(tmp_path)
    )
    assert listed(estimates_df.drop("queued_dt")) == [("b", 4, 0), ("c", None, 0)]


@pytest.mark.parametrize(
    ("plan", "column"),
    [
        (plans.chargeback_risk, "score"),
        (plans.block_risk, "score"),
        (plans.settlement_time_estimate, "predicted_seconds"),
        (plans.volume_forecast, "forecast"),
        (plans.account_segments, "segment"),
        (plans.unusual_payments, "score"),
    ],
)
def test_predictions_are_finite_for_edge_case_rows(
    spark, awkward_dir, as_if_large, plan, column
):
    predictions = listed(plan(spark, awkward_dir), column)
    assert predictions and all(
        0 <= prediction < float("inf") for prediction in predictions
    )


def test_forecast_outperforms_trailing_mean_without_data_leakage(data):
    start_date = date(2022, 12, 15)
    payments_pdf = payments(data.transactions).dropna(subset="currency_code").toPandas()
    daily_counts = payments_pdf.groupby(["currency_code", "day"]).operation_id.nunique()
    training_df = data.transactions.where(f"transaction_dt < '{start_date}'")

    forecast_rows = listed(forecast.volume_forecast(data.transactions, start_date))

    model_error = baseline_error = 0
    for currency, day, actual, predicted in forecast_rows:
        assert actual == daily_counts.get((currency, day), 0)
        trailing_counts = [
            daily_counts.get((currency, start_date - timedelta(days=n)), 0)
            for n in range(1, 29)
        ]
        model_error += abs(actual - predicted)
        baseline_error += abs(actual - np.mean(trailing_counts))
    assert (
        len(forecast_rows)
        == 14 * payments_pdf[payments_pdf.day < start_date].currency_code.nunique()
    )
    assert model_error < 0.9 * baseline_error
    training_only_forecast_rows = listed(
        forecast.volume_forecast(training_df, start_date)
    )
    assert [row[3] for row in training_only_forecast_rows] == [
        row[3] for row in forecast_rows
    ]


def test_forecast_captures_weekly_seasonality_and_ignores_outage():
    start_date = date(2022, 12, 5)
    training_days = [start_date - timedelta(days=n) for n in range(1, 57) if n != 10]
    daily_totals = {day: 500 if day.weekday() >= 5 else 1000 for day in training_days}
    predictions = forecast.forecast_totals(
        daily_totals, [start_date + timedelta(days=n) for n in range(7)]
    )
    assert predictions == pytest.approx([1000] * 5 + [500] * 2, rel=0.03)


@pytest.mark.parametrize("per_day", [9, 10, 1000])
def test_forecast_is_zero_for_inactive_weekends_at_any_volume(per_day):
    start_date = date(2022, 12, 5)
    training_days = [start_date - timedelta(days=n) for n in range(1, 85)]
    daily_totals = {day: per_day for day in training_days if day.weekday() < 5}
    predictions = forecast.forecast_totals(
        daily_totals, [start_date + timedelta(days=n) for n in range(7)]
    )
    assert np.divide(predictions, per_day) == pytest.approx(
        [1] * 5 + [0] * 2, abs=0.001
    )


def test_forecast_currency_shares_use_exponentially_weighted_full_history(spark):
    transactions_df = transactions(
        make_transaction("a", "2022-12-14"),
        make_transaction("b", "2021-12-14", currency=430),
    )
    forecast_df = forecast.volume_forecast(
        transactions_df, date(2022, 12, 15), days=1, half_life_days=365
    )
    older_currency_forecast, newer_currency_forecast = listed(forecast_df, "forecast")
    assert older_currency_forecast > 0 and newer_currency_forecast == pytest.approx(
        2 * older_currency_forecast
    )


def test_segments_are_compact_and_saved_model_reproduces_assignments(data, tmp_path):
    segments_df = segments.account_segments(data.transactions, str(tmp_path))
    segments_pdf = segments_df.toPandas().set_index(SENDER_COLUMN).sort_index()
    payments_pdf = payments(data.transactions).toPandas()
    payments_pdf["night"] = payments_pdf.transaction_dt.dt.hour < 6
    payments_pdf["transfer"] = payments_pdf.transaction_type.str.startswith("transfer")
    profiles_pdf = payments_pdf.groupby(SENDER_COLUMN).agg(
        {
            "operation_id": "size",
            RECEIVER_COLUMN: "nunique",
            "night": "mean",
            "transfer": "mean",
        }
    )
    np.testing.assert_allclose(segments_pdf.drop(columns="segment"), profiles_pdf)

    features = np.column_stack(
        [np.log(profiles_pdf.values[:, :2]), profiles_pdf.values[:, 2:]]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[segments_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments_pdf.segment).mean() > 0.95
    assert ((features - centroids[segments_pdf.segment]) ** 2).sum() < 0.45 * (
        features**2
    ).sum()
    assert listed(
        segments.assign_segments(segments_df.drop("segment"), str(tmp_path))
    ) == listed(segments_df)


@pytest.mark.parametrize("hours", [[1], [1] * 8, [1, 9, 1, 9]])
def test_identical_accounts_share_segment_with_few_distinct_profiles(
    spark, tmp_path, hours
):
    rows = [
        make_transaction("a", f"2022-10-0{n} 0{hour}:00", sender=n)
        for n, hour in enumerate(hours, start=1)
    ]
    segments_df = segments.account_segments(transactions(*rows), str(tmp_path))
    assert len(set(listed(segments_df, "night_share", "segment"))) == len(set(hours))


def test_injected_anomalies_score_highest_with_expected_reason(spark):
    normal_rows = [
        make_transaction(
            f"{sender}/{day}",
            f"2022-10-{day:02} 13:00:00",
            sender=sender,
            amount=base_amount + day,
        )
        for sender, base_amount in ((1, 1000), (2, 2000), (3, 1500))
        for day in range(1, 31)
    ]
    anomalous_rows = [
        make_transaction("amount", "2022-10-31 13:00:00", sender=1, amount=90_000),
        make_transaction(
            "currency", "2022-10-31 13:00:00", sender=2, amount=2000, currency=430
        ),
        make_transaction("hour", "2022-10-31 03:00:00", sender=3, amount=1500),
    ]
    transactions_df = transactions(*normal_rows, *anomalous_rows)
    scored_df = anomalies.unusual_payments(
        transactions_df, rates(rate("2022-10-01", 430, "0.5"))
    )
    top_anomalies_df = scored_df.orderBy(F.desc("score")).limit(3)
    assert listed(top_anomalies_df, "operation_id", "reason", "amount_usd") == [
        ("amount", "amount", 90_000),
        ("currency", "currency", 1000),
        ("hour", "hour", 1500),
    ]


def test_every_payment_is_scored_once(spark, awkward_dir):
    payments_df = payments(Snapshots(spark, awkward_dir).staged(TRANSACTIONS))
    key_columns = "operation_id", "transaction_dt"
    assert listed(plans.unusual_payments(spark, awkward_dir), *key_columns) == listed(
        payments_df, *key_columns
    )
