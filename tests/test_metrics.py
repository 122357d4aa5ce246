"""Tests for data mart metrics against manually calculated values."""

import pytest

from tallyhouse.reports.metrics import global_metrics, validate_mart_days
from tests.rows import listed, rate, rates, transactions, make_transaction


def format_metric_rows(metrics_df) -> list[str]:
    """Format rows as day of month, currency, total, operations, ratio, senders; keep row order."""
    return [" ".join(map(str, (row[0].day, *row[1:]))) for row in metrics_df.collect()]


@pytest.fixture
def history(spark):
    return transactions(
        make_transaction("a", "2022-10-01 09:00:00", "queued", amount=1000),
        make_transaction("a", "2022-10-01 09:00:02", amount=1000),
        make_transaction("b", "2022-10-01 10:00:00", kind="sbp_outgoing", amount=-300),
        make_transaction(
            "c", "2022-10-01 23:59:59", sender=2, kind="c2a_incoming", amount=500
        ),
        make_transaction(
            "d", "2022-10-01 00:00:00", sender=3, currency=430, amount=1000
        ),
        make_transaction(
            "d",
            "2022-10-01 12:00:00",
            "chargeback",
            sender=3,
            currency=430,
            amount=1000,
        ),
        make_transaction(
            "e", "2022-10-01 11:00:00", sender=4, currency=430, amount=2000
        ),
        make_transaction(
            "e", "2022-10-02 08:00:00", "chargeback", sender=4, currency=430
        ),
        make_transaction(
            "e", "2022-10-03 08:00:00", "chargeback", sender=None, kind=None
        ),
        make_transaction(
            "f", "2022-10-01 12:00:00", sender=4, currency=430, amount=335
        ),
        make_transaction(
            "g", "2022-10-01 13:00:00", sender=5, currency=450, amount=700
        ),
        make_transaction(
            "g", "2022-10-01 13:00:05", sender=5, currency=450, amount=700
        ),
        make_transaction(
            "h", "2022-10-01 14:00:00", sender=5, currency=450, amount=None
        ),
        make_transaction(
            "i", "2022-10-02 00:00:00", sender=3, currency=430, amount=1000
        ),
        make_transaction("technical sender", "2022-10-01", sender=-1),
        make_transaction("technical receiver", "2022-10-01", receiver=0),
        make_transaction("no sender", "2022-10-01", sender=None),
        make_transaction("a check", "2022-10-01", kind="authorisation"),
        make_transaction("to a company", "2022-10-01", kind="c2b_partner_outgoing"),
        make_transaction("blocked", "2022-10-01", "blocked"),
        make_transaction("other case", "2022-10-01", "DONE"),
    )


@pytest.fixture
def dollar_rates(spark):
    return rates(
        rate("2022-10-01", 430, "0.015"),
        rate("2022-10-02 06:00:00", 430, "0.016"),
        rate("2022-10-01", 420, "66.667", quote=430),
        rate("2022-10-01", 450, "2.000", quote=430),
        rate("2022-09-30", 450, "0.050"),
    )


@pytest.mark.parametrize(
    ("rule", "with_chargebacks"),
    [
        ("keep", "1 430 50.03 3 1.50 2"),
        ("fanout", "1 430 80.03 3 1.50 2"),
        ("exclude", "1 430 5.03 1 1.00 1"),
    ],
)
def test_global_metrics_for_each_chargeback_rule(
    history, dollar_rates, rule, with_chargebacks
):
    assert format_metric_rows(
        global_metrics(history, dollar_rates, chargebacks=rule)
    ) == [
        "1 420 1200.00 3 1.50 2",
        with_chargebacks,
        "1 450 1400.00 2 2.00 1",
        "2 430 16.00 1 1.00 1",
    ]


def test_totals_convert_to_major_units_of_quote_currency(history, dollar_rates):
    metrics_df = global_metrics(history, dollar_rates, quote=430, minor_digits=2)
    assert [row.split()[2] for row in format_metric_rows(metrics_df)] == [
        "800.00",
        "33.35",
        "28.00",
        "10.00",
    ]


def test_unknown_chargeback_rule_raises_value_error(history, dollar_rates):
    with pytest.raises(ValueError, match="unknown chargeback rule"):
        global_metrics(history, dollar_rates, chargebacks="net")


def test_ties_round_away_from_zero(spark):
    rows = [
        make_transaction(
            str(n), "2022-10-01", sender=n % 8 + 1, currency=430, amount=-1
        )
        for n in range(9)
    ]
    metrics_df = global_metrics(
        transactions(*rows), rates(rate("2022-10-01", 430, "0.005"))
    )
    assert format_metric_rows(metrics_df) == ["1 430 -0.05 9 1.13 8"]


def test_intermediate_sums_beyond_int64_range_do_not_overflow(spark):
    amounts = [2**63 - 1, 2**63 - 1, -(2**63), -(2**63), 12]
    rows = [
        make_transaction(str(n), "2022-10-01", amount=amount)
        for n, amount in enumerate(amounts)
    ]
    assert format_metric_rows(global_metrics(transactions(*rows), rates())) == [
        "1 420 10.00 5 5.00 1"
    ]


def test_validate_mart_days_rejects_day_for_each_failed_check(spark):
    transactions_df = transactions(
        make_transaction("a", "2022-10-01", currency=None),
        make_transaction("b", "2022-10-02", amount=None),
        make_transaction("c", "2022-10-03", amount=10**14),
        make_transaction("d", "2022-10-04"),
        make_transaction("e", "2022-10-05", amount=10**14 - 1),
    )
    duplicate_rates_df = rates(
        rate("2022-10-04", 999, "1"), rate("2022-10-04 12:00:00", 999, "1")
    )
    assert [
        row[2:]
        for row in listed(validate_mart_days(transactions_df, duplicate_rates_df))
    ] == [
        (True, False, False, False, False),
        (False, True, False, False, False),
        (False, False, True, False, False),
        (False, False, False, True, False),
        (False, False, False, False, True),
    ]
