"""Registry of the reports, audits, models, streams and plans that can be run by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import plans
from tallyhouse.jobs.sketches import sketches_table
from tallyhouse.models import anomalies, risk, settlement
from tallyhouse.network import communities, components, rank, trails
from tallyhouse.reports import (
    accounts,
    audits,
    chargebacks,
    conversion,
    dashboards,
    estimates,
    lifecycle,
    metrics,
    rates,
    statements,
)
from tallyhouse.schemas import CURRENCIES, TRANSACTIONS, TableSpec
from tallyhouse.sources.feeds import ParquetFeed
from tallyhouse.sources.landing import LandingFolder
from tallyhouse.streaming import figures, overdue, refunds, sessions, staging
from tallyhouse.streaming.job import StreamJob
from tallyhouse.warehouse.catalog import Warehouse

# Reports that read only warehouse tables. Parameter names determine which tables are passed in.
REPORTS: dict[str, Callable[..., DataFrame]] = {
    "global_metrics": metrics.global_metrics,
    "global_metrics_net": partial(metrics.global_metrics, chargebacks="exclude"),
    "global_metrics_fanout": partial(metrics.global_metrics, chargebacks="fanout"),
    "global_metrics_in_dollars": partial(metrics.global_metrics, minor_digits=2),
    "validate_mart_days": metrics.validate_mart_days,
    "eligible_transactions": metrics.eligible_transactions,
    "eligibility_funnel": metrics.eligibility_funnel,
    "convert_to_dollars": conversion.convert_to_dollars,
    "convert_at_last_known_rate": conversion.convert_at_last_known_rate,
    "turnover_in_every_quote": conversion.turnover_in_every_quote,
    "default_rate_exposure": conversion.default_rate_exposure,
    "daily_rate_calendar": rates.daily_rate_calendar,
    "rate_consistency": rates.rate_consistency,
    "cross_rates_to_dollar": rates.cross_rates,
    "dashboard_rollup": dashboards.rollup,
    "dashboard_trends": dashboards.trends,
    "country_type_breakdown": dashboards.country_type_breakdown,
    "charged_back_operations": chargebacks.charged_back_operations,
    "chargeback_flags": chargebacks.chargeback_flags,
    "chargeback_restatements": chargebacks.chargeback_restatements,
    "chargeback_rates": chargebacks.chargeback_rates,
    "operation_current_status": lifecycle.current_status,
    "status_intervals": lifecycle.status_intervals,
    "status_transitions": lifecycle.status_transitions,
    "settlement_times": lifecycle.settlement_times,
    "open_operations_daily": lifecycle.open_operations_daily,
    "operation_history_faults": lifecycle.history_faults,
    "rolling_active_accounts": accounts.rolling_active_accounts,
    "account_retention": accounts.retention,
    "top_accounts": accounts.top_accounts,
    "account_running_totals": statements.running_totals,
    "account_velocity": statements.velocity,
    "repeated_payments": statements.repeated_payments,
    "approx_global_metrics": estimates.approximate_metrics,
    "account_sketch_rollup": estimates.roll_up_account_sketches,
    "approx_amount_quantiles": estimates.amount_quantiles,
    "heavy_accounts": estimates.heavy_accounts,
    "account_components": components.account_components,
    "account_communities": communities.account_communities,
    "account_rank": rank.account_rank,
    "trace_charged_back_funds": trails.trace_charged_back_funds,
    "unusual_payments": anomalies.unusual_payments,
}

# Each audit takes the source DataFrame, the staged DataFrame and their table spec.
SOURCE_AUDITS: dict[str, Callable[[DataFrame, DataFrame, TableSpec], DataFrame]] = {
    "rejections": lambda source, _, spec: audits.import_rejections(source, spec),
    "keys": audits.key_violations,
    "reconcile": audits.reconcile,
}

# Each audit takes the staged transactions and an incoming batch.
BATCH_AUDITS: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    "matches": audits.merge_match_audit,
    "changes": partial(audits.change_log, spec=TRANSACTIONS),
    "lateness": lambda _, batch: audits.late_rows(batch, TRANSACTIONS),
}


class Model(NamedTuple):
    """Pipeline steps for an operation-level model.

    ``prepare`` turns status rows into operations. ``train`` and ``score`` take those operations, a
    cutoff date and the model directory. ``train`` fits on data before the cutoff, and ``score``
    scores data from the cutoff onward.
    """

    prepare: Callable[[DataFrame], DataFrame]
    train: Callable[[DataFrame, date, str], None]
    score: Callable[[DataFrame, date, str], DataFrame]


MODELS = {
    "chargebacks": Model(
        risk.paid_operations, risk.train_chargeback_risk, risk.score_chargeback_risk
    ),
    "blocks": Model(
        risk.queued_operations, risk.train_block_risk, risk.score_block_risk
    ),
    "waits": Model(settlement.waits, settlement.train_waits, settlement.predict_waits),
}

# Each job factory takes a streaming DataFrame and the warehouse.
STREAMS: dict[str, Callable[[DataFrame, Warehouse], StreamJob]] = {
    "files": lambda df, wh: staging.load_files(df, wh.transactions),
    "batches": lambda df, wh: staging.upsert_batches(df, wh.transactions),
    "dedup": lambda df, wh: staging.deduplicate_stream(df, wh.transactions),
    "metrics": lambda df, wh: figures.live_metrics(df, wh.currencies.read_latest, wh),
    "rates": lambda df, wh: figures.revalue_totals(df, wh.transactions.read_latest, wh),
    "windows": figures.status_windows,
    "overdue": overdue.watch_deadlines,
    "refunds": refunds.match_refunds,
    "sessions": sessions.track_sessions,
}


def run_report(name: str, warehouse: Warehouse) -> DataFrame:
    """Run the named report from ``REPORTS`` against the warehouse tables."""
    report = REPORTS[name]
    readers = {
        "transactions": warehouse.transactions.read,
        "rates": warehouse.currencies.read,
        "mart": warehouse.mart.read,
        "sketches": lambda: sketches_table(warehouse).read(),
    }
    params = inspect.signature(report).parameters
    return report(
        **{table: read() for table, read in readers.items() if table in params}
    )


def build_stream_job(name: str, input_dir: str, warehouse: Warehouse) -> StreamJob:
    """Build a job from ``STREAMS`` that reads ``input_dir``: CSV for 'files', otherwise Parquet."""
    if name == "files":
        source = LandingFolder(warehouse.spark, TRANSACTIONS, input_dir)
    else:
        schemas = {
            "batches": TRANSACTIONS.batch_schema,
            "rates": CURRENCIES.batch_schema,
        }
        source = ParquetFeed(
            warehouse.spark, schemas.get(name, TRANSACTIONS.schema), input_dir
        )
    return STREAMS[name](source.stream(), warehouse)


def discover_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public ``(spark, data_dir, ...)`` functions in ``plans``, keyed by name."""
    plans_by_name = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            leading_params = list(inspect.signature(function).parameters)[:2]
            if leading_params == ["spark", "data_dir"] and not name.startswith("_"):
                plans_by_name[name] = function
    return plans_by_name
