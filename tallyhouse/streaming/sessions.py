"""Sessionize each sender's requests using an inactivity gap."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import (
    SECONDS_PER_DAY,
    day_of,
    day_start,
    add_seconds,
    seconds_between,
)
from tallyhouse.functions.payments import RECEIVER_COLUMN, SENDER_COLUMN, has_status
from tallyhouse.operators.days import collect_distinct_days, filter_by_days
from tallyhouse.operators.ordered import (
    OrderedGroups,
    next_row,
    running_max,
    running_sum,
)
from tallyhouse.operators.skew import (
    HotKeys,
    is_broadcastable,
    broadcast_or_salted_join,
)
from tallyhouse.scratch import ScratchSpace
from tallyhouse.streaming.job import StreamJob, drop_null_keys
from tallyhouse.warehouse.catalog import Warehouse
from tallyhouse.warehouse.journals import KeyedJournal
from tallyhouse.warehouse.table import DayPartitionedTable

_SESSION_KEY = [SENDER_COLUMN, "session"]
_SESSION_BOUNDS_COLUMNS = [SENDER_COLUMN, "session_start", "session_end"]


def sessions_table(warehouse: Warehouse) -> DayPartitionedTable:
    """Return the sessions table, partitioned by session end date.

    The ``delivery`` column identifies the last micro-batch merged into each session.
    """
    return warehouse.derived_table(
        "sessions",
        "session_end",
        f"{SENDER_COLUMN} bigint, session_start timestamp_ntz, session_end timestamp_ntz,"
        " requests bigint, receivers bigint, delivery string",
    )


def read_sessions(warehouse: Warehouse) -> DataFrame:
    """Return the sessions built from the events processed so far."""
    return sessions_table(warehouse).read().drop("day", "delivery")


def sessionize(requests_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Return one row per session: a sender's consecutive requests at most ``gap_seconds`` apart."""
    return (
        _assign_session_ids(
            _requests_to_spans(requests_df), gap_seconds, "operation_id"
        )
        .aggregate(
            ["session"],
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.count("*").alias("requests"),
            F.count_distinct(RECEIVER_COLUMN).alias("receivers"),
        )
        .drop("session")
    )


def track_sessions(
    feed: DataFrame, warehouse: Warehouse, gap_seconds: int = 1800
) -> StreamJob:
    """Incrementally sessionize the feed's queued rows. A late request may merge two sessions.

    New requests are merged with the stored aggregates of nearby sessions, without rereading earlier
    requests. Distinct counts are not additive, so new requests are checked against a journal that
    records one occurrence of each receiver per session. Only the partitions for the old and new end
    dates of changed sessions are rewritten. The feed must not contain duplicate status rows.
    """
    table = sessions_table(warehouse)
    receiver_journal = warehouse.keyed_journal(
        "sessions_sightings",
        [SENDER_COLUMN, RECEIVER_COLUMN],
        f"{SENDER_COLUMN} bigint, {RECEIVER_COLUMN} bigint, seen_dt timestamp_ntz",
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        batch_days = collect_distinct_days(batch_df, "transaction_dt")
        if not batch_days:
            return
        senders_df = batch_df.select(SENDER_COLUMN).distinct()
        candidates_df = _get_candidate_sessions(table, batch_days, gap_seconds).join(
            senders_df, SENDER_COLUMN, "left_semi"
        )
        spans_df = _preaggregate_by_slot(
            _requests_to_spans(batch_df), gap_seconds
        ).unionByName(candidates_df, allowMissingColumns=True)
        # A sender has at most one span per slot, so only a batch covering many days can cause skew.
        hot_keys = HotKeys.find(
            batch_df,
            [SENDER_COLUMN],
            len(batch_days) * (SECONDS_PER_DAY // (gap_seconds + 1) + 2),
        )
        with ScratchSpace(warehouse.spark) as scratch:
            sessionized_spans = _assign_session_ids(
                spans_df, gap_seconds, "slot", hot_keys
            )
            changed_spans_df = scratch.keep(
                _drop_unchanged_sessions(sessionized_spans.rows(), gap_seconds)
            )
            updated_sessions_df, metrics = scratch.keep_and_measure(
                _aggregate_updated_sessions(changed_spans_df, batch_id),
                days=F.sum(F.size(_get_session_days())),
            )
            receivers_df = _flag_new_receivers(
                batch_df,
                updated_sessions_df,
                metrics["days"],
                receiver_journal,
                batch_id,
                scratch,
            )
            receiver_journal.add(receivers_df.where("is_new"), batch_id)

            upserts_df = _with_receiver_counts(
                updated_sessions_df, receivers_df
            ).withColumn("delivery", F.lit(batch_id))
            existing_df = changed_spans_df.dropna(subset="delivery")
            superseded_df = existing_df.join(
                updated_sessions_df.where(F.col("stored_parts") > 0),
                _SESSION_KEY,
                "left_semi",
            )
            end_times_df = existing_df.select("session_end").union(
                updated_sessions_df.select("session_end")
            )
            affected_days = collect_distinct_days(end_times_df, "session_end")
            unchanged_df = table.read_days(affected_days).join(
                superseded_df, _SESSION_BOUNDS_COLUMNS, "left_anti"
            )
            table.replace(
                affected_days, upserts_df.unionByName(unchanged_df.drop("day"))
            )

    requests_df = drop_null_keys(feed).where(
        has_status("queued") & (F.col(SENDER_COLUMN) > 0)
    )
    required_columns = "operation_id", "transaction_dt", SENDER_COLUMN, RECEIVER_COLUMN
    return StreamJob(
        requests_df.select(*required_columns), process_batch, [receiver_journal]
    )


def _requests_to_spans(requests_df: DataFrame) -> DataFrame:
    """Convert each request to a single-request session span."""
    bounds = "transaction_dt AS session_start", "transaction_dt AS session_end"
    return requests_df.selectExpr(
        "operation_id", SENDER_COLUMN, RECEIVER_COLUMN, *bounds, "1L AS requests"
    )


def _preaggregate_by_slot(spans_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Aggregate each sender's requests into time slots too short to contain a session gap.

    Partial aggregation runs before the shuffle, so a sender's span count is bounded by the number
    of slots, regardless of request volume.
    """
    slot = F.floor(
        seconds_between(day_start(date.min), "session_start") / (gap_seconds + 1)
    )
    return spans_df.groupBy(SENDER_COLUMN, slot.alias("slot")).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("requests").alias("requests"),
    )


def _assign_session_ids(
    spans_df: DataFrame,
    gap_seconds: int,
    tiebreak_column: str,
    hot_keys: HotKeys | None = None,
) -> OrderedGroups:
    """Assign ``session`` IDs per sender, starting a new one when a gap exceeds ``gap_seconds``."""
    is_same_session = seconds_between("reached", "session_start") <= gap_seconds
    return (
        OrderedGroups.of(
            spans_df,
            [SENDER_COLUMN],
            ["session_start", "session_end", tiebreak_column],
            hot_keys,
        )
        .measure(
            reached=running_max("session_end", include_current=False),
            following=next_row("session_start"),
        )
        .measure(session=running_sum(F.when(is_same_session, 0).otherwise(1)))
    )


def _drop_unchanged_sessions(sessionized_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Drop stored sessions that have no neighboring span within ``gap_seconds``."""
    nearest_gap = F.least(
        seconds_between("reached", "session_start"),
        seconds_between("session_end", "following.session_start"),
    )
    changed_spans_df = sessionized_df.where(
        F.col("delivery").isNull() | (nearest_gap <= gap_seconds)
    )
    return changed_spans_df.drop("slot", "reached", "following")


def _get_session_days(margin_seconds: int = 0) -> Column:
    """Return the dates a session covers when padded by ``margin_seconds`` at both ends."""
    start_day = day_of(add_seconds("session_start", -margin_seconds))
    end_day = day_of(add_seconds("session_end", margin_seconds))
    return F.sequence(start_day, end_day)


def _get_candidate_sessions(
    table: DayPartitionedTable, days: Sequence[date], gap_seconds: int
) -> DataFrame:
    """Return the stored sessions that a request on one of ``days`` could be merged into."""
    lookback = min(
        timedelta(days=gap_seconds // SECONDS_PER_DAY + 1), min(days) - date.min
    )
    overlaps_days = F.exists(
        _get_session_days(gap_seconds), lambda day: day.isin(*days)
    )
    return (
        table.read()
        .where((F.col("day") >= min(days) - lookback) & overlaps_days)
        .drop("day")
    )


def _aggregate_updated_sessions(spans_df: DataFrame, batch_id: str) -> DataFrame:
    """Aggregate spans into sessions, keeping only the sessions with new requests.

    ``stored_parts`` counts the stored sessions merged into each result. ``applied`` holds the
    counts written by an earlier attempt at this micro-batch, if any.
    """
    applied_counts = F.when(
        F.col("delivery") == batch_id, F.struct("requests", "receivers")
    )
    merged_df = spans_df.groupBy(*_SESSION_KEY).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("requests").alias("requests"),
        F.zeroifnull(F.sum("receivers")).alias("receivers"),
        F.count("delivery").alias("stored_parts"),
        F.count("*").alias("parts"),
        F.max(applied_counts).alias("applied"),
    )
    return merged_df.where(F.col("parts") > F.col("stored_parts"))


def _flag_new_receivers(
    requests_df: DataFrame,
    updated_sessions_df: DataFrame,
    session_day_count: int,
    receiver_journal: KeyedJournal,
    batch_id: str,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the batch's receivers per updated session, flagged ``is_new`` if not yet seen in it.

    When stored sessions are merged, their receivers may overlap, so all of them are returned.
    Existing receivers of other sessions may also be included. ``session_day_count`` is the sum of
    the number of days covered by each session in ``updated_sessions_df``.
    """
    is_extended = F.col("stored_parts") == 1
    is_merged = F.col("stored_parts") > 1
    session_day = F.explode(_get_session_days())
    session_days_df = updated_sessions_df.select(
        *_SESSION_BOUNDS_COLUMNS, "session", "stored_parts", session_day.alias("day")
    )
    events_df = requests_df.dropna(subset=RECEIVER_COLUMN).withColumnRenamed(
        "transaction_dt", "seen_dt"
    )
    batch_receivers_df, row_count = scratch.keep_and_count(
        _match_events_to_sessions(events_df, session_days_df, session_day_count)
    )
    lookup_df = batch_receivers_df.where(is_extended)
    merged_session_days = collect_distinct_days(session_days_df.where(is_merged), "day")
    history_df = receiver_journal.before(batch_id)
    in_lookup_buckets = receiver_journal.beside(lookup_df)
    recount_df = filter_by_days(
        history_df.where(~in_lookup_buckets), "seen_dt", merged_session_days
    )
    prior_events_df = history_df.where(in_lookup_buckets).union(recount_df)
    known_receivers_df = _match_events_to_sessions(
        prior_events_df,
        session_days_df.where(is_extended | is_merged),
        session_day_count,
    )
    # For sessions that are only extended, filter to this batch's receivers before the shuffle.
    # Skip this if they are too large to broadcast, since the filter would need its own shuffle.
    if is_broadcastable(batch_receivers_df, row_count):
        lookup_keys_df = lookup_df.select(
            SENDER_COLUMN, RECEIVER_COLUMN, F.lit(True).alias("wanted")
        ).distinct()
        flagged_df = broadcast_or_salted_join(
            known_receivers_df,
            lookup_keys_df,
            [SENDER_COLUMN, RECEIVER_COLUMN],
            "left",
            row_count,
        )
        known_receivers_df = flagged_df.where(F.col("wanted") | is_merged).drop(
            "wanted"
        )
    return scratch.keep(
        batch_receivers_df.withColumn("is_new", F.lit(True))
        .unionByName(known_receivers_df.withColumn("is_new", F.lit(False)))
        .groupBy(*_SESSION_KEY, RECEIVER_COLUMN)
        .agg(F.min("seen_dt").alias("seen_dt"), F.bool_and("is_new").alias("is_new"))
    )


def _match_events_to_sessions(
    events_df: DataFrame, session_days_df: DataFrame, max_rows: int
) -> DataFrame:
    """Join receiver events to the sessions whose time range contains them.

    ``max_rows`` is an upper bound on the row count of ``session_days_df``.
    """
    dated_events_df = events_df.withColumn("day", day_of("seen_dt"))
    is_within_session = F.col("seen_dt").between(
        F.col("session_start"), F.col("session_end")
    )
    matched_df = broadcast_or_salted_join(
        dated_events_df, session_days_df, [SENDER_COLUMN, "day"], "inner", max_rows
    ).where(is_within_session)
    return matched_df.select(*_SESSION_KEY, RECEIVER_COLUMN, "seen_dt", "stored_parts")


def _with_receiver_counts(
    updated_sessions_df: DataFrame, receivers_df: DataFrame
) -> DataFrame:
    """Return the updated sessions with their final request and distinct receiver counts."""
    counts_df = receivers_df.groupBy(*_SESSION_KEY).agg(
        F.count("*").alias("listed"), F.count_if("is_new").alias("new")
    )
    incremented_count = F.col("receivers") + F.zeroifnull("new")
    distinct_count = F.when(
        F.col("stored_parts") > 1, F.zeroifnull("listed")
    ).otherwise(incremented_count)
    return updated_sessions_df.join(counts_df, _SESSION_KEY, "left").select(
        *_SESSION_BOUNDS_COLUMNS,
        F.coalesce("applied.requests", "requests").alias("requests"),
        F.coalesce("applied.receivers", distinct_count).alias("receivers"),
    )
