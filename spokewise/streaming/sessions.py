"""Sessionize each rider's trips by the gap between departures."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.clock import (
    MICROS_PER_SECOND,
    extract_date,
    epoch_micros,
    interval_seconds,
)
from spokewise.operators.counts import roll_up_counts, count_trips
from spokewise.storage.table import StoredTable
from spokewise.streaming.history import filter_history_by_keys
from spokewise.streaming.job import StreamJob, for_each_batch

_SLOT_KEYS = ("slot", "day", "user_day_code")
_DEPARTURES_SCHEMA = "record_id bigint, user_day_code string, departed_at timestamp_ntz, slot bigint, day date"
_SPANS_SCHEMA = (
    "user_day_code string, first_departure timestamp_ntz, last_departure timestamp_ntz, "
    "trips bigint, slot bigint, day date"
)


def rider_sessions(feed: DataFrame, output: str, gap_seconds: int = 1800) -> StreamJob:
    """Produce one row per session, splitting where departures are more than `gap_seconds` apart.

    Departures in the same time slot of `gap_seconds` always share a session, so each batch only
    appends the updated span for each affected rider and slot. Spans are merged into sessions on
    read, so a late trip can extend a session or merge two. Even a placeholder rider code has only
    a few dozen spans per day.
    """
    spark = feed.sparkSession
    departures_table = StoredTable(
        spark, f"{output}/session_departures", _DEPARTURES_SCHEMA, "day"
    )
    spans_table = StoredTable(spark, f"{output}/session_spans", _SPANS_SCHEMA, "day")
    departed_at = F.col("departed_at")
    slot = F.floor(epoch_micros(departed_at) / (gap_seconds * MICROS_PER_SECOND))
    valid_trips = feed.select("record_id", "user_day_code", departed_at).dropna()
    slotted_trips = valid_trips.withColumns(
        {"slot": slot, "day": extract_date(departed_at)}
    )

    def process_batch(batch: DataFrame) -> None:
        trips = (
            filter_history_by_keys(departures_table, batch, _SLOT_KEYS)
            .unionByName(batch)
            .distinct()
        )
        span_bounds = {
            "first_departure": F.min(departed_at),
            "last_departure": F.max(departed_at),
        }
        spans_table.append(
            count_trips(trips, *_SLOT_KEYS, **span_bounds), _latest_spans
        )
        departures_table.append(batch.distinct())

    def read_sessions() -> DataFrame:
        daily_sessions = _merge_spans(
            _latest_spans(spans_table.read()), ["day", "user_day_code"], gap_seconds
        )
        sessions = _merge_across_midnight(daily_sessions, gap_seconds)
        return sessions.select(
            "user_day_code", "first_departure", "last_departure", "trips"
        )

    return StreamJob(
        [for_each_batch(slotted_trips, spans_table.path, process_batch)], read_sessions
    )


def _latest_spans(spans: DataFrame) -> DataFrame:
    """Return the latest span per rider and slot. Spans only grow, so the widest is the latest."""
    return spans.groupBy(*_SLOT_KEYS).agg(
        F.min("first_departure").alias("first_departure"),
        F.max("last_departure").alias("last_departure"),
        F.max("trips").alias("trips"),
    )


def _merge_across_midnight(daily_sessions: DataFrame, gap_seconds: int) -> DataFrame:
    gap = interval_seconds(gap_seconds)
    near_midnight = extract_date(F.col("first_departure") - gap) != extract_date(
        F.col("last_departure") + gap
    )
    merged = _merge_spans(
        daily_sessions.filter(near_midnight), ["user_day_code"], gap_seconds
    )
    return daily_sessions.filter(~near_midnight).drop("day").unionByName(merged)


def _merge_spans(spans: DataFrame, keys: list[str], gap_seconds: int) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("first_departure")
    is_new_session = F.col("first_departure") > F.lag("last_departure").over(
        window
    ) + interval_seconds(gap_seconds)
    flagged_spans = spans.withColumn("opens", is_new_session)
    sessionized = flagged_spans.withColumn("session", F.count_if("opens").over(window))
    session_start = F.min("first_departure")
    session_end = F.max("last_departure")
    sessions = roll_up_counts(
        sessionized,
        *keys,
        "session",
        first_departure=session_start,
        last_departure=session_end,
    )
    return sessions.drop("session")
