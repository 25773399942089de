"""Detect onward trips, where a rider docks and soon takes another bike from the same station."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.clock import MICROS_PER_SECOND, epoch_micros
from spokewise.functions.measures import integer_divide
from spokewise.storage.scratch import materialize, temporary_scratch
from spokewise.storage.table import StoredTable
from spokewise.streaming.history import filter_history_by_keys
from spokewise.streaming.job import StreamJob, for_each_batch

_SECONDS_PER_DAY = 24 * 3600

# Partition by day modulo this value, so invalid durations cannot create unbounded partitions.
_DAY_BUCKETS = 1024

_MATCH_KEYS = ["slot", "bucket", "station", "user_day_code"]
_STATION_EVENTS_SCHEMA = (
    "record_id bigint, user_day_code string, docks boolean, station bigint, micros bigint, "
    "slot bigint, bucket bigint"
)
_PAIRS_SCHEMA = (
    "first_record bigint, next_record bigint, gap_seconds bigint, bucket bigint"
)


def onward_trips(
    feed: DataFrame, output: str, max_wait_seconds: int = 600
) -> StreamJob:
    """Find record pairs where the second trip continues the first, with the wait in seconds.

    All versions of a record are matched, and the minimum wait is kept. Events are binned into time
    slots of `max_wait_seconds`, so a docking is only compared with departures in the same or next
    slot. This limits skew, even for a placeholder rider code at the busiest station. Each batch
    reads history only for its riders, stations and slots, and appends only pairs involving its rows.
    """
    spark = feed.sparkSession
    events_table = StoredTable(
        spark, f"{output}/onward_visits", _STATION_EVENTS_SCHEMA, "bucket"
    )
    pairs_table = StoredTable(spark, f"{output}/onward_pairs", _PAIRS_SCHEMA, "bucket")

    def process_batch(batch: DataFrame) -> None:
        history = filter_history_by_keys(events_table, batch, _MATCH_KEYS).withColumn(
            "is_new", F.lit(False)
        )
        combined = history.unionByName(batch.withColumn("is_new", F.lit(True)))
        with temporary_scratch():
            pairs_table.append(_find_new_pairs(combined.distinct(), max_wait_seconds))
        events_table.append(batch.distinct())

    def read_shortest_waits() -> DataFrame:
        by_pair = pairs_table.read().groupBy("first_record", "next_record")
        return by_pair.agg(F.min("gap_seconds").alias("gap_seconds"))

    writer = for_each_batch(
        _explode_station_events(feed, max_wait_seconds), pairs_table.path, process_batch
    )
    return StreamJob([writer], read_shortest_waits)


def _explode_station_events(feed: DataFrame, max_wait_seconds: int) -> DataFrame:
    """Emit each message's departure in its own slot, and its docking in its own and next slot."""
    departure_micros = epoch_micros(F.col("departed_at"))
    duration = F.col("travel_seconds")
    end_micros = F.try_add(
        departure_micros, F.try_multiply(duration, F.lit(MICROS_PER_SECOND))
    )
    docking_micros = F.when(duration > 0, end_micros)

    def build_event(
        is_docking: bool, station_column: str, micros: Column, slot_offset: int
    ) -> Column:
        slot = integer_divide(micros, max_wait_seconds * MICROS_PER_SECOND)
        return F.struct(
            F.lit(is_docking).alias("docks"),
            F.col(station_column).alias("station"),
            micros.alias("micros"),
            (slot + slot_offset).alias("slot"),
        )

    event_array = F.array(
        build_event(False, "start_station", departure_micros, 0),
        build_event(True, "end_station", docking_micros, 0),
        build_event(True, "end_station", docking_micros, 1),
    )
    events = feed.select("record_id", "user_day_code", F.inline(event_array)).dropna()
    day = F.floor(F.col("slot") * max_wait_seconds / _SECONDS_PER_DAY)
    return events.withColumn("bucket", F.pmod(day, F.lit(_DAY_BUCKETS)))


def _find_new_pairs(events: DataFrame, max_wait_seconds: int) -> DataFrame:
    """Find new pairs by matching timestamps in one pass over `events`, then joining their records.

    Two records are only compared if the wait is within range, however many share a timestamp.
    """
    matched = materialize(
        _match_event_times(events, max_wait_seconds * MICROS_PER_SECOND)
    )
    dockings = matched.filter("docks").select(
        *_MATCH_KEYS,
        F.col("last_instant").alias("instant"),
        F.col("micros").alias("docked"),
        F.col("record_id").alias("first_record"),
        F.col("is_new").alias("first_is_new"),
    )
    departures = matched.filter("NOT docks AND first_instant <= last_instant").select(
        *_MATCH_KEYS,
        F.explode(F.sequence("first_instant", "last_instant")).alias("instant"),
        F.col("micros").alias("departed"),
        F.col("record_id").alias("next_record"),
        F.col("is_new").alias("next_is_new"),
    )
    wait_micros = F.col("departed") - F.col("docked")
    # Force a sort-merge join: Spark's broadcast size estimate ignores the rows added by `explode`.
    return (
        dockings.join(departures.hint("merge"), [*_MATCH_KEYS, "instant"])
        .filter("first_record <> next_record AND (first_is_new OR next_is_new)")
        .groupBy("bucket", "first_record", "next_record")
        .agg(F.floor(F.min(wait_micros) / MICROS_PER_SECOND).alias("gap_seconds"))
    )


def _match_event_times(events: DataFrame, max_wait_micros: int) -> DataFrame:
    """Drop events too early or too late to match within their key, and rank the docking times.

    Docking timestamps are dense-ranked per match key. A departure can continue the dockings ranked
    from its `first_instant` to its `last_instant`; a docking's `last_instant` is its own rank.
    """
    ordered_window = Window.partitionBy(*_MATCH_KEYS).orderBy("micros")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    is_docking = F.col("docks")
    micros = F.col("micros")
    docking_micros = F.when(is_docking, micros)
    departure_micros = F.when(~is_docking, micros)
    first_docking = F.min(docking_micros).over(full_window)
    last_docking = F.max(docking_micros).over(full_window)
    first_departure = F.min(departure_micros).over(full_window)
    last_departure = F.max(departure_micros).over(full_window)

    # Always subtract the wait: adding it to an end time from an invalid duration could overflow.
    docking_in_range = micros.between(first_departure - max_wait_micros, last_departure)
    departure_in_range = (first_docking <= micros) & (
        micros - max_wait_micros <= last_docking
    )
    candidates = events.select(
        "*",
        F.when(is_docking, docking_in_range)
        .otherwise(departure_in_range)
        .alias("in_reach"),
        (
            is_docking
            & ~docking_micros.eqNullSafe(F.max(docking_micros).over(preceding_window))
        ).alias("opens_instant"),
    ).filter("in_reach")

    def count_docking_times_until(offset: int) -> Column:
        cumulative_window = ordered_window.rangeBetween(
            Window.unboundedPreceding, offset
        )
        return F.count_if("opens_instant").over(cumulative_window)

    return candidates.select(
        *events.columns,
        (count_docking_times_until(-max_wait_micros - 1) + 1).alias("first_instant"),
        count_docking_times_until(0).alias("last_instant"),
    )
