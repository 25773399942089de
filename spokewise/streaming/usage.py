"""Running trip counts and mean durations. As in the report, messages are not deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.domains import RIDER_GROUP_KEYS
from spokewise.functions.clock import extract_date
from spokewise.functions.codes import explode_dimension_codes
from spokewise.operators.counts import count_trips
from spokewise.storage.table import StoredTable
from spokewise.streaming.job import StreamJob, for_each_batch, with_few_state_partitions

_TOTALS_SCHEMA = (
    "dimension string, code int, trips bigint, mean_seconds double, mean_minutes double"
)
_WINDOWS_SCHEMA = "window_start timestamp_ntz, user_type int, trips bigint, mean_seconds double, month date"


def usage_totals(feed: DataFrame, output: str) -> StreamJob:
    """Compute the trip count and mean duration per age range and per user type."""
    spark = feed.sparkSession
    table = StoredTable(spark, f"{output}/usage_totals", _TOTALS_SCHEMA)
    valid_trips = feed.dropna(subset=[*RIDER_GROUP_KEYS, "travel_seconds"])
    exploded = valid_trips.select(
        explode_dimension_codes(RIDER_GROUP_KEYS), "travel_seconds"
    )
    mean_seconds = F.avg("travel_seconds")
    totals = count_trips(
        exploded,
        "dimension",
        "code",
        mean_seconds=mean_seconds,
        mean_minutes=mean_seconds / 60,
    )
    writer = for_each_batch(
        with_few_state_partitions(totals), table.path, table.replace, "complete"
    )
    return StreamJob([writer], table.read)


def sliding_duration(
    feed: DataFrame, output: str, length: str = "60 minutes", every: str = "15 minutes"
) -> StreamJob:
    """Compute the trip count and mean duration per user type in sliding departure-time windows."""
    spark = feed.sparkSession
    table = StoredTable(spark, f"{output}/sliding_duration", _WINDOWS_SCHEMA, "month")
    valid_trips = feed.dropna(subset=["departed_at", "user_type", "travel_seconds"])
    window = F.window("departed_at", length, every)
    counts = count_trips(
        valid_trips, window, "user_type", mean_seconds=F.avg("travel_seconds")
    )
    window_start = F.col("window.start")
    window_stats = counts.withColumns(
        {
            "window_start": window_start,
            "month": F.trunc(extract_date(window_start), "month"),
        }
    )

    def get_latest_stats(versions: DataFrame) -> DataFrame:
        return versions.groupBy("month", "window_start", "user_type").agg(
            F.max("trips").alias("trips"),
            F.max_by("mean_seconds", "trips").alias("mean_seconds"),
        )

    def process_batch(updates: DataFrame) -> None:
        table.merge(updates, get_latest_stats)

    writer = for_each_batch(
        with_few_state_partitions(window_stats.drop("window")),
        table.path,
        process_batch,
        "update",
    )
    return StreamJob([writer], lambda: table.read().drop("month"))
