"""Monitor the delay between the end of a trip and the receipt of its feed message."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.clock import extract_date, seconds_between
from spokewise.sources.tables import SCHEMAS
from spokewise.storage.table import StoredTable
from spokewise.streaming.job import (
    StreamJob,
    append_to_parquet,
    for_each_batch,
    with_few_state_partitions,
)

_DELAYS_SCHEMA = (
    "received_date date, status string, messages bigint, max_delay_seconds bigint"
)


def late_messages(
    feed: DataFrame, output: str, late_after_seconds: int = 3600
) -> StreamJob:
    """Compute the message count and maximum delay per received date and status.

    Late and unusable messages are also quarantined in full; see `read_quarantined_messages`.
    """
    spark = feed.sparkSession
    table = StoredTable(spark, f"{output}/delays", _DELAYS_SCHEMA)
    classified = with_delay(feed, late_after_seconds)
    daily_stats = classified.groupBy(
        extract_date(F.col("received_at")).alias("received_date"), "status"
    ).agg(
        F.count("*").alias("messages"),
        F.max("delay_seconds").alias("max_delay_seconds"),
    )
    writers = [
        for_each_batch(
            with_few_state_partitions(daily_stats),
            table.path,
            table.replace,
            "complete",
        ),
        append_to_parquet(
            classified.filter(F.col("status").isin("late", "unusable")),
            f"{output}/set_aside",
        ),
    ]
    return StreamJob(writers, table.read)


def read_quarantined_messages(spark: SparkSession, output: str) -> DataFrame:
    """Read the messages that `late_messages` quarantined under `output`."""
    schema = f"{SCHEMAS['trip_feed']}, delay_seconds bigint, status string"
    return spark.read.schema(schema).parquet(f"{output}/set_aside")


def with_delay(messages: DataFrame, late_after_seconds: int) -> DataFrame:
    """Add `delay_seconds` (trip end to message receipt, rounded down) and `status` columns.

    The status is 'unusable' if the end time is unknown, otherwise 'early', 'on_time' or 'late'.
    """
    delay = seconds_between(F.col("departed_at"), F.col("received_at")) - F.col(
        "travel_seconds"
    )
    status = (
        F.when(delay.isNull(), "unusable")
        .when(delay < 0, "early")
        .when(delay > late_after_seconds, "late")
        .otherwise("on_time")
    )
    delay_seconds = F.floor(delay).try_cast("bigint")
    return messages.withColumns({"delay_seconds": delay_seconds, "status": status})
