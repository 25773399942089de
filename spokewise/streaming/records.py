"""Streaming jobs that use each record's latest message and retract superseded versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.domains import ROUTE_KEYS
from spokewise.operators.stations import aggregate_station_traffic
from spokewise.sources.feed import current_versions
from spokewise.sources.tables import SCHEMAS
from spokewise.storage.table import StoredTable
from spokewise.streaming.history import filter_history_by_keys
from spokewise.streaming.job import StreamJob, for_each_batch, for_each_numbered_batch

# Bucket by ranges of 16 million IDs. Producers assign increasing IDs, so a batch touches few
# buckets, whereas hash bucketing would scan them all. Other ID patterns work but are slower.
_ID_RANGE_BITS = 24
_BUCKETS = 4096

_TRIPS_SCHEMA = f"{SCHEMAS['trip_feed']}, bucket bigint"
_ENDPOINTS_SCHEMA = (
    "record_id bigint, message_id bigint, received_at timestamp_ntz, "
    "start_station bigint, end_station bigint, bucket bigint"
)
_BALANCES_SCHEMA = (
    "station bigint, departures bigint, arrivals bigint, last_batch bigint"
)
_COUNT_COLUMNS = ("departures", "arrivals")


def upsert_trips(feed: DataFrame, output: str) -> StreamJob:
    """Upsert trips by `record_id`, keeping the latest message, including its null values.

    Each batch only appends its own latest messages. Superseded versions are filtered out on read
    and permanently removed during compaction.
    """
    table = StoredTable(
        feed.sparkSession, f"{output}/trip_versions", _TRIPS_SCHEMA, "bucket"
    )

    def process_batch(batch: DataFrame) -> None:
        table.append(current_versions(batch), current_versions)

    writer = for_each_batch(_with_bucket(feed), table.path, process_batch)
    return StreamJob([writer], lambda: current_versions(table.read()).drop("bucket"))


def station_balance(feed: DataFrame, output: str) -> StreamJob:
    """Track each station's departures, arrivals and `net` gain of bikes.

    Each batch retracts the counts from its records' previous versions and adds those from the
    latest versions. The balances store the last applied batch ID to make replays idempotent.
    """
    spark = feed.sparkSession
    records_table = StoredTable(
        spark, f"{output}/balance_records", _ENDPOINTS_SCHEMA, "bucket"
    )
    balances_table = StoredTable(spark, f"{output}/balances", _BALANCES_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        balances = balances_table.read()
        if balances.filter(F.col("last_batch") == batch_id).isEmpty():
            history = filter_history_by_keys(records_table, batch, ["record_id"])
            combined = balances.drop("last_batch").unionByName(
                _compute_balance_deltas(history, batch)
            )
            totals = combined.groupBy("station").agg(
                *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
            )
            active_stations = totals.filter(F.greatest(*_COUNT_COLUMNS) > 0)
            balances_table.replace(
                active_stations.withColumn("last_batch", F.lit(batch_id).cast("bigint"))
            )
        # Write the records last: they must not include a batch until the balances do.
        records_table.append(current_versions(batch), current_versions)

    def read_balances() -> DataFrame:
        net = F.col("arrivals") - F.col("departures")
        return balances_table.read().select(
            "station", *_COUNT_COLUMNS, net.alias("net")
        )

    endpoints = _with_bucket(
        feed.select("record_id", "message_id", "received_at", *ROUTE_KEYS)
    )
    return StreamJob(
        [for_each_numbered_batch(endpoints, balances_table.path, process_batch)],
        read_balances,
    )


def _compute_balance_deltas(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Return station counts after applying `batch`, unioned with the negated previous counts."""
    previous = current_versions(history)
    retractions = aggregate_station_traffic(previous).withColumns(
        {name: -F.col(name) for name in _COUNT_COLUMNS}
    )
    return aggregate_station_traffic(
        current_versions(previous.unionByName(batch))
    ).unionByName(retractions)


def _with_bucket(messages: DataFrame) -> DataFrame:
    bucket = F.pmod(F.shiftright("record_id", _ID_RANGE_BITS), F.lit(_BUCKETS))
    return messages.filter(F.col("record_id").isNotNull()).withColumn("bucket", bucket)
