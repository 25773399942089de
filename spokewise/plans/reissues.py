"""Handle reissued files. Each version is a full snapshot of one file as of `issued_at`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.domains import TRIP_COLUMNS, TRIP_SCHEMA
from spokewise.sources.folder import filter_input_lines
from spokewise.sources.records import parse_trips
from spokewise.storage.scratch import materialize
from spokewise.storage.table import StoredTable

_TRIPS_SCHEMA = f"file_path string, {TRIP_SCHEMA}, bucket int"
_FILE_REGISTRY_SCHEMA = "file_path string, issued_at timestamp_ntz"
_FILE_VERSION_KEYS = ["file_path", "issued_at"]
_FILE_BUCKETS = 4096


class VersionedTripsTable:
    """A stored trip table that holds the latest version of every file.

    Trips are partitioned by a hash of their file path, so applying a version rewrites only that
    bucket. A registry tracks each file's `issued_at`, even if it has no trips left, so updates are
    idempotent and can be applied out of order.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._trips = StoredTable(
            spark, f"{output}/issued_trips", _TRIPS_SCHEMA, "bucket"
        )
        self._register = StoredTable(
            spark, f"{output}/issue_times", _FILE_REGISTRY_SCHEMA
        )

    def read(self) -> DataFrame:
        """Return `file_path` and the trip columns of every current trip."""
        return self._trips.read().drop("bucket")

    def load_originals(self, lines: DataFrame) -> None:
        """Load the original files with a minimal timestamp, so any reissue supersedes them."""
        self.apply(
            lines.withColumn("issued_at", F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'"))
        )

    def apply(self, versioned_lines: DataFrame) -> None:
        """Replace the trips of each file that has a newer version in `versioned_lines`."""
        registry = self._register.read()
        new_versions = materialize(
            latest_file_versions(versioned_lines)
            .join(registry.withColumnRenamed("issued_at", "held"), "file_path", "left")
            .filter(F.col("held").isNull() | (F.col("issued_at") > F.col("held")))
            .drop("held")
        )
        affected_partitions = self._trips.partitions_of(_with_bucket(new_versions))
        if not affected_partitions:
            return
        unchanged = self._trips.read(affected_partitions).join(
            new_versions, "file_path", "left_anti"
        )
        new_trips = _with_bucket(
            parse_trips(
                versioned_lines.join(new_versions, _FILE_VERSION_KEYS, "left_semi")
            )
        )
        # Update the registry last: if the run stops between writes, the next reapplies the versions.
        self._trips.replace(
            unchanged.unionByName(new_trips.select(unchanged.columns)),
            affected_partitions,
        )
        self._register.replace(latest_file_versions(registry.unionByName(new_versions)))


def latest_file_versions(versions: DataFrame) -> DataFrame:
    """Return the latest `issued_at` of each file that passes the input filter."""
    return (
        filter_input_lines(versions)
        .groupBy("file_path")
        .agg(F.max("issued_at").alias("issued_at"))
    )


def reissue_changes(originals: DataFrame, reissues: DataFrame) -> DataFrame:
    """Count the trips `kept`, `removed` and `added` by each file's latest version.

    Trips are compared by their decoded values, counting duplicates, so formatting and line order
    don't matter. Files that were not reissued are not decoded.
    """
    latest_versions = materialize(latest_file_versions(reissues))

    def parse_and_tag(
        lines: DataFrame, join_keys: list[str], is_new: bool
    ) -> DataFrame:
        trips = parse_trips(
            lines.join(latest_versions, join_keys, "left_semi").select(
                "file_path", "raw_line"
            )
        )
        return trips.withColumn("is_new", F.lit(is_new))

    combined = parse_and_tag(originals, ["file_path"], False).unionByName(
        parse_and_tag(reissues, _FILE_VERSION_KEYS, True)
    )
    counts = combined.groupBy("file_path", *TRIP_COLUMNS).agg(
        F.count_if(~F.col("is_new")).alias("before"),
        F.count_if("is_new").alias("after"),
    )
    unchanged_count = F.least("before", "after")
    changes = counts.groupBy("file_path").agg(
        F.sum(unchanged_count).alias("kept"),
        F.sum(F.col("before") - unchanged_count).alias("removed"),
        F.sum(F.col("after") - unchanged_count).alias("added"),
    )
    return (
        latest_versions.select("file_path").join(changes, "file_path", "left").fillna(0)
    )


def _with_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("bucket", F.pmod(F.hash("file_path"), F.lit(_FILE_BUCKETS)))
