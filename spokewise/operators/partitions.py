"""Shuffle partition sizing for high-cardinality aggregations."""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession

# On-disk input bytes per task. In-memory aggregation of trips takes about 40x their Parquet size.
_MIN_TASK_BYTES = 2**20
_MAX_TASK_BYTES = 16 * 2**20

# Trips take about 15x their on-disk size in a shuffle buffer, so aggregating this fraction of a
# file split still uses less memory than buffering the whole split.
_SPLIT_FRACTION = 1 / 4

# Spark reports Long.MaxValue for a source whose size it cannot estimate.
_UNKNOWN_BYTES = 2**63 - 1


def repartition_by_size(
    df: DataFrame, *keys: Column | str, weight: int = 1
) -> DataFrame:
    """Repartition `df` by `keys` so each partition aggregates in memory without another shuffle.

    A plain groupBy holds all groups of a file split in one task, and adaptive query execution then
    coalesces partitions by compressed size. Repartitioning first avoids both map-side aggregation
    and coalescing. The session's shuffle partition count is scaled up for large inputs and down
    for small ones. All rows for a key go to one task, which holds only their aggregation state.

    `weight` multiplies the partition count for plans that hold several copies of that state.
    """
    num_partitions = weight * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    if source_bytes := _estimate_source_bytes(df):
        weighted_bytes = weight * source_bytes
        num_partitions = min(
            max(num_partitions, ceil(weighted_bytes / _MAX_TASK_BYTES)),
            ceil(source_bytes / _MIN_TASK_BYTES),
        )
        num_partitions = _cap_for_shuffle_bypass(
            df.sparkSession, num_partitions, weighted_bytes
        )
    return df.repartition(num_partitions, *keys)


def _cap_for_shuffle_bypass(
    spark: SparkSession, num_partitions: int, size_bytes: int
) -> int:
    """Cap `num_partitions` at the shuffle bypass merge threshold when that uses less memory.

    Above the threshold, each scan task buffers its whole file split in memory to sort it. That is
    only worthwhile for inputs so large that fewer partitions would need about as much memory for
    aggregation. In both cases, the split size bounds the memory used per task.
    """
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    partition_byte_limit = spark._jconf.filesMaxPartitionBytes() * _SPLIT_FRACTION
    return (
        min(num_partitions, bypass_threshold)
        if size_bytes <= bypass_threshold * partition_byte_limit
        else num_partitions
    )


def _estimate_source_bytes(df: DataFrame) -> int | None:
    """Estimate the size of the source tables without a scan; None for an RDD or Spark Connect."""
    if not hasattr(df, "_jdf"):
        return None
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    size_bytes = sum(
        sources.apply(i).stats().sizeInBytes() for i in range(sources.size())
    )
    return size_bytes if size_bytes < _UNKNOWN_BYTES else None
