"""Look up the stored rows that a micro-batch can affect."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.storage.table import StoredTable

# Maximum batch size, in rows, for broadcasting the key hashes (eight bytes each).
MAX_BROADCAST_KEYS = 2_000_000


def filter_history_by_keys(
    history: StoredTable, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows that match `batch` on `keys`, filtering before any shuffle.

    Only the batch's partitions are read. The first key should increase over time so that its range
    filter can skip files from earlier batches. A batch too large to broadcast uses a shuffle join.
    """
    partition_stats = batch.groupBy(
        F.col(history.partition_by).cast("string").alias("partition")
    )
    partition_stats = partition_stats.agg(
        F.count("*"), F.min(keys[0]), F.max(keys[0])
    ).collect()
    if not partition_stats:
        return history.read([])
    partitions, row_counts, min_keys, max_keys = zip(*partition_stats)
    candidates = history.read(partitions).filter(
        F.col(keys[0]).between(min(min_keys), max(max_keys))
    )
    # A hash collision only adds the complete set of rows for an extra key.
    key_hashes = batch.select(F.xxhash64(*keys).alias("wanted"))
    key_hashes = (
        F.broadcast(key_hashes)
        if sum(row_counts) <= MAX_BROADCAST_KEYS
        else key_hashes.distinct()
    )
    return candidates.join(
        key_hashes, F.xxhash64(*keys) == F.col("wanted"), "left_semi"
    )
