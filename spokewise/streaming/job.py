"""Run a streaming job once over the available input, or continuously."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import cycle
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


@dataclass(frozen=True)
class StreamJob:
    """Configured stream writers and a callable that reads their current output.

    A job restarted with the same output folder resumes from its checkpoints.
    """

    writers: Sequence[DataStreamWriter]
    result: Callable[[], DataFrame]

    def catch_up(self) -> DataFrame:
        """Process all input received since the last run, stop, and return the result."""
        queries = [writer.trigger(availableNow=True).start() for writer in self.writers]
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()

    def start(self, interval: str = "1 minute") -> list[StreamingQuery]:
        """Start and return streaming queries that trigger every `interval` until stopped."""
        return [
            writer.trigger(processingTime=interval).start() for writer in self.writers
        ]

    def keep_up(self, interval: str = "1 minute") -> DataFrame:
        """Start the streaming queries and block until one fails or is stopped."""
        for query in cycle(self.start(interval)):
            if query.awaitTermination(1):
                break
        return self.result()


def with_few_state_partitions(df: DataFrame) -> DataFrame:
    """Return the stream in an isolated session with a low shuffle partition count.

    Each state store partition writes several checkpoint files per batch, regardless of its size.
    The caller's session is not modified.
    """
    spark = df.sparkSession
    view_name = f"stream_{uuid4().hex}"
    stream_session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if stream_session.conf.isModifiable(name):
            stream_session.conf.set(name, value)
    num_partitions = max(4, spark.sparkContext.defaultParallelism // 32)
    stream_session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    df.createGlobalTempView(view_name)
    try:
        return stream_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def for_each_batch(
    df: DataFrame,
    path: str,
    process_batch: Callable[[DataFrame], object],
    mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that calls `process_batch` on each micro-batch to update the table at `path`.

    The last batch may be replayed after a restart.
    """
    return for_each_numbered_batch(
        df, path, lambda batch, _: process_batch(batch), mode
    )


def for_each_numbered_batch(
    df: DataFrame,
    path: str,
    process_batch: Callable[[DataFrame, int], object],
    mode: str = "append",
) -> DataStreamWriter:
    """Like `for_each_batch`, but also pass the batch ID, which is stable across replays."""

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        # Persist because a merge reads the batch twice, which would update the state store twice.
        if mode == "update":
            batch.persist()
        try:
            process_batch(batch, batch_id)
        finally:
            batch.unpersist()

    writer = df.writeStream.outputMode(mode).option(
        "checkpointLocation", _checkpoint_path(path)
    )
    return writer.foreachBatch(handle_batch)


def append_to_parquet(df: DataFrame, path: str) -> DataStreamWriter:
    """Append each row exactly once to the Parquet table at `path`."""
    writer = df.writeStream.format("parquet")
    return writer.options(path=path, checkpointLocation=_checkpoint_path(path))


def _checkpoint_path(path: str) -> str:
    return f"{path}_checkpoint"
