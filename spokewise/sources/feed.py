"""Live feed source: one message per completed trip, landing in a folder as Parquet files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.sources.tables import SCHEMAS
from spokewise.storage.files import literal


def read_feed_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the messages in `input_dir` as a stream with the feed's declared schema."""
    reader = spark.readStream.schema(SCHEMAS["trip_feed"])
    return reader.options(**stream_options(files_per_batch)).parquet(literal(input_dir))


def stream_options(files_per_batch: int | None) -> dict[str, str]:
    """Return file stream options that prevent files from being skipped because of their age."""
    # By default Spark ignores a new file whose modification time is a week behind the newest.
    options = {"maxFileAge": "36500d"}
    if files_per_batch is not None:
        options["maxFilesPerTrigger"] = str(files_per_batch)
    return options


def current_versions(messages: DataFrame) -> DataFrame:
    """Return the latest message per record by `received_at`, then by highest `message_id`.

    Spark keeps only the latest message per record in each task before the shuffle, so a record
    that is resent many times does not cause skew.
    """
    recency_window = Window.partitionBy("record_id").orderBy(
        F.desc("received_at"), F.desc("message_id")
    )
    keyed_df = messages.filter(F.col("record_id").isNotNull())
    ranked_df = keyed_df.withColumn("recency", F.row_number().over(recency_window))
    return ranked_df.filter(F.col("recency") == 1).drop("recency")
