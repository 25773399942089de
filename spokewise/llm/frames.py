"""DataFrame helpers shared by the corpus operators."""

import gc
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.storage.scratch import materialize, scratch_folder, temporary_scratch


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"))


def wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Nest all columns in a `row` struct to avoid name collisions with intermediate columns."""
    return docs.select(F.struct("*").alias("row"))


def checkpoint_to_storage(df: DataFrame, path: str | None = None) -> DataFrame:
    """Checkpoint the result of a corpus-sized shuffle to shared storage and free its shuffle files.

    Spark deletes shuffle files only after their plan is garbage collected. A mostly idle driver can
    go half an hour without a collection, while the files from each step accumulate.
    """
    checkpointed_df = materialize(df, path)
    # Spark's listeners keep a reference to the latest plan until another one has run.
    checkpointed_df.isEmpty()
    gc.collect()
    df.sparkSession._jvm.System.gc()
    return checkpointed_df


def run_and_checkpoint(
    transform: Callable[[DataFrame], DataFrame], df: DataFrame
) -> DataFrame:
    """Checkpoint `transform(df)`, then delete the intermediate scratch tables it created."""
    path = scratch_folder(df.sparkSession, "step")
    with temporary_scratch():
        return checkpoint_to_storage(transform(df), path)
