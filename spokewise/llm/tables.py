"""Read corpus tables, stored as `<name>.parquet` in a data directory, and locate tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from spokewise.storage.files import literal


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `benchmark` or `labels` table, including any extra columns."""
    return spark.read.parquet(literal(f"{data_dir}/{name}.parquet"))


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)
