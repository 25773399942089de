"""From raw documents to packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

`DATA_DIR` contains `documents.parquet` and `benchmark.parquet`, and `TOKENIZER_DIR` points to the
directory containing `byte_bpe_50k.json`. Each stage's output is materialized to the shared
directory, so losing an executor only recomputes work within one stage. All stages except the last
preserve their input columns, including any extra ones. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.decontamination import drop_contaminated
from spokewise.llm.language import fit_languages, filter_by_language
from spokewise.llm.near_duplicates import drop_near_duplicates
from spokewise.llm.packing import pack_documents
from spokewise.llm.personal_data import fit_span_model, mask_personal_data
from spokewise.llm.tables import read_corpus_table, get_tokenizer_path
from spokewise.session import build_session
from spokewise.storage.scratch import materialize, temporary_scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Fit a language model on `lang` and drop texts that are null, ambiguous or have no letters."""
    return filter_by_language(docs, fit_languages(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate texts sharing 80% of their 5-word shingles, keeping one row with the lowest id."""
    return drop_near_duplicates(docs)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop texts that contain a word 10-gram from a benchmark item, or a shorter item in full."""
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def mask_private_spans(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Mask PII with placeholders such as `<EMAIL>`, and recompute `n_chars` if present."""
    masked = mask_personal_data(docs, fit_span_model(docs))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_into_sequences(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Tokenize the texts and return their chunks with positions in 1,024-token sequences."""
    chunks = pack_documents(docs, get_tokenizer_path("byte_bpe_50k.json"))
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_quotes),
    ("pii", mask_private_spans),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages in order on the documents in `data_dir`."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs


def main() -> None:
    """Write the packed chunks to a new Parquet directory and clean up the intermediate tables."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args = parser.parse_args()
    with temporary_scratch():
        run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
