"""Queries that run the corpus operators with production settings on a data directory's tables.

Each query returns a compact audit of its operator: counts and digests in place of texts and IDs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.decontamination import find_contamination
from spokewise.llm.kneser_ney import fit_ngram_model
from spokewise.llm.language import fit_languages, identify_languages
from spokewise.llm.minhash import SimilaritySettings
from spokewise.llm.near_duplicates import group_near_duplicates
from spokewise.llm.packing import pack_documents
from spokewise.llm.perplexity import score_documents
from spokewise.llm.personal_data import find_personal_data, fit_span_model
from spokewise.llm.repeated_passages import remove_repeated_passages
from spokewise.llm.tables import read_corpus_table, get_tokenizer_path
from spokewise.llm.token_counts import UnigramVocabulary, count_tokens
from spokewise.llm.toxicity import fit_toxicity, score_toxicity


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents that share 85% of their three-word shingles."""
    return group_near_duplicates(
        _read_documents(spark, data_dir),
        SimilaritySettings(shingle_words=3, percent=85),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's unigram tokens using a 32,000-piece vocabulary."""
    vocabulary = UnigramVocabulary.load(get_tokenizer_path("piece_bpe_32k.model"))
    return count_tokens(_read_documents(spark, data_dir), vocabulary)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's word counts and remaining-text digest."""
    deduplicated_df = remove_repeated_passages(
        _read_documents(spark, data_dir), passage_words=50
    )
    normalized_text = F.trim(F.regexp_replace("text", r"[\x09-\x0D]\s*| \s+", " "))
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words and a digest of the matched item IDs."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    contamination_df = find_contamination(
        _read_documents(spark, data_dir), benchmark, window=10
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = _read_documents(spark, data_dir)
    model = fit_languages(docs.filter(~_is_held_out(4)))
    return identify_languages(docs, model).select(
        "doc_id", _is_held_out(4), "lang_pred", "score"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a bigram model trained on six of seven folds."""
    docs = _read_documents(spark, data_dir)
    model = fit_ngram_model(docs.filter(~_is_held_out(7)))
    return score_documents(docs, model).select(
        "doc_id",
        _is_held_out(7),
        "n_tokens",
        "n_known",
        F.lit(int(model.tokens[0])).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the `certain` ones."""
    docs = _read_documents(spark, data_dir)
    pii_df = find_personal_data(docs, fit_span_model(docs))
    certain_spans = F.filter("spans", lambda span: span.certain)

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(certain_spans, lambda span: span.kind == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return pii_df.select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        F.sha2(serialize_spans(certain_spans), 256).alias("base_sha256"),
        serialize_spans(pii_df.spans).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a quarter of the labels."""
    docs = _read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    scores = score_toxicity(docs, fit_toxicity(docs, labels.filter(~_is_held_out(4))))
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out(4), "score", predicted)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    pieces = pack_documents(
        _read_documents(spark, data_dir), get_tokenizer_path("byte_bpe_50k.json")
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _is_held_out(num_folds: int) -> Column:
    """Flag documents in the one fold, out of `num_folds`, that is excluded from training."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(2)
        .alias("held_out")
    )
