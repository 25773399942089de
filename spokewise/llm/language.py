"""Identify languages by cross-parsing (Ziv and Merhav, 1993).

Each text is split into the longest phrases that occur in a language's labelled sample. Encoding a
phrase costs log2(sample size) bits, which corrects for differing sample sizes, and the language with
the lowest total cost is predicted. Prediction uses the full text and requires no shuffle.
"""

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.llm.batches import MEGABYTE, struct_array, make_text_udf
from spokewise.llm.cross_parsing import (
    END_OF_TEXT,
    count_phrases,
    normalize_texts,
    suffix_automaton,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Softmax temperature: phrase counts overstate the evidence, so doubling the odds takes this many bits.
_BITS_PER_DOUBLING = 4.0


@dataclass(frozen=True)
class LanguageModel:
    """The sample size and suffix automaton for each language, in alphabetical order."""

    languages: list[str]
    sample_bytes: list[int]
    automata: list[np.ndarray]


def fit_languages(
    labelled_docs: DataFrame, sample_rows: int = 512, sample_chars: int = 100_000
) -> LanguageModel:
    """Fit a model on the rows with a non-null `lang` and a `text` containing a letter.

    Each language's sample has at most `sample_chars` characters, taken evenly from the middle of at
    most `sample_rows` distinct texts selected by hash. This bounds the model size at about 20 bytes
    per sampled character. Raises `ValueError` if there are more than `MAX_LANGUAGES` labels.
    """
    df = labelled_docs.filter(F.col("lang").isNotNull() & _has_letter(F.col("text")))
    df = df.select(
        F.col("lang").cast("string"), "text", F.xxhash64("text").alias("draw")
    )
    text_counts = (
        df.groupBy("lang").agg(F.approx_count_distinct("draw")).take(MAX_LANGUAGES + 1)
    )
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not text_counts:
        return LanguageModel([], [], [])

    # Downsample before ranking to keep window partitions small, however many rows a language has.
    fractions = chain.from_iterable(
        (lang, 2 * sample_rows / count) for lang, count in text_counts
    )
    fraction = F.create_map(*map(F.lit, fractions))[df.lang]
    sampled = df.filter(F.col("draw") / 2.0**64 + 0.5 <= fraction)
    max_chars = max(1, sample_chars // 32)
    start = (
        F.greatest(F.floor((F.length("text") - max_chars) / 2), F.lit(0)).cast("int")
        + 1
    )
    excerpts = sampled.select(
        "lang", "draw", F.substring("text", start, max_chars).alias("text")
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    selected = (
        excerpts.distinct()
        .withColumn("place", rank)
        .filter(F.col("place") <= sample_rows)
    )

    texts_by_lang: dict[str, list[str]] = {}
    for lang, _, text in sorted(selected.select("lang", "place", "text").collect()):
        texts_by_lang.setdefault(lang, []).append(text)
    samples = [
        normalize_texts(pa.array(_sample_texts_evenly(texts, sample_chars)))
        for texts in texts_by_lang.values()
    ]
    return LanguageModel(
        list(texts_by_lang),
        list(map(len, samples)),
        list(map(suffix_automaton, samples)),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred`, a confidence `score` in [0, 1] and `bits_per_byte` per row.

    Predictions use only the text, and ties are broken alphabetically. If the text is null or has no
    letters, or the model has no languages, the result is `und` with score 0 and null bits per byte.
    """
    prediction = _predict_language(docs.sparkSession, model, F.col("text")).alias(
        "found"
    )
    return docs.select("doc_id", prediction).select("doc_id", "found.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows whose predicted language scores at least `min_score` and is in `languages`, if set.

    Rows predicted as `und` are dropped. A model with no languages keeps every text with a letter.
    """
    if not model.languages:
        return docs.filter(_has_letter(F.col("text")))
    prediction = _predict_language(docs.sparkSession, model, F.col("text"))
    is_allowed = prediction.lang_pred.isin(
        model.languages if languages is None else languages
    )
    return docs.filter(
        is_allowed
        & (prediction.lang_pred != UNDETERMINED)
        & (prediction.score >= min_score)
    )


def _predict_language(
    spark: SparkSession, model: LanguageModel, text: Column
) -> Column:
    labels = [*model.languages, UNDETERMINED]
    sample_bytes = model.sample_bytes
    automata = spark.sparkContext.broadcast(model.automata)

    def predict_batch(texts: pa.Array, has_letter: pa.Array) -> pa.StructArray:
        normalized = normalize_texts(texts)
        lengths = np.diff(
            np.flatnonzero(np.frombuffer(normalized, np.uint8) == END_OF_TEXT),
            prepend=-1,
        )
        bits = np.zeros((max(1, len(sample_bytes)), len(texts)))
        for lang_index, automaton in enumerate(automata.value):
            bits[lang_index] = count_phrases(automaton, normalized) * np.log2(
                sample_bytes[lang_index] + 256
            )
        min_bits = bits.min(axis=0)
        score = 1 / np.exp2((min_bits - bits) / _BITS_PER_DOUBLING).sum(axis=0)
        is_valid = has_letter.to_numpy(zero_copy_only=False) & bool(sample_bytes)
        return struct_array(
            lang_pred=pa.array(labels).take(
                np.where(is_valid, bits.argmin(axis=0), len(labels) - 1)
            ),
            score=np.where(is_valid, score, 0.0),
            bits_per_byte=pa.array(min_bits / lengths, mask=~is_valid),
        )

    schema = "lang_pred string, score double, bits_per_byte double"
    return make_text_udf(lambda: predict_batch, schema, 4 * MEGABYTE)(
        text, _has_letter(text)
    )


def _has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def _sample_texts_evenly(texts: list[str], char_budget: int) -> list[str]:
    """Take the middle of each text, reallocating budget that short texts leave to longer ones."""
    excerpts = []
    for i, text in enumerate(sorted(texts, key=len)):
        size = min(len(text), char_budget // (len(texts) - i))
        excerpts.append(text[(len(text) - size) // 2 :][:size])
        char_budget -= size
    return excerpts
