"""Test cross-parsing against substring search, and language identification on held-out documents."""

import random

import pyarrow as pa
import pytest

from spokewise.llm import queries
from spokewise.llm.cross_parsing import (
    END_OF_TEXT,
    count_phrases,
    normalize_texts,
    suffix_automaton,
)
from spokewise.llm.language import fit_languages, identify_languages, filter_by_language
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    with_clashing_columns,
)

# Synthetic labelled texts in three scripts.
LABELLED_TEXTS = [
    ("en", "the quick rider parks the bike at the station near the river"),
    ("en", "the quick rider parks the bike at the station near the river"),
    ("ru", "быстрый всадник ставит велосипед на станции у реки"),
    ("ja", "川の近くの駅に自転車を止めます"),
    (None, "unlabelled"),
    ("xx", None),
    ("yy", "123"),
]


def brute_force_phrases(sample, text):
    num_phrases = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        num_phrases, start = num_phrases + 1, end
    return num_phrases


@pytest.fixture(scope="module")
def model(spark):
    return fit_languages(
        spark.createDataFrame(LABELLED_TEXTS, "lang string, text string")
    )


@pytest.mark.parametrize("seed", range(5))
def test_phrase_counts_match_greedy_search(seed):
    rng = random.Random(seed)

    def make_random_texts(alphabet, sizes):
        return ["".join(rng.choices(alphabet, k=size)) for size in sizes]

    sample = normalize_texts(
        pa.array([*make_random_texts("abé ", [seed, 300, 50]), "again " * 7, "x" * 7])
    )
    normalized = normalize_texts(
        pa.array(
            [*make_random_texts("abéz ,", [0, 1, 999, 1000, 4321]), *EDGE_CASE_TEXTS]
        )
    )
    expected = [
        brute_force_phrases(sample, text)
        for text in normalized.split(bytes([END_OF_TEXT]))[:-1]
    ]
    assert count_phrases(suffix_automaton(sample), normalized).tolist() == expected


def test_identifies_language_of_held_out_documents(spark, sample_dir, sample_documents):
    predictions = collect_by_id(queries.document_languages(spark, sample_dir))
    assert len(predictions) == len(sample_documents)
    held_out = [doc for doc in sample_documents if predictions[doc["doc_id"]].held_out]
    correct = [predictions[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out]
    assert 0.2 < len(held_out) / len(predictions) < 0.3
    assert sum(correct) / len(correct) > 0.98


def test_edge_cases_get_known_or_undetermined_language(spark, model):
    assert model.languages == ["en", "ja", "ru"]
    texts = ["THE BIKE", "Велосипед!", "自転車", *EDGE_CASE_TEXTS]
    predictions = identify_languages(
        make_documents(spark, enumerate(texts)), model
    ).collect()
    assert [row.lang_pred for row in predictions[:3]] == ["en", "ru", "ja"]
    for text, row in zip(texts, predictions, strict=True):
        assert (row.lang_pred in model.languages) == any(map(str.isalpha, text or ""))
        assert 0 <= row.score <= 1
        assert (row.score == 0) == (row.lang_pred == "und")


def test_ties_resolve_to_first_language_alphabetically(spark):
    labelled = spark.createDataFrame(
        [("b", "same"), ("a", "same")], "lang string, text string"
    )
    prediction = identify_languages(
        make_documents(spark, [(1, "same")]), fit_languages(labelled)
    ).first()
    assert (prediction.lang_pred, prediction.score) == ("a", 0.5)


def test_filter_applies_per_row_and_preserves_columns(spark, model):
    rows = [
        (1, "the bike"),
        (1, "the bike"),
        (None, "на станции"),
        (2, "42"),
        (3, None),
    ]
    docs = with_clashing_columns(make_documents(spark, rows), "score", "found")
    assert filter_by_language(docs, model).collect() == docs.collect()[:3]
    assert filter_by_language(docs, model, ["ru"]).collect() == docs.collect()[2:3]


def test_empty_tables(spark, model):
    assert identify_languages(make_documents(spark, []), model).collect() == []
    empty_model = fit_languages(spark.createDataFrame([], "lang string, text string"))
    docs = make_documents(spark, [(1, "words"), (2, "42")])
    assert identify_languages(docs, empty_model).first() == (1, "und", 0.0, None)
    assert filter_by_language(docs, empty_model).collect() == [(1, "words")]
