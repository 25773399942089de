"""Test that every operator processes a text longer than its slice size without truncation.

The text, its closing quotation and the e-mail address in it are synthetic.
"""

import pytest
from pyspark.sql import functions as F

from spokewise.llm.decontamination import find_contamination
from spokewise.llm.fingerprints import fingerprint_documents
from spokewise.llm.kneser_ney import fit_ngram_model
from spokewise.llm.language import fit_languages, identify_languages
from spokewise.llm.near_duplicates import group_near_duplicates
from spokewise.llm.packing import pack_documents
from spokewise.llm.perplexity import score_documents
from spokewise.llm.personal_data import find_personal_data, fit_span_model
from spokewise.llm.repeated_passages import remove_repeated_passages
from spokewise.llm.tables import get_tokenizer_path
from spokewise.llm.token_counts import UnigramVocabulary, count_tokens
from spokewise.storage.scratch import materialize
from tests.llm.corpora import collect_by_id, make_documents, random_words

QUOTE = "the last ten words of it all are written here"
BODY = random_words(0, 420_000, vocabulary=10**9)
TEXT = " ".join([*BODY, "ann@example.org\n", QUOTE])
WORD_COUNT = len(BODY) + 11


@pytest.fixture(scope="module")
def docs(spark):
    return materialize(make_documents(spark, [(1, " ".join(BODY[50_000:])), (2, TEXT)]))


@pytest.fixture(scope="module")
def longest(docs):
    return docs.filter("doc_id = 2")


def test_near_duplicates(docs):
    assert collect_by_id(group_near_duplicates(docs))[2] == (
        2,
        WORD_COUNT - 4,
        1,
        False,
    )


def test_repeated_passages(docs):
    assert collect_by_id(remove_repeated_passages(docs).drop("text"))[2].removed == [
        (50_000, len(BODY))
    ]


def test_decontamination(spark, longest):
    benchmark = spark.createDataFrame([(7, QUOTE)], "item_id long, text string")
    result = find_contamination(longest, benchmark).first()
    assert result.spans == [(result.n_words - 10, result.n_words, 7)]


def test_language_identification_uses_full_text(spark):
    labelled = spark.createDataFrame(
        [("a", "ride"), ("b", "walk")], "lang string, text string"
    )
    docs = make_documents(spark, [(1, "ride " * 450_000 + "walk " * 450_100)])
    assert identify_languages(docs, fit_languages(labelled)).first().lang_pred == "b"


def test_token_counts_and_scores(longest):
    char_vocabulary = UnigramVocabulary(dict.fromkeys({"▁", *TEXT}, -1.0))
    assert count_tokens(longest, char_vocabulary).first().n_tokens == len(TEXT) + 1
    assert (
        score_documents(longest, fit_ngram_model(longest)).first().n_known
        == WORD_COUNT + 1
    )


def test_personal_data_and_fingerprints(longest):
    [span] = find_personal_data(longest, fit_span_model(longest)).first().spans
    assert TEXT[span.start : span.end] == "ann@example.org"
    assert fingerprint_documents(longest).first().n_paragraphs == 2


def test_packing(longest):
    chunks = pack_documents(longest, get_tokenizer_path("byte_bpe_50k.json"))
    packed_tokens, doc_tokens = chunks.agg(F.sum("length"), F.max("doc_tokens")).first()
    assert packed_tokens == doc_tokens > WORD_COUNT
