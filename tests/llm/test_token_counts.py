"""Test count-only Viterbi against the tokenizer library's unigram model."""

import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from spokewise.llm import queries
from spokewise.llm.tables import get_tokenizer_path
from spokewise.llm.token_counts import UnigramVocabulary, count_tokens
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, with_clashing_columns


def load_reference_tokenizer(vocabulary):
    pieces = [("<unk>", 0.0), *vocabulary.scores.items()]
    pieces += [
        (f"<0x{byte:02X}>", 0.0) for byte in range(256) if vocabulary.byte_fallback
    ]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, vocabulary.byte_fallback))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return tokenizer


def expected_counts(vocabulary, rows):
    tokenizer = load_reference_tokenizer(vocabulary)
    return [(doc_id, len(tokenizer.encode(text or "").ids)) for doc_id, text in rows]


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_ties_and_unknown_characters_match_reference_tokenizer(spark, byte_fallback):
    rng = random.Random(5)
    pieces = ["".join(rng.choices("▁abcé", k=rng.randint(2, 4))) for _ in range(120)]
    scores = {piece: -float(rng.randint(1, 3)) for piece in ["▁", "a", "b", *pieces]}
    vocabulary = UnigramVocabulary(scores, byte_fallback)
    texts = [
        "".join(rng.choices("aaabbbc é▁☃", k=rng.randint(1, 30))) for _ in range(2000)
    ]
    rows = [*enumerate([*texts, *EDGE_CASE_TEXTS]), (0, "ab"), (0, "ab"), (None, "b")]
    docs = with_clashing_columns(make_documents(spark, rows), "n_tokens")
    assert count_tokens(docs, vocabulary).collect() == expected_counts(vocabulary, rows)


def test_query_matches_reference_tokenizer(spark, sample_dir, sample_texts):
    path = get_tokenizer_path("piece_bpe_32k.model")
    vocabulary = UnigramVocabulary.load(path)
    counts = queries.token_counts(spark, sample_dir).collect()
    assert sorted(counts) == sorted(expected_counts(vocabulary, sample_texts))
    bpe_ids = SentencePieceProcessor(model_file=path).encode(
        [text for _, text in sample_texts]
    )
    assert sum(row.n_tokens for row in counts) == pytest.approx(
        sum(map(len, bpe_ids)), rel=0.03
    )


def test_loads_unigram_tokenizer_and_rejects_tokenizer_without_scores(tmp_path):
    vocabulary = UnigramVocabulary({"▁": -1.0, "▁a": -2.5}, byte_fallback=True)
    load_reference_tokenizer(vocabulary).save(path := str(tmp_path / "unigram.json"))
    assert UnigramVocabulary.load(path) == vocabulary
    with pytest.raises(ValueError, match="no piece scores"):
        UnigramVocabulary.load(get_tokenizer_path("byte_bpe_50k.json"))


def test_empty_table(spark):
    assert (
        count_tokens(
            make_documents(spark, []), UnigramVocabulary({"a": -1.0})
        ).collect()
        == []
    )
