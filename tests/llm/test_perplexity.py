"""Test the stored Kneser-Ney model against a dictionary-based reference implementation."""

import re
from collections import Counter, defaultdict
from math import log10
from zlib import crc32

import pytest

from spokewise.llm import queries
from spokewise.llm.kneser_ney import NgramSettings, fit_ngram_model
from spokewise.llm.perplexity import score_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_words,
    with_clashing_columns,
)


def tokenize(text):
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), "end"]


class ReferenceNgramModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            count_of_counts = Counter(counts.values())
            self.discounts[length] = [0, 0.5, 1, 1.5]
            if all(count_of_counts[k] for k in (1, 2, 3, 4)):
                y = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
                discounts = [
                    k - (k + 1) * y * count_of_counts[k + 1] / count_of_counts[k]
                    for k in (1, 2, 3)
                ]
                if min(discounts) > 0:
                    self.discounts[length] = [0, *discounts]
            counts = Counter(ngram[1:] for ngram in counts)
        self.sums = {
            context: (
                sum(word_counts.values()),
                sum(self.discount(context, n) for n in word_counts.values()),
            )
            for context, word_counts in self.followers.items()
        }

    def grams(self, text):
        padded = ["begin"] * (self.order - 1) + tokenize(text)
        return [
            tuple(padded[i : i + self.order])
            for i in range(len(padded) - self.order + 1)
        ]

    def discount(self, context, count):
        return self.discounts[len(context) + 1][min(count, 3)]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        context = ngram[:-1]
        backoff_prob = self.probability(ngram[1:])
        if context not in self.sums:
            return backoff_prob
        count, (total_count, total_discount) = (
            self.followers[context].get(ngram[-1], 0),
            self.sums[context],
        )
        return (
            count - self.discount(context, count) + total_discount * backoff_prob
        ) / total_count

    def score(self, text):
        return sum(log10(self.probability(ngram)) for ngram in self.grams(text))


@pytest.mark.parametrize(
    ("order", "mapped_text_bytes"), [(1, 10**9), (4, 10**9), (3, 0)]
)
def test_edge_case_scores_match_reference_for_mapped_and_joined_tables(
    spark, order, mapped_text_bytes
):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(random_words(n, 80, vocabulary=3 + n)) for n in range(40)),
    ]
    rows = [
        *enumerate(train_texts),
        (0, "w1 never seen w2"),
        (0, "w1 never seen w2"),
        (None, "W1 w1"),
    ]
    settings = NgramSettings(order, mapped_text_bytes=mapped_text_bytes)
    model = fit_ngram_model(make_documents(spark, enumerate(train_texts)), settings)
    assert all(
        bool(t.layout.folder) == bool(mapped_text_bytes) for t in model.tables.values()
    )
    docs = with_clashing_columns(
        make_documents(spark, rows), "score", "label", "number"
    )
    scored = score_documents(docs, model).collect()
    reference = ReferenceNgramModel(train_texts, order)
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    expected = sorted(reference.score(text) for _, text in rows)
    assert sorted(row.score for row in scored) == pytest.approx(expected)
    context = (b"w1",) * (order - 1)
    outcomes = [*reference.followers[()], "unknown"]
    assert sum(
        reference.probability((*context, word)) for word in outcomes
    ) == pytest.approx(1)


def test_query_matches_reference_and_beats_unigram_baseline(
    spark, sample_dir, sample_texts
):
    train_texts = [
        text for doc_id, text in sample_texts if crc32(str(doc_id).encode()) % 7 != 2
    ]
    reference = ReferenceNgramModel(train_texts, 2)
    counts = Counter(t for x in train_texts for t in tokenize(x))
    total = counts.total()
    scored = collect_by_id(queries.language_model_scores(spark, sample_dir))
    assert sum(not row.held_out for row in scored.values()) == len(train_texts)
    for doc_id, text in sample_texts:
        row, token_counts = scored[doc_id], [counts[token] for token in tokenize(text)]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert row.train_tokens == total
        base_score = sum(
            log10((count + 1) / (total + len(counts) + 1)) for count in token_counts
        )
        assert (row.base_score, row.score) == pytest.approx(
            (base_score, reference.score(text))
        )
    assert (
        sum(row.score - row.base_score for row in scored.values() if row.held_out) > 0
    )


def test_empty_tables(spark):
    model = fit_ngram_model(make_documents(spark, []))
    assert score_documents(make_documents(spark, []), model).collect() == []
    assert score_documents(make_documents(spark, [(1, "a")]), model).collect() == [
        (1, 2, 0, 0, 0, 1)
    ]
