"""Test suffix-array search against a brute-force n-gram comparison."""

import re
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokewise.llm import queries
from spokewise.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    longest_matches,
)
from spokewise.llm.suffix_array import SENTINEL, SuffixArray
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_words,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(rows, items, ngram_size):
    item_ids_by_ngram = {}
    for item_id, text in items:
        if words := split_words(text):
            for start in range(max(1, len(words) - ngram_size + 1)):
                item_ids_by_ngram.setdefault(
                    tuple(words[start : start + ngram_size]), set()
                ).add(item_id)
    expected = {}
    sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        matched_item_ids = set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    hit_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids
        expected[doc_id] = (len(words), len(hit_positions), sorted(matched_item_ids))
    return expected


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2), max_size=80),
    st.lists(st.integers(1, 2), min_size=1, max_size=9),
)
def test_binary_search_finds_all_occurrences_and_longest_match(text, pattern):
    index = SuffixArray(np.array([*text, SENTINEL]), depth=len(pattern))
    search_args = (
        np.array([*pattern, SENTINEL]),
        np.array([0]),
        np.array([len(pattern)]),
    )

    def find_prefix_positions(size):
        return [
            start
            for start in range(len(text))
            if text[start : start + size] == pattern[:size]
        ]

    (first,), (end,) = index.occurrences(*search_args)
    assert sorted(index.order[first:end]) == find_prefix_positions(len(pattern))
    (match_length,), (position,) = index.longest_matches(*search_args)
    assert match_length == max(
        [0, *(size for size in range(len(pattern) + 1) if find_prefix_positions(size))]
    )
    assert text[position : position + match_length] == pattern[:match_length]


@pytest.mark.parametrize("block_bytes", [10**6, 150])
def test_edge_cases_and_short_items_match_brute_force_across_block_sizes(
    spark, block_bytes
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(random_words(seed, 60, vocabulary=4)) for seed in range(30)),
    ]
    items = [(n, " ".join(random_words(-n, 3 + n, vocabulary=4))) for n in range(1, 9)]
    items += [
        (20, "One!"),
        (20, "One!"),
        (21, None),
        (22, " ... "),
        (23, "Again, " * 12),
    ]
    benchmark = spark.createDataFrame(items, ITEMS_SCHEMA)
    result = find_contamination(
        make_documents(spark, enumerate(texts)), benchmark, 5, block_bytes
    )
    actual = {
        doc_id: (row.n_words, row.n_hit, row.item_ids)
        for doc_id, row in collect_by_id(result).items()
    }
    assert actual == brute_force(enumerate(texts), items, 5)


def test_benchmark_contamination_matches_brute_force(spark, sample_dir, sample_texts):
    items = pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    expected = brute_force(
        sample_texts, [(row["item_id"], row["text"]) for row in items], 10
    )
    actual = collect_by_id(queries.benchmark_contamination(spark, sample_dir))
    assert actual.keys() == expected.keys()
    for doc_id, (num_words, num_hits, item_ids) in expected.items():
        digest = sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()
        assert actual[doc_id] == (
            doc_id,
            num_words,
            num_hits,
            len(item_ids),
            digest,
            num_hits > 0,
        )
    assert any(row.contaminated for row in actual.values())


def test_longest_matches_reports_positions(spark):
    docs = make_documents(
        spark, [(1, "x a b y"), (2, "y y A b, c"), (3, "d"), (4, None)]
    )
    benchmark = spark.createDataFrame(
        [("q", "a b c d e")], "item_id string, text string"
    )
    assert sorted(longest_matches(docs, benchmark).collect()) == [
        ("q", 0, 3, 2, 2),
        ("q", 1, 2, 2, 3),
        ("q", 2, 1, 2, 4),
        ("q", 3, 1, 3, 0),
    ]


def test_drop_contaminated_filters_per_row_and_preserves_columns(spark):
    rows = [
        (1, "a b"),
        (1, "b a"),
        (1, "b a"),
        (None, "a b"),
        (None, None),
        (2, "a"),
        (3, "b"),
    ]
    docs = with_clashing_columns(make_documents(spark, rows), "row", "spans", "found")
    clean_docs = drop_contaminated(
        docs, spark.createDataFrame([(None, "A B")], ITEMS_SCHEMA)
    )
    assert clean_docs.columns == docs.columns
    assert [row[:2] for row in clean_docs.collect()] == [
        row for row in rows if row[1] != "a b"
    ]


def test_empty_tables(spark):
    docs = make_documents(spark, [(1, "a b")])
    benchmark = spark.createDataFrame([(1, "a")], ITEMS_SCHEMA)
    assert find_contamination(docs, benchmark.limit(0)).collect() == [
        (1, 2, [], 0, [], False)
    ]
    assert find_contamination(make_documents(spark, []), benchmark).collect() == []
