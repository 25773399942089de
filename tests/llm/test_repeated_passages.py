"""Test repeated-passage detection by window doubling against a brute-force index of all windows."""

import random
import re
from hashlib import sha256

import pytest

from spokewise.llm import queries
from spokewise.llm.repeated_passages import (
    find_longest_repeats,
    remove_repeated_passages,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_words,
    with_clashing_columns,
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force(rows, size):
    """Return each document's word count and the words left after removing repeated passages."""
    first_doc_by_window, expected = {}, {}
    for doc_id, text in sorted(rows):
        words, removed = split_words(text), set()
        for start in range(len(words) - size + 1):
            if (
                first_doc_by_window.setdefault(
                    " ".join(words[start : start + size]), doc_id
                )
                < doc_id
            ):
                removed.update(range(start, start + size))
        expected[doc_id] = len(words), [
            word for i, word in enumerate(words) if i not in removed
        ]
    return expected


@pytest.mark.parametrize(("size", "first_window"), [(50, 13), (9, 2), (1, 13)])
def test_injected_repeats_and_edge_cases_match_brute_force(spark, size, first_window):
    rng = random.Random(size)
    source = random_words(0, 400)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, " ".join(source[:60] * 2)]
    for seed in range(1, 80):
        start, length = rng.randrange(300), size + rng.choice([-1, 0, 1, 30])
        filler = random_words(seed, rng.randrange(40), vocabulary=2)
        texts.append(
            " ".join([*filler, *source[start : start + length], *filler[::-1]])
        )
    rng.shuffle(texts)
    rows = list(enumerate(texts, -20))
    deduplicated = collect_by_id(
        remove_repeated_passages(make_documents(spark, rows), size, first_window)
    )
    actual = {
        doc_id: (row.n_words, split_words(row.text))
        for doc_id, row in deduplicated.items()
    }
    assert actual == brute_force(rows, size)
    for row in deduplicated.values():
        assert row.n_removed == row.n_words - len(split_words(row.text))
        assert row.n_removed == sum(end - start for start, end in row.removed)


def test_query_matches_brute_force(spark, sample_dir, sample_texts):
    expected = {
        doc_id: (
            doc_id,
            num_words,
            num_words - len(remaining),
            sha256(" ".join(remaining).encode()).hexdigest(),
        )
        for doc_id, (num_words, remaining) in brute_force(sample_texts, 50).items()
    }
    assert collect_by_id(queries.repeated_passages(spark, sample_dir)) == expected


def test_handles_duplicate_ids_null_ids_and_whitespace(spark):
    rows = [
        (None, "x y"),
        (1, "a b"),
        (1, "a b"),
        (2, "p\ta  b\nq "),
        (2, "x y"),
        (None, "a b"),
    ]
    docs = with_clashing_columns(
        make_documents(spark, rows), "runs", "text_key", "n_words"
    )
    deduplicated = remove_repeated_passages(docs, 2).select("doc_id", "text").collect()
    rows[3] = (2, "p\tq ")
    assert sorted(map(tuple, deduplicated), key=str) == sorted(rows, key=str)


@pytest.mark.parametrize(
    "rows",
    [[], [(1, " ".join(random_words(1, 99))), (2, " ".join(random_words(2, 99)))]],
)
def test_removes_nothing_when_no_candidates_remain(spark, rows):
    deduplicated = remove_repeated_passages(make_documents(spark, rows))
    assert sorted(deduplicated.select("doc_id", "text").collect()) == rows


def test_window_doubles_until_no_candidates_remain(spark):
    source = random_words(0, 40, 10**9)
    words_by_doc = {
        1: source,
        2: source[:3],
        3: source[5:9],
        4: source[9:24],
        5: source[20:36],
    }
    docs = make_documents(
        spark, ((n, " ".join(words)) for n, words in words_by_doc.items()), partitions=1
    )
    assert sorted(find_longest_repeats(docs, 4).collect()) == [
        (1, 16),
        (3, 4),
        (4, 8),
        (5, 16),
    ]
