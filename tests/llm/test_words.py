"""Test vectorised word splitting and hashing against regular expressions."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokewise.llm import words
from spokewise.llm.batches import iter_slices
from tests.llm.corpora import EDGE_CASE_TEXTS

RULES = [
    (words.WHITESPACE_TABLE, rb"[^\x20\x09-\x0D]+", False),
    (words.WHITESPACE_LOWER_TABLE, rb"[^\x20\x09-\x0D]+", True),
    (words.ALPHANUMERIC_LOWER_TABLE, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", True),
]
SIMILAR_WORDS = " ".join(
    "a" * size + suffix for size in range(80) for suffix in ("b", "c", "\x00")
)


@pytest.mark.parametrize(
    ("rule", "pattern", "lower"), RULES, ids=["spaced", "lower", "alnum"]
)
@settings(deadline=None, max_examples=40)
@given(st.lists(st.none() | st.text("aAbé _.\n\x00", max_size=40), max_size=6))
def test_hashes_are_equal_iff_words_are_equal(rule, pattern, lower, generated_texts):
    texts = [*generated_texts, *EDGE_CASE_TEXTS, SIMILAR_WORDS]
    hashes, offsets = words.hash_words(pa.array(["skipped", *texts])[1:], rule)
    encoded = [(text or "").encode() for text in texts]
    expected = [
        re.findall(pattern, text.lower() if lower else text) for text in encoded
    ]
    assert (offsets[1:] - offsets[:-1]).tolist() == list(map(len, expected))
    all_words = [word for doc_words in expected for word in doc_words]
    assert (
        len(set(zip(all_words, hashes.tolist())))
        == len(set(all_words))
        == len(set(hashes.tolist()))
    )


def test_slices_cover_every_row_once_and_stay_small():
    texts = pa.array(["abc", None, "x" * 50, "", *["1234"] * 20])
    slices = [texts[row_slice] for row_slice in iter_slices(texts, 10)]
    assert pa.concat_arrays(slices) == texts
    assert max(map(len, slices)) <= 3
    assert not list(iter_slices(texts[:0]))


def test_stem_length_is_measured_in_characters_not_bytes():
    stemmed = words.hash_words(
        pa.array(["ab abc abcdefgh é🚲漢字", None, "wxyz"]), words.WHITESPACE_TABLE, 3
    )
    pre_split = words.hash_words(
        pa.array(["ab abc abc defgh é🚲漢 字", "", "wxy z"]), words.WHITESPACE_TABLE
    )
    assert list(map(list, stemmed)) == list(map(list, pre_split))
