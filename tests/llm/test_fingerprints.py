"""Test decoding of sketch differences against exact set differences."""

import random

import pytest
import xxhash

from spokewise.llm.fingerprints import (
    CELLS_PER_SUBTABLE,
    NUM_SUBTABLES,
    compare_versions,
    fingerprint_documents,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, with_clashing_columns

VERSIONS_SCHEMA = "text string, later string"


def lines_of(text):
    return {line.strip(" \t\r") for line in (text or "").split("\n")} - {""}


def likeness(*texts):
    left, right = map(lines_of, texts)
    partial_overlap = sum(
        len(
            {line[affix] for line in left - right}
            & {line[affix] for line in right - left}
        )
        for affix in (slice(24), slice(-24, None))
    ) * (1 / 3)
    return (
        (len(left & right) + partial_overlap) / (len(left | right) - partial_overlap)
        if left | right
        else 1.0
    )


def line_hashes(text):
    lines = lines_of(text)
    return {
        int.from_bytes(xxhash.xxh64_digest(line.encode(), 42), signed=True)
        for line in lines
    }


def make_paragraphs(numbers):
    return "\n".join(f"Paragraph {number}." for number in numbers)


@pytest.fixture(scope="module")
def compared(spark):
    rng = random.Random(7)
    pairs = [(left, right) for left in EDGE_CASE_TEXTS for right in EDGE_CASE_TEXTS]
    for size in range(1, 120):
        pairs.append(
            tuple(make_paragraphs(rng.choices(range(2 * size), k=size)) for _ in "ab")
        )
    pairs.append((make_paragraphs(range(20_000)), make_paragraphs(range(2, 20_001))))
    pairs.append(
        (make_paragraphs(range(20_000)), make_paragraphs(range(15_000, 25_000)))
    )
    return compare_versions(
        spark.createDataFrame(pairs, VERSIONS_SCHEMA), ["later"]
    ).collect()


def test_diff_recovers_exactly_the_changed_paragraphs(compared):
    for row in compared:
        old_hashes = line_hashes(row.text)
        new_hashes = line_hashes(row.later)
        diff = row.later_diff
        assert (diff.removed, diff.added) == (
            sorted(old_hashes - new_hashes),
            sorted(new_hashes - old_hashes),
        )
        assert diff.likeness == likeness(row.text, row.later)
        assert (diff.likeness == 1) == (
            old_hashes == new_hashes
        ) and 0 <= diff.likeness <= 1
        assert (row.fingerprint == diff.fingerprint) == (old_hashes == new_hashes)
        assert row.n_paragraphs == len(old_hashes)


def test_sketch_size_scales_with_diff_size_not_text_size(compared):
    small_change, large_change = compared[-2:]
    assert small_change.later_diff.cells == NUM_SUBTABLES * CELLS_PER_SUBTABLE
    assert 20_000 < large_change.later_diff.cells < 200_000
    assert len(large_change.fingerprint) < 2500


def test_similarity_distinguishes_edited_from_replaced_paragraphs(spark):
    prefix = "Él 🚲 rode out early on that Monday, "
    suffix = " and came home again long after dark."
    expected = {
        f"{prefix}ate{suffix}": 1,
        f"{prefix}slept{suffix}": 1 / 2,
        f"{prefix}and never came back": 1 / 5,
        f"Somebody else left{suffix}": 1 / 5,
        f"{prefix}\n{suffix}": 2 / 7,
        "Something else altogether, and of much the same length as the first.": 0,
    }
    versions = spark.createDataFrame(
        [(f"{prefix}ate{suffix}", text) for text in expected], VERSIONS_SCHEMA
    )
    result = compare_versions(versions, ["later"]).select(
        "later", "later_diff.likeness"
    )
    assert dict(result.collect()) == pytest.approx(expected)


def test_handles_duplicates_null_ids_and_clashing_columns_without_udf_or_shuffle(spark):
    rows = [(1, "a\nb"), (1, "a\nb"), (None, " b \r\n\na\na")]
    docs = with_clashing_columns(
        make_documents(spark, rows), "row", "sides", "fingerprint"
    )
    result = fingerprint_documents(docs)
    first, *others = result.collect()
    assert others == [(1, 2, first.fingerprint), (None, 2, first.fingerprint)]
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
    assert fingerprint_documents(make_documents(spark, [])).collect() == []
