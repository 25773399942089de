"""Test MinHash groups against the connected components of an exact all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spokewise.llm import queries
from spokewise.llm.components import find_connected_components
from spokewise.llm.minhash import (
    SimilaritySettings,
    estimate_jaccard_matrix,
    estimate_jaccard,
    sketch,
)
from spokewise.llm.near_duplicates import (
    drop_near_duplicates,
    group_near_duplicates,
    find_edges_by_tile,
    prune_unmatchable_members,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_words,
    with_clashing_columns,
)


def brute_force_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force(rows, shingle_size, threshold_pct):
    shingles = {}
    for doc_id, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {b" ".join(words[i : i + shingle_size]) for i in starts}
    edges = [
        (src, dst)
        for (src, a), (dst, b) in combinations(shingles.items(), 2)
        if a
        and 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b))
        and (100 + threshold_pct) * len(a & b) >= threshold_pct * (len(a) + len(b))
    ]
    component_ids = brute_force_components(shingles, edges)
    return {
        n: (n, len(shingles[n]), component_ids[n], component_ids[n] == n)
        for n in shingles
    }


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = rng.choice(["edit", "change"])
    return words


def test_near_threshold_cluster_edit_chain_and_edge_cases_match_brute_force(spark):
    rng, original, chain_words = (
        random.Random(1),
        random_words(1, 60),
        random_words(2, 80),
    )
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "one\ttwo"]
    texts += [
        " ".join(apply_random_edits(original, rng.choice([2, 2, 3]), rng))
        for _ in range(200)
    ]
    texts += [
        " ".join(chain_words := apply_random_edits(chain_words, 1, rng))
        for _ in range(20)
    ]
    texts += [" ".join(random_words(3, num_words)) for num_words in (102, 87)]
    texts += [" ".join(random_words(4, num_words)) for num_words in (102, 86)]
    texts += [
        " ".join(random_words(5, 100) + random_words(100 + n % 240, 12 + n // 240))
        for n in range(250)
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -50))
    groups = group_near_duplicates(
        make_documents(spark, rows), SimilaritySettings(3, 85), block_bytes=500_000
    )
    assert collect_by_id(groups) == brute_force(rows, 3, 85)


def test_query_matches_brute_force(spark, sample_dir, sample_texts):
    expected = brute_force(sample_texts, 3, 85)
    assert collect_by_id(queries.near_duplicate_groups(spark, sample_dir)) == expected


def test_prunes_templated_pages_that_cannot_match(spark):
    suffixes = [random_words(seed, 12, 10**9) for seed in range(1, 6)]
    suffixes_by_pivot = {1: suffixes, 2: [*suffixes, [*suffixes[0], "more"]]}
    rows = [
        (
            pivot,
            node,
            len(set(suffix)) + 40,
            " ".join(random_words(0, 40, 10**9) + suffix),
        )
        for pivot, pivot_suffixes in suffixes_by_pivot.items()
        for node, suffix in enumerate(pivot_suffixes)
    ]
    members = spark.createDataFrame(
        rows, "pivot long, node long, n_shingles long, text string"
    )
    remaining = prune_unmatchable_members(
        members, spark.range(3).toDF("pivot"), SimilaritySettings(1, 80)
    )
    assert sorted(remaining.select("pivot", "node").collect()) == [(2, 0), (2, 5)]


def test_tiles_of_one_candidate_group_span_partitions_after_shuffle_join(
    spark, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    members = spark.range(64).selectExpr(
        "id % 1 AS pivot",
        "id AS node",
        "id AS label",
        "array_repeat(0L, 8) AS signature",
    )
    edges = find_edges_by_tile(
        members.withColumn("text", F.lit("same")),
        SimilaritySettings(),
        block_bytes=300_000,
    )
    assert (
        len(
            {
                partition_id
                for (partition_id,) in edges.select(F.spark_partition_id()).collect()
            }
        )
        > 3
    )


def test_bit_counts_estimate_similarity_without_bias(spark):
    word_lists = [random_words(seed, 300, 10**9) for seed in range(100)]
    texts = [
        " ".join(part) for words in word_lists for part in (words[:225], words[75:])
    ]
    signatures = sketch(pa.array(texts), SimilaritySettings(1, 80)).field("signature")
    estimates = estimate_jaccard_matrix(signatures)
    overlapping = np.diagonal(estimates, 1)[::2]
    disjoint = np.diagonal(estimates, 2)
    assert (
        overlapping.mean() == pytest.approx(0.5, abs=0.015) and overlapping.std() < 0.05
    )
    assert disjoint.mean() == pytest.approx(0, abs=0.015)
    pair_df = spark.createDataFrame(
        [signatures[:2].to_pylist()], "a array<long>, b array<long>"
    )
    assert (
        pair_df.select(estimate_jaccard(F.col("a"), F.col("b"))).first()[0]
        == estimates[0, 1]
    )


def test_connected_components_of_shuffled_chain_and_random_graph(spark):
    rng = random.Random(3)
    chain = rng.sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *(rng.choices(range(40, 140), k=2) for _ in range(60)),
    ]
    labels = find_connected_components(
        spark.createDataFrame(edges, "node long, other long")
    )
    expected = brute_force_components(range(140), edges)
    assert sorted(labels.collect()) == [
        pair for pair in expected.items() if pair[0] != pair[1]
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    unique_rows = [(1, "a b"), (1, "other"), (3, None), (4, None), (None, "alone")]
    rows = [*unique_rows, (1, "a b"), (2, "A  b"), (None, "a b")]
    column_names = "row", "key", "kept", "node"
    deduplicated = drop_near_duplicates(
        with_clashing_columns(make_documents(spark, rows), *column_names)
    )
    expected = with_clashing_columns(make_documents(spark, unique_rows), *column_names)
    assert sorted(deduplicated.collect(), key=str) == sorted(
        expected.collect(), key=str
    )


def test_empty_table(spark):
    assert group_near_duplicates(make_documents(spark, [])).collect() == []
