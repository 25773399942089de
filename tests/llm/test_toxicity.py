"""Test toxicity scores on held-out labels, injected phrases and edge cases."""

import numpy as np
import pyarrow.parquet as pq

from spokewise.llm import kneser_ney, queries, toxicity
from spokewise.llm.hash_tables import TableLayout, store_counts
from spokewise.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_words,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def test_recall_and_false_positive_rate_on_held_out_documents(
    spark, sample_dir, sample_texts
):
    scored = collect_by_id(queries.toxicity_scores(spark, sample_dir))
    assert len(scored) == len(sample_texts)
    predictions_by_label = {0: [], 1: []}
    for label in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist():
        if (row := scored[label["doc_id"]]).held_out:
            predictions_by_label[label["toxic"]].append(row.predicted)
    assert sum(predictions_by_label[1]) >= 0.75 * len(predictions_by_label[1])
    assert sum(predictions_by_label[0]) <= 0.03 * len(predictions_by_label[0])


def test_learns_toxic_phrase_of_harmless_words_despite_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "BROADCAST_LABELS", 10)

    # The toxic phrase is synthetic: two words that are harmless in reverse order.
    def make_text(seed, is_toxic):
        phrase = ["flat", "tyre"] if is_toxic else ["tyre", "flat"]
        return " ".join(
            [
                *random_words(seed, 20, 300),
                *phrase,
                *random_words(-seed - 10**6, 20, 300),
            ]
        )

    rows = [
        *((n, make_text(n, n % 8 == 0)) for n in range(400)),
        *enumerate(EDGE_CASE_TEXTS, 400),
    ]
    labels = [(n, int(n % 8 == 0 and n < 400)) for n, _ in rows]
    labels += [(0, 0), (1, None), (2, 7), (None, 1), (999, 1)]
    model = fit_toxicity(
        make_documents(spark, rows * 2), spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    test_rows = [(1, make_text(1000, True).upper()), (1, make_text(1001, False))]
    test_rows += [(None, text) for text in EDGE_CASE_TEXTS]
    docs = with_clashing_columns(
        make_documents(spark, test_rows), "score", "label", "toxic"
    )
    toxic_score, *clean_scores = (
        row.score for row in score_toxicity(docs, model).collect()
    )
    assert 0.5 < toxic_score <= 1
    assert len(clean_scores) == len(test_rows) - 1 and all(
        0 <= score < 0.1 for score in clean_scores
    )


def test_task_shuffles_each_ngram_once_across_slices(spark, configure, monkeypatch):
    configure({"spark.sql.shuffle.partitions": "1"})
    shuffled_keys = []

    def spy_store_counts(runs, *args):
        shuffled_keys.append(
            np.frombuffer(b"".join(row["keys"] for row in runs.collect()), np.uint64)
        )
        return store_counts(runs, *args)

    monkeypatch.setattr(kneser_ney, "store_counts", spy_store_counts)
    rows = [(n, " ".join(random_words(n, 2000, vocabulary=20))) for n in range(800)]
    labels = spark.createDataFrame([(n, n % 2) for n, _ in rows], LABELS_SCHEMA)
    fit_toxicity(make_documents(spark, rows), labels)
    assert [len(keys) - len(np.unique(keys)) for keys in shuffled_keys] == [0, 0]


def test_task_flushes_partial_sums_when_buffer_is_full():
    partial_counts = iter(
        [(np.array([0, n], np.uint64), np.array([[1], [n]])) for n in range(9, 0, -1)]
    )
    first_batch = next(
        TableLayout(width=1, shards=2, folder=None).summed_runs(
            partial_counts, summed_bytes=64
        )
    )
    (run,) = first_batch.to_pylist()
    assert np.frombuffer(run["keys"], np.uint64).tolist() == [0, 7, 8, 9]
    assert np.frombuffer(run["counts"]).tolist() == [3, 7, 8, 9]
    assert len(list(partial_counts)) == 6


def test_edge_case_scores_are_independent_of_slice_and_buffer_size(spark, monkeypatch):
    rows = [
        (n % 90, " ".join(random_words(n % 100, 40, vocabulary=30 + n % 2)))
        for n in range(120)
    ]
    rows += [*enumerate(EDGE_CASE_TEXTS, 90), (None, "w1 w2")]
    label_rows = [
        *((n, n % 2) for n in range(90 + len(EDGE_CASE_TEXTS))),
        (0, 1),
        (1, None),
        (None, 1),
    ]
    docs = make_documents(spark, rows * 2)
    labels = spark.createDataFrame(label_rows, LABELS_SCHEMA)

    def fit_and_score(slice_bytes, summed_bytes):
        monkeypatch.setattr(toxicity, "_SLICE_BYTES", slice_bytes)
        monkeypatch.setattr(toxicity, "_SUMMED_BYTES", summed_bytes)
        return score_toxicity(docs, fit_toxicity(docs, labels)).collect()

    single_slice_scores = fit_and_score(2**30, 0)
    assert len({row.log_ratio for row in single_slice_scores}) > 50
    assert fit_and_score(300, 3000) == single_slice_scores


def test_empty_tables(spark):
    docs = make_documents(spark, [(1, "words")])
    model = fit_toxicity(docs, spark.createDataFrame([], LABELS_SCHEMA))
    assert score_toxicity(docs, model).first().score < 0.1
    assert score_toxicity(make_documents(spark, []), model).collect() == []
