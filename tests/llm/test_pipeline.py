"""Test end to end that the packed sequences reflect every pipeline stage."""

import struct
from collections import defaultdict

from tokenizers import Tokenizer

import corpus_pipeline
from spokewise.llm.tables import get_tokenizer_path

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, row string"
)

# Synthetic texts; the e-mail address is fictitious.
STORY = " ".join(
    f"rider {rider} passes the {landmark}"
    for rider in "abcdef"
    for landmark in "uvwxyz"
)
QUESTION = "which of these ten stations lies closest to the old river bridge"
TEXTS = {
    1: STORY,
    2: STORY,
    3: STORY + " again",
    4: f"They asked: {QUESTION.title()}?",
    5: "write to ann@example.org about the bike",
    6: "1234 5678",
    7: None,
    8: "",
    9: "la bicicleta está en la estación " * 2000,
    None: "a text without an id",
}


def write_corpus(spark, corpus_dir, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(2).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    benchmark = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    benchmark.coalesce(1).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_only_clean_masked_texts_are_packed(spark, tmp_path, monkeypatch):
    rows = [
        (n, text, {1: "en", 9: "es"}.get(n), None, None, "mine")
        for n, text in TEXTS.items()
    ]
    stage_inputs = []

    def spy_on(stage):
        return lambda spark, docs, corpus_dir: stage_inputs.append(docs) or stage(
            spark, docs, corpus_dir
        )

    stages = [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    chunks = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [*rows, rows[0]]))
    ids_by_doc = defaultdict(list)
    for chunk in chunks.orderBy("start").collect():
        ids_by_doc[chunk.doc_id] += struct.unpack(f"<{chunk.length}I", chunk.ids)
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    expected = {
        1: STORY,
        5: "write to <EMAIL> about the bike",
        9: TEXTS[9],
        None: TEXTS[None],
    }
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    } == expected
    assert all(docs.dtypes == stage_inputs[0].dtypes for docs in stage_inputs)
    assert all(row.n_chars == len(row.text) for row in stage_inputs[-1].collect())


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
