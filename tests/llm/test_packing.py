"""Test that packed sequences reproduce the tokenizer's ids exactly, with little padding."""

import struct
from collections import defaultdict
from zlib import crc32

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spokewise.llm import queries
from spokewise.llm.byte_pairs import BytePairEncoder, read_tokenizer
from spokewise.llm.packing import PackingSettings, assemble_sequences, pack_documents
from spokewise.llm.tables import get_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    with_clashing_columns,
)

TOKENIZER_PATH = get_tokenizer_path("byte_bpe_50k.json")
TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
ENCODER = BytePairEncoder(*read_tokenizer(TOKENIZER_PATH))
FRAGMENTS = [*"   \n\t\x1c\x85\xa0 　'sdé9.<漢🚲", "the", "'ll", "<|endoftext|>"]


def ids_of(text, tokenizer=TOKENIZER):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def sequence_lengths(chunks):
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id] and chunk.length > 0
        lengths[chunk.sequence_id] += chunk.length
    return sorted(lengths.values())


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_encoder_matches_reference_tokenizer(texts):
    ids, offsets = ENCODER.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == list(
        map(ids_of, texts)
    )


def test_encoder_supports_other_tokenizer_types():
    path = get_tokenizer_path("word_bpe_49k.json")
    ids, _ = BytePairEncoder(*read_tokenizer(path)).encode(
        pa.array([None, "Two  Bikes"])
    )
    assert ids.tolist() == ids_of("Two  Bikes", Tokenizer.from_file(path))


def test_edge_cases_round_trip_through_multiple_merges(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(random_words(seed, seed % 37)) for seed in range(200)),
    ]
    small_settings = PackingSettings(
        sequence_tokens=64, open_sequences=4, max_padding=3, merge_width=2
    )
    chunks = pack_documents(
        make_documents(spark, enumerate(texts), 5), TOKENIZER_PATH, 7, small_settings
    ).collect()
    rebuilt = defaultdict(bytes)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert len(rebuilt[chunk.doc_id]) == 4 * chunk.start
        rebuilt[chunk.doc_id] += chunk.ids
    assert rebuilt == {
        n: pack_token_ids([*ids_of(text), 7]) for n, text in enumerate(texts)
    }
    assert all(61 <= length <= 64 for length in sequence_lengths(chunks)[1:])


def test_query_packs_every_token_once_and_rarely_splits_documents(
    spark, sample_dir, sample_texts
):
    chunks = queries.packed_sequences(spark, sample_dir).collect()
    ids_by_doc = {doc_id: [*ids_of(text), 0] for doc_id, text in sample_texts}
    packed_counts = dict.fromkeys(ids_by_doc, 0)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        token_ids = ids_by_doc[chunk.doc_id]
        assert (chunk.start, chunk.doc_tokens) == (
            packed_counts[chunk.doc_id],
            len(token_ids),
        )
        assert chunk.ids_crc32 == crc32(
            pack_token_ids(token_ids[chunk.start :][: chunk.length])
        )
        packed_counts[chunk.doc_id] += chunk.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    lengths = sequence_lengths(chunks)
    assert lengths[-1] <= 1024 and sum(lengths) > 0.995 * 1024 * len(lengths)
    assert len(chunks) < 1.15 * sum(
        -(-len(token_ids) // 1024) for token_ids in ids_by_doc.values()
    )


def test_rows_with_duplicate_and_null_ids_are_packed_and_padded(spark):
    rows = [(1, "a"), (1, "a"), (None, None)]
    docs = with_clashing_columns(make_documents(spark, rows), "start", "task", "ids")
    chunks = pack_documents(docs, TOKENIZER_PATH)
    [sequence] = assemble_sequences(chunks, 8, pad_id=9).collect()
    assert sequence.ids == pack_token_ids(
        [*ids_of("a"), 0, *ids_of("a"), 0, 0, 9, 9, 9]
    )
    [power_of_two] = assemble_sequences(chunks.filter("doc_id = 1"), 8).collect()
    assert power_of_two.ids == sequence.ids[:16]


def test_empty_table(spark):
    assert pack_documents(make_documents(spark, []), TOKENIZER_PATH).collect() == []
