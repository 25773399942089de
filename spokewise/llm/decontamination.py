"""Find benchmark text in a training corpus with suffix arrays, and drop contaminated documents.

Each task splits its documents into shards, builds a suffix array over each shard's words, and
binary-searches it for every suffix of every benchmark item. The corpus is never shuffled. The
benchmark is broadcast in blocks of a target size, with one pass over the corpus per block.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.llm.batches import (
    MEGABYTE,
    list_array,
    get_parent_indices,
    concat_ranges,
    flag_run_starts,
    iter_slices,
    struct_array,
    make_text_udf,
)
from spokewise.llm.frames import wrap_in_struct, select_id_and_text
from spokewise.llm.suffix_array import SENTINEL, SuffixArray
from spokewise.llm.words import (
    ALPHANUMERIC_LOWER_TABLE,
    add_boundary_markers,
    hash_words,
)
from spokewise.storage.scratch import materialize

WINDOW_WORDS = 10
BLOCK_BYTES = 8 * MEGABYTE
SHARD_BYTES = 4 * MEGABYTE


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find document spans matching `window` consecutive words of an item, or all of a shorter item.

    `benchmark` has `item_id` and `text`. Returns `doc_id`, `n_words`, `spans` (`start`, exclusive
    `end` and `item_id` of each match, in words), `n_hit` (words covered by any span), `item_ids`
    and `contaminated`. Items without words match nothing, duplicate items count once, and items
    with a null id produce spans but are not listed in `item_ids`.
    """
    return _with_contamination_spans(
        select_id_and_text(docs), benchmark, window, block_bytes
    ).select(
        "row.doc_id",
        "n_words",
        "spans",
        _count_covered_words(F.col("spans")).alias("n_hit"),
        F.sort_array(F.array_distinct(F.array_compact("spans.item_id"))).alias(
            "item_ids"
        ),
        (F.size("spans") > 0).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows of `docs` that `find_contamination` does not flag, including null texts."""
    docs_with_spans = _with_contamination_spans(docs, benchmark, window, block_bytes)
    return docs_with_spans.filter(F.size("spans") == 0).select("row.*")


def longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Find the longest exact match in the corpus for each suffix of each benchmark item.

    Returns `item_id`, `item_start`, `length` and one match location (`doc_id` and `doc_start`).
    Offsets and lengths are in words. Suffixes whose first word is not in the corpus are omitted.
    """
    schema = f"item_id {_get_item_id_type(benchmark)}, item_start long, length long, "
    schema += "doc_id long, doc_start long"

    def search_block(block: Broadcast) -> DataFrame:
        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            benchmark_index = _BenchmarkIndex(*block.value)
            for batch in batches:
                for shard in iter_slices(batch["text"], SHARD_BYTES):
                    yield benchmark_index.longest_in(
                        batch["doc_id"][shard], batch["text"][shard]
                    )

        return select_id_and_text(docs).mapInArrow(search_shards, schema)

    matches, *remaining_matches = map(
        search_block, _broadcast_benchmark_blocks(benchmark, block_bytes)
    )
    for block_matches in remaining_matches:
        matches = matches.unionByName(block_matches)
    best_match = F.max(F.struct("length", "doc_id", "doc_start")).alias("best")
    suffix_keys = ["item_id", "item_start"]
    return matches.groupBy(*suffix_keys).agg(best_match).select(*suffix_keys, "best.*")


class _BenchmarkIndex:
    """One benchmark block encoded as word ids, with one entry per suffix."""

    def __init__(self, ids: pa.Array, texts: pa.Array):
        hashes, offsets = hash_words(texts, ALPHANUMERIC_LOWER_TABLE)
        self._ids = ids
        self._vocabulary = pc.unique(pa.array(hashes))
        self._tokens, _ = self._numbered(hashes, offsets)
        self._starts = np.flatnonzero(self._tokens != SENTINEL)
        self._item = get_parent_indices(offsets)
        self._before = np.arange(len(hashes)) - offsets[self._item]
        self._item_words = np.diff(offsets)[self._item]
        self._lengths = self._item_words - self._before

    def longest_in(self, doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        suffix_array, offsets = self._index(texts)
        match_lengths, positions = suffix_array.longest_matches(
            self._tokens, self._starts, self._lengths
        )
        hits = np.flatnonzero(match_lengths)
        doc_indices = np.searchsorted(offsets, positions[hits], "right") - 1
        return pa.record_batch(
            {
                "item_id": self._ids.take(self._item[hits]),
                "item_start": self._before[hits],
                "length": match_lengths[hits],
                "doc_id": doc_ids.take(doc_indices),
                "doc_start": positions[hits] - offsets[doc_indices],
            }
        )

    def spans_in(self, texts: pa.Array, window: int) -> pa.StructArray:
        suffix_array, offsets = self._index(texts)
        match_lengths, _ = suffix_array.longest_matches(
            self._tokens, self._starts, self._lengths
        )
        min_lengths = np.minimum(self._item_words, window)
        hits = np.flatnonzero(match_lengths >= min_lengths)
        lower, upper = suffix_array.occurrences(
            self._tokens, self._starts[hits], min_lengths[hits]
        )
        # Deduplicate windows that repeat within an item so each is located only once.
        windows = np.unique(
            [self._item[hits], min_lengths[hits], lower, upper - lower], axis=1
        )
        item, size = np.repeat(windows[:2], windows[3], axis=1)
        start = suffix_array.order[concat_ranges(windows[2], windows[3])]
        item, start, end = _merge_spans_per_item(item, start, start + size)
        doc_offset = offsets[np.searchsorted(offsets, start, "right") - 1]
        spans = struct_array(
            start=start - doc_offset, end=end - doc_offset, item_id=self._ids.take(item)
        )
        return struct_array(
            n_words=np.diff(offsets) - 1,
            spans=list_array(np.searchsorted(start, offsets), spans),
        )

    def _index(self, texts: pa.Array) -> tuple[SuffixArray, np.ndarray]:
        tokens, offsets = self._numbered(*hash_words(texts, ALPHANUMERIC_LOWER_TABLE))
        return SuffixArray(tokens, self._lengths.max(initial=1)), offsets

    def _numbered(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map hashes to word ids, with `SENTINEL` to stop matches at text ends and unknown words."""
        word_ids = pc.add(pc.index_in(pa.array(hashes), self._vocabulary), 1).fill_null(
            SENTINEL
        )
        return add_boundary_markers(word_ids.to_numpy(), offsets, [], [SENTINEL])


def _merge_spans_per_item(
    item: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Merge each item's overlapping or adjacent windows and sort the spans by start offset."""
    item, start, end = np.array([item, start, end])[:, np.lexsort((start, item))]
    is_span_start = flag_run_starts(item)
    is_span_start[1:] |= start[1:] > end[:-1]
    spans = np.array(
        [item[is_span_start], start[is_span_start], end[np.roll(is_span_start, -1)]]
    )
    return spans[:, np.argsort(spans[1])]


def _with_contamination_spans(
    docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    if window < 1:
        raise ValueError("window must be at least 1")
    spans_type = f"array<struct<start: long, end: long, item_id: {_get_item_id_type(benchmark)}>>"

    def search_block(df: DataFrame, block: Broadcast) -> DataFrame:
        def prepare():
            benchmark_index = _BenchmarkIndex(*block.value)
            return lambda texts: benchmark_index.spans_in(texts, window)

        find_spans = make_text_udf(
            prepare, f"n_words long, spans {spans_type}", SHARD_BYTES
        )
        spans = F.sort_array(F.concat("spans", "found.spans")).alias("spans")
        return df.withColumn("found", find_spans("row.text")).select(
            "row", "found.n_words", spans
        )

    df = wrap_in_struct(docs).withColumn("spans", F.array().cast(spans_type))
    for block_index, block in enumerate(
        _broadcast_benchmark_blocks(benchmark, block_bytes)
    ):
        df = search_block(materialize(df) if block_index else df, block)
    return df


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[Broadcast]:
    """Broadcast the distinct items' ids and texts in one or more blocks of about `block_bytes`."""
    items = benchmark.select("item_id", "text").filter(F.col("text") != "")
    items = materialize(items.distinct())
    total_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    num_blocks = ceil(total_bytes / block_bytes)
    for block_index in range(num_blocks):
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_index
        )
        columns = [column.combine_chunks() for column in block.toArrow().columns]
        yield benchmark.sparkSession.sparkContext.broadcast(columns)


def _get_item_id_type(benchmark: DataFrame) -> str:
    return benchmark.schema["item_id"].dataType.simpleString()


def _count_covered_words(sorted_spans: Column) -> Column:
    def add_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc.reach, span.end)
        word_count = acc.words + max_end - F.greatest(acc.reach, span.start)
        return F.struct(word_count.alias("words"), max_end.alias("reach"))

    zero = F.lit(0).cast("long")
    return F.aggregate(
        sorted_spans, F.struct(zero.alias("words"), zero.alias("reach")), add_span
    ).words
