"""Deduplicate passages across documents by iteratively doubling a hashed window.

A passage can repeat only if every window inside it does. So each passage is first represented by
its minimizer: the short window with the smallest hash, which is the same for identical passages and
usually for adjacent ones. Only windows that occur in at least two documents are doubled in length
and counted again, until they cover the passage or no candidates remain. No duplicate is missed, yet
the first level shuffles about one window per twenty words, and later ones only remaining candidates.

Windows are counted by partial aggregation and matched by a plain join, whose skewed keys Spark
splits. Full passages, which are the most numerous, need no such join: each is assigned to the
smallest `doc_id` with its 96-bit hash, and is removed from every other document.

Words are split on ASCII whitespace and are case-sensitive.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.llm.batches import (
    list_array,
    concat_ranges,
    flag_run_starts,
    struct_array,
    make_text_udf,
)
from spokewise.llm.frames import (
    select_id_and_text,
    checkpoint_to_storage,
    run_and_checkpoint,
)
from spokewise.llm.words import (
    WHITESPACE_TABLE,
    combine_hashes,
    encode_texts,
    hash_windows,
    find_word_bounds,
    hash_words,
)

# Key rows by ID and text hash, so removals are not mixed up between rows with the same ID.
_ROW_KEYS = ["doc_id", "text_key"]
# A window represents the `count` consecutive passages starting at word `first`.
_WINDOWS_TYPE = "array<struct<key: long, first: int, count: int>>"
_RUNS_TYPE = "array<struct<first: int, count: int>>"
_PASSAGES_TYPE = "array<struct<key: long, guard: int>>"
_REMOVAL_SCHEMA = "n_words long, n_removed long, removed array<struct<start: long, end: long>>, text string"


def remove_repeated_passages(
    docs: DataFrame, passage_words: int = 50, first_window: int = 13
) -> DataFrame:
    """Remove every run of `passage_words` words that also occurs in a document with a smaller ID.

    Returns `doc_id`, `n_words`, `n_removed`, `removed` (`start` and exclusive `end` of each removed
    span, in words) and the remaining `text`, with whitespace preserved. Duplicates are detected on
    the original input, and repeats within one ID are kept. Rows with a null ID pass through
    unchanged and do not affect other rows.
    """
    keyed_df = _select_keyed_texts(docs)
    # Any longer repeat is covered by passages, so doubling can stop at the passage length.
    for level, candidates in _iter_levels(keyed_df, passage_words, first_window):
        if level.length == passage_words:
            break
    passages = make_text_udf(lambda: level.passages, _PASSAGES_TYPE)("text", "runs")
    by_passage = candidates.select("doc_id", F.inline(passages)).groupBy("key", "guard")
    by_first_doc = by_passage.agg(F.min("doc_id").alias("doc_id")).groupBy("doc_id")
    owned_keys_df = checkpoint_to_storage(
        by_first_doc.agg(F.collect_list("key").alias("owned"))
    )
    removal_inputs_df = (
        candidates.drop("text")
        .dropDuplicates(_ROW_KEYS)
        .join(owned_keys_df, "doc_id", "left")
    )
    result_col = make_text_udf(lambda: level.cut, _REMOVAL_SCHEMA)(
        "text", "runs", "owned"
    ).alias("cut")
    return (
        keyed_df.join(removal_inputs_df, _ROW_KEYS, "left")
        .select("doc_id", result_col)
        .select("doc_id", "cut.*")
    )


def find_longest_repeats(
    docs: DataFrame, min_words: int = 50, first_window: int = 13
) -> DataFrame:
    """Return the longest repeat for each ID that shares a run of `min_words` words with another.

    Its length, `words`, is rounded down to `min_words` times a power of two. Doubling continues
    until no candidates remain.
    """
    lengths_df = docs.sparkSession.range(0).selectExpr("id AS doc_id", "0 AS words")
    for level, candidates in _iter_levels(
        _select_keyed_texts(docs), min_words, first_window
    ):
        if level.length > min_words:
            lengths_df = lengths_df.union(
                candidates.select("doc_id", F.lit(level.length // 2))
            )
    return lengths_df.groupBy("doc_id").agg(F.max("words").alias("words"))


@dataclass(frozen=True)
class _Level:
    """Passage, initial window (anchor) and current window sizes, in words, at one level."""

    passage: int
    anchor: int
    length: int

    def doubled(self) -> "_Level":
        overshoots = self.length < self.passage < 2 * self.length
        return replace(self, length=self.passage if overshoots else 2 * self.length)

    def windows(self, texts: pa.Array, runs: pa.Array) -> pa.ListArray:
        """Hash each candidate's window: its anchor, extended right to the passage end, then left.

        A window longer than a passage is a candidate if both of its halves are.
        """
        hashes, offsets = hash_words(texts, WHITESPACE_TABLE)
        starts = self._candidates(runs, offsets)
        if self.length > self.passage:
            midpoints = starts + self.length // 2
            window_starts = starts = starts[
                np.isin(midpoints, starts) & ~np.isin(midpoints, offsets)
            ]
        else:
            anchor_hashes = hash_windows(hashes, self.anchor)
            anchor_starts = _sliding_argmin(
                anchor_hashes, self.passage - self.anchor + 1
            )[starts]
            window_starts = np.minimum(
                anchor_starts, starts + self.passage - self.length
            )
        row_indices = _get_row_indices(starts, offsets)
        run_starts = np.flatnonzero(
            flag_run_starts(window_starts, starts - np.arange(len(starts)))
        )
        window_structs = struct_array(
            key=hash_windows(hashes, self.length)[window_starts[run_starts]].view(
                np.int64
            ),
            first=(starts - offsets[row_indices])[run_starts].astype(np.int32),
            count=np.diff(run_starts, append=len(starts)).astype(np.int32),
        )
        return list_array(np.searchsorted(starts[run_starts], offsets), window_structs)

    def passages(self, texts: pa.Array, runs: pa.Array) -> pa.ListArray:
        """Compute two independent hashes of each candidate passage."""
        hashes, offsets = hash_words(texts, WHITESPACE_TABLE)
        starts = self._candidates(runs, offsets)
        key, guard = (
            hash_windows(word_hashes, self.passage)[starts]
            for word_hashes in (hashes, ~hashes)
        )
        passage_structs = struct_array(
            key=key.view(np.int64), guard=guard.astype(np.int32)
        )
        return list_array(np.searchsorted(starts, offsets), passage_structs)

    def cut(
        self, texts: pa.Array, runs: pa.Array, owned_keys: pa.Array
    ) -> pa.StructArray:
        """Remove each text's candidate passages, except those listed in its `owned_keys`."""
        hashes, offsets = hash_words(texts, WHITESPACE_TABLE)
        starts = self._candidates(runs, offsets)
        keys = hash_windows(hashes, self.passage)[starts]
        owner_rows = np.repeat(
            np.arange(len(texts), dtype=np.uint64), _get_list_lengths(owned_keys)
        )
        owned_hashes = pa.array(
            combine_hashes(owner_rows, owned_keys.flatten().to_numpy().view(np.uint64))
        )
        is_owned = pc.is_in(
            pa.array(
                combine_hashes(_get_row_indices(starts, offsets).view(np.uint64), keys)
            ),
            owned_hashes,
        )
        return _remove_passages(
            texts, starts[~is_owned.to_numpy(zero_copy_only=False)], self.passage
        )

    def _candidates(self, runs: pa.Array, offsets: np.ndarray) -> np.ndarray:
        """Return the index of each candidate's first word, relative to the whole slice.

        At the first level, every passage is a candidate.
        """
        if self.length == self.anchor:
            counts = np.maximum(np.diff(offsets) - self.passage + 1, 0)
            return concat_ranges(
                offsets[:-1], counts * runs.is_valid().to_numpy(zero_copy_only=False)
            )
        run_starts, run_lengths = (
            field.to_numpy() for field in runs.flatten().flatten()
        )
        run_starts = run_starts + np.repeat(offsets[:-1], _get_list_lengths(runs))
        order = np.argsort(run_starts)
        return concat_ranges(run_starts[order], run_lengths[order])


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    return select_id_and_text(docs).withColumn("text_key", F.hash("text"))


def _iter_levels(
    keyed_df: DataFrame, passage_words: int, anchor_words: int
) -> Iterator[tuple[_Level, DataFrame]]:
    """Yield each level with its candidate rows and their `runs`. The last level has no rows."""
    if passage_words < 1 or anchor_words < 1:
        raise ValueError("Passages and windows need at least one word")
    level = _Level(
        passage_words,
        min(anchor_words, passage_words),
        min(anchor_words, passage_words),
    )
    candidates = keyed_df.filter(F.col("doc_id").isNotNull()).withColumn(
        "runs", F.array().cast(_RUNS_TYPE)
    )
    yield level, candidates
    while not candidates.isEmpty():
        candidates = run_and_checkpoint(
            partial(_filter_shared_windows, level), candidates
        )
        level = level.doubled()
        yield level, candidates


def _filter_shared_windows(level: _Level, candidates: DataFrame) -> DataFrame:
    """Keep rows with windows that also occur under another ID, narrowing `runs` to those windows."""
    windows = make_text_udf(lambda: level.windows, _WINDOWS_TYPE)("text", "runs").alias(
        "windows"
    )
    windows_df = checkpoint_to_storage(candidates.select(*_ROW_KEYS, windows)).select(
        *_ROW_KEYS, F.inline("windows")
    )
    keys_df = windows_df.groupBy("key").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared")
    )
    shared_by_row = windows_df.join(
        checkpoint_to_storage(keys_df.filter("is_shared").select("key")), "key"
    ).groupBy(*_ROW_KEYS)
    runs_df = shared_by_row.agg(F.collect_set(F.struct("first", "count")).alias("runs"))
    return candidates.drop("runs").join(runs_df, _ROW_KEYS)


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of `width` hashes, comparing the upper 32 bits."""
    index_mask = np.uint64(0xFFFFFFFF)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return (minima & index_mask).view(np.int64)


def _get_list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def _get_row_indices(word_indices: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, word_indices, "right") - 1


def _remove_passages(
    texts: pa.Array, starts: np.ndarray, passage_words: int
) -> pa.StructArray:
    data, bounds = encode_texts(texts)
    word_starts, _ = find_word_bounds(data.translate(WHITESPACE_TABLE))
    offsets = np.searchsorted(word_starts, bounds)
    ends = starts + passage_words
    row_indices = _get_row_indices(starts, offsets)
    is_span_start = flag_run_starts(row_indices)
    is_span_start[1:] |= starts[1:] > ends[:-1]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    row_indices = row_indices[is_span_start]

    # A word is removed together with its trailing whitespace.
    byte_starts = word_starts[starts]
    byte_ends = np.minimum(
        np.append(word_starts, len(data))[ends], bounds[row_indices + 1] - 1
    )
    segments = [[] for _ in range(len(texts))]
    cursors = bounds[:-1].tolist()
    for row_idx, start, end in zip(
        row_indices.tolist(), byte_starts.tolist(), byte_ends.tolist()
    ):
        segments[row_idx].append(data[cursors[row_idx] : start])
        cursors[row_idx] = end
    tails = (data[start : end - 1] for start, end in zip(cursors, bounds[1:].tolist()))
    cleaned_texts = [
        b"".join([*row_segments, tail]) for row_segments, tail in zip(segments, tails)
    ]
    spans = struct_array(
        start=starts - offsets[row_indices], end=ends - offsets[row_indices]
    )
    return struct_array(
        n_words=np.diff(offsets),
        n_removed=np.bincount(row_indices, ends - starts, len(texts)).astype(np.int64),
        removed=list_array(np.searchsorted(starts, offsets), spans),
        text=pa.array(cleaned_texts, pa.binary()).view(pa.string()),
    )
