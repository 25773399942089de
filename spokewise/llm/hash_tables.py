"""Count tables keyed by 64-bit hashes, aggregated by Spark and stored as sorted arrays.

Tasks pre-aggregate their counts and partition them into shards by hash range, so a hot key costs at
most one entry per slice. The tables grow with the corpus, so they are never collected or broadcast.
Workers memory-map the shards from a shared folder and page in entries on demand. If that folder is
not mounted, as with an object store, or the tables are too large for a machine's page cache,
lookups fall back to a join, which gives the same results.
"""

import mmap
import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import pairwise
from math import ceil
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.batches import (
    MEGABYTE,
    binary_array,
    list_array,
    flag_run_starts,
    iter_slices,
    make_text_udf,
)
from spokewise.llm.frames import checkpoint_to_storage
from spokewise.llm.ngrams import Grams
from spokewise.storage.files import Folder
from spokewise.storage.scratch import materialize, scratch_folder

RUNS_SCHEMA = "shard int, keys binary, counts binary"
SLICE_BYTES = 2 * MEGABYTE

_STORAGE_SCHEMA = "shard long, key long, counts array<long>"
_MAX_TASKS = 20_000
_SHARD_TEXT_BYTES = 12 * MEGABYTE
_BATCH_KEYS = 30_000

CountLookup = Callable[[np.ndarray], np.ndarray]

# A non-empty array of sorted, unique keys, and one row of counts per key.
KeyCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TableLayout:
    """A table's number of counts per key, number of shards, and optional folder to memory-map."""

    width: int
    shards: int
    folder: str | None

    def split(self, sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Partition sorted keys by hash range, returning the shard IDs and their key offsets."""
        shard_ids = ((sorted_keys >> 32) * self.shards >> 32).astype(np.int32)
        starts = np.flatnonzero(flag_run_starts(shard_ids))
        return shard_ids[starts], np.append(starts, len(shard_ids))

    def runs(self, sorted_keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        """Serialize partial counts, one row per shard. They may be fractions summing to integers."""
        shards, offsets = self.split(sorted_keys)
        columns = [
            binary_array(offsets, sorted_keys),
            binary_array(offsets, counts.astype(float)),
        ]
        return pa.record_batch([shards, *columns], names=["shard", "keys", "counts"])

    def summed_runs(
        self, partials: Iterator[KeyCounts], summed_bytes: int
    ) -> Iterator[pa.RecordBatch]:
        """Merge partial counts until they reach `summed_bytes`, then emit them through `runs`."""
        for keys, counts in partials:
            while keys.nbytes + counts.nbytes < summed_bytes and (
                incoming := next(partials, None)
            ):
                keys, counts = _merge_counts(keys, counts, *incoming)
            # Spark retains the last batch, so copy the keys to avoid pinning the whole array.
            for start in range(0, len(keys), _BATCH_KEYS):
                chunk = slice(start, start + _BATCH_KEYS)
                yield self.runs(keys[chunk].copy(), counts[chunk])

    def mapped(self, populated_shards: frozenset[int]) -> CountLookup:
        """Return a lookup over the memory-mapped shard files. Missing keys get zero counts."""

        @cache
        def load_shard(shard: int) -> tuple[np.ndarray, np.ndarray]:
            keys, counts = map(_open_mmap, self._files(shard))
            keys = np.frombuffer(keys, np.uint64)
            counts = np.frombuffer(
                counts, f"u{len(counts) // (len(keys) * self.width)}"
            )
            return keys, counts.reshape(-1, self.width)

        def lookup(keys: np.ndarray) -> np.ndarray:
            unique_keys, inverse = np.unique(keys, return_inverse=True)
            counts = np.zeros((len(unique_keys), self.width))
            shards, offsets = self.split(unique_keys)
            for shard, (start, end) in zip(shards.tolist(), pairwise(offsets.tolist())):
                if shard in populated_shards:
                    counts[start:end] = _lookup_counts(
                        *load_shard(shard), unique_keys[start:end]
                    )
            return counts.take(inverse, axis=0)

        return lookup

    def save(self, shard: int, keys: np.ndarray, counts: np.ndarray) -> None:
        """Write each of a shard's files atomically. Task retries are idempotent."""
        os.makedirs(self.folder, exist_ok=True)
        arrays = keys, counts.astype(np.min_scalar_type(counts.max()))
        for path, array in zip(self._files(shard), arrays):
            temp_path = f"{path}.{uuid4().hex}.draft"
            array.tofile(temp_path)
            os.replace(temp_path, path)

    def _files(self, shard: int) -> list[str]:
        return [f"{self.folder}/{shard:06d}.{suffix}" for suffix in ("keys", "counts")]


@dataclass(frozen=True)
class CountTable:
    """A persisted count table. `entries` holds (`key`, `counts`) rows unless it is memory-mapped."""

    layout: TableLayout
    shards: DataFrame
    entries: DataFrame
    totals: np.ndarray


def plan_layout(
    spark: SparkSession, width: int, text_bytes: int, use_mmap: bool
) -> TableLayout:
    """Choose the layout for a new table built from `text_bytes` bytes of text."""
    folder = (
        Folder(spark, scratch_folder(spark, "counts")).mounted_path
        if use_mmap
        else None
    )
    return TableLayout(width, max(2, ceil(text_bytes / _SHARD_TEXT_BYTES)), folder)


def store_counts(
    runs: DataFrame, layout: TableLayout, summary_fn: Callable[[np.ndarray], np.ndarray]
) -> CountTable:
    """Sum `runs` by key and persist the table. `totals` is the sum of `summary_fn` over shards."""

    def aggregate_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = np.empty(0, np.uint64)
        counts = np.empty((0, layout.width))
        for batch in batches:
            shard = batch["shard"][0].as_py()
            keys = np.concatenate([keys, *_decode_arrays(batch["keys"], np.uint64)])
            counts = np.concatenate(
                [counts.ravel(), *_decode_arrays(batch["counts"], float)]
            )
            order = np.argsort(keys)
            starts = np.flatnonzero(flag_run_starts(keys := keys[order]))
            counts = counts.reshape(-1, layout.width).take(order, axis=0)
            keys = keys[starts]
            counts = np.add.reduceat(counts, starts)
        counts = np.rint(counts).astype(np.int64)
        yield _build_storage_batch(
            pa.array([shard]), pa.nulls(1, pa.int64()), summary_fn(counts)
        )
        if layout.folder:
            layout.save(shard, keys, counts)
        else:
            yield _build_storage_batch(
                pa.nulls(len(keys), pa.int64()), keys.view(np.int64), counts
            )

    partitioned = runs.repartitionById(min(layout.shards, _MAX_TASKS), "shard")
    stored = checkpoint_to_storage(
        partitioned.groupBy("shard").applyInArrow(aggregate_shard, _STORAGE_SCHEMA)
    )
    shards = stored.filter("shard IS NOT NULL")
    totals = summary_fn(np.zeros((0, layout.width), np.int64))
    for pos, total in (
        shards.select(F.posexplode("counts")).groupBy("pos").sum("col").collect()
    ):
        totals.flat[pos] = total
    return CountTable(
        layout, shards, stored.filter("key IS NOT NULL").drop("shard"), totals
    )


def map_with_counts[Result](
    df: DataFrame,
    extract_ngrams: Callable[[pa.Array], Grams],
    tables: dict[int, CountTable],
    compute: Callable[[pa.RecordBatch, Grams, dict[int, np.ndarray]], Result],
    schema: str,
    combine: Callable[[Iterator[Result]], Iterator[pa.RecordBatch]] = iter,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Call `compute` on each slice of `df` with the slice's n-grams and their counts.

    Both `tables` and the counts are keyed by n-gram length. `combine` converts a task's results
    into record batches matching `schema`. If it is omitted, `compute` must return such batches.
    """
    lookup_factories, joined_widths = {}, {}
    for length, table in tables.items():
        if table.layout.folder:
            populated_shards = frozenset(
                shard for (shard,) in table.shards.select("shard").collect()
            )
            lookup_factories[length] = partial(table.layout.mapped, populated_shards)
        else:
            joined_widths[length] = table.layout.width
            df = _join_count_entries(df, extract_ngrams, length, table)

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookups = {
            length: make_lookup() for length, make_lookup in lookup_factories.items()
        }
        for batch in batches:
            for part in map(batch.__getitem__, iter_slices(batch["text"], slice_bytes)):
                for length, width in joined_widths.items():
                    lookups[length] = _build_lookup(part[f"entries_{length}"], width)
                grams = extract_ngrams(part["text"])
                counts = {
                    length: lookup(grams.keys[length])
                    for length, lookup in lookups.items()
                }
                yield compute(part, grams, counts)

    return df.mapInArrow(lambda batches: combine(process_slices(batches)), schema)


def _merge_counts(
    keys: np.ndarray,
    counts: np.ndarray,
    other_keys: np.ndarray,
    other_counts: np.ndarray,
) -> KeyCounts:
    """Merge two `KeyCounts` without re-sorting, which would need several copies of both."""
    positions = keys.searchsorted(other_keys)
    is_new = keys.take(positions, mode="clip") != other_keys
    # Insert a placeholder row for each new key, shifting subsequent positions by one.
    row_indices = np.insert(np.arange(len(keys)), positions[is_new], 0)
    positions += np.cumsum(is_new) - is_new
    keys = keys[row_indices]
    counts = counts.take(row_indices, axis=0)
    keys[positions] = other_keys
    counts[positions] = (
        np.where(is_new[:, None], 0, counts.take(positions, axis=0)) + other_counts
    )
    return keys, counts


def _build_storage_batch(shards, keys, counts: np.ndarray) -> pa.RecordBatch:
    """Build a batch whose rows hold either a shard and its summary, or a key and its counts."""
    offsets = np.arange(len(keys) + 1) * (counts.size // len(keys))
    columns = [shards, keys, list_array(offsets, counts.ravel())]
    return pa.record_batch(columns, names=["shard", "key", "counts"])


def _join_count_entries(
    df: DataFrame,
    extract_ngrams: Callable[[pa.Array], Grams],
    length: int,
    table: CountTable,
) -> DataFrame:
    """Join each row with the table's entries for the n-grams of its text."""

    def extract_keys(texts: pa.Array) -> pa.ListArray:
        grams = extract_ngrams(texts)
        return list_array(grams.offsets, grams.keys[length].view(np.int64))

    indexed = materialize(df.withColumn("number", F.monotonically_increasing_id()))
    keys = F.array_distinct(make_text_udf(lambda: extract_keys, "array<long>")("text"))
    matched = indexed.select("number", F.explode(keys).alias("key")).join(
        table.entries, "key"
    )
    entries = F.collect_list(F.struct("key", "counts")).alias(f"entries_{length}")
    return indexed.join(matched.groupBy("number").agg(entries), "number", "left").drop(
        "number"
    )


def _build_lookup(entries: pa.ListArray, width: int) -> CountLookup:
    keys, counts = entries.flatten().flatten()
    keys, indices = np.unique(keys.to_numpy().view(np.uint64), return_index=True)
    return partial(
        _lookup_counts, keys, counts.flatten().to_numpy().reshape(-1, width)[indices]
    )


def _open_mmap(path: str) -> mmap.mmap:
    # Don't retain the descriptor: a task may map thousands of files, exceeding the open-file limit.
    with open(path, "rb") as file:
        return mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ, trackfd=False)


def _lookup_counts(
    keys: np.ndarray, counts: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    if not len(keys):
        return np.zeros((len(wanted), counts.shape[1]))
    positions = np.minimum(keys.searchsorted(wanted), len(keys) - 1)
    return np.where(
        (keys[positions] == wanted)[:, None], counts.take(positions, axis=0), 0.0
    )


def _decode_arrays(column: pa.BinaryArray, dtype) -> Sequence[np.ndarray]:
    return [np.frombuffer(value.as_buffer(), dtype) for value in column]
