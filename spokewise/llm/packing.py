"""Pack tokenized documents into training sequences with online, bounded-space bin packing.

Each task keeps a fixed number of sequences open and assigns documents by best fit. When a document
fits none, the fullest sequence is emitted to make room. Sequences still open when the tasks end are
repacked, several tasks' leftovers at a time. Only those leftovers are ever shuffled.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count, islice, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spokewise.llm.batches import MEGABYTE, iter_slices
from spokewise.llm.byte_pairs import BytePairEncoder, read_tokenizer
from spokewise.llm.frames import select_id_and_text
from spokewise.storage.scratch import materialize

TOKEN_ID_DTYPE = np.dtype("<u4")

_PIECES_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in ("doc_id", "start", "doc_tokens")),
        ("ids", pa.binary()),
        *((name, pa.int64()) for name in ("length", "task", "sequence_id", "offset")),
    ]
)


@dataclass(frozen=True)
class PackingSettings:
    """Settings for sequence packing.

    A document that fits in one sequence is split only if a sequence would otherwise be emitted with
    more than `max_padding` free slots. Leftovers from `merge_width` tasks are repacked together.
    """

    sequence_tokens: int = 1024
    open_sequences: int = 128
    max_padding: int = 8
    merge_width: int = 16

    def __post_init__(self):
        if min(self.sequence_tokens, self.open_sequences, self.max_padding + 1) < 1:
            raise ValueError("Sizes must be positive, and max_padding at least 0")
        if self.merge_width < 2:
            raise ValueError("merge_width must be at least 2")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int = 0,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Tokenize each row with a `tokenizers` file, append `end_id`, and pack every token once.

    Returns one row per document piece: `doc_id`, `start` (token offset in the document),
    `doc_tokens`, `ids` (little-endian uint32), `length`, `sequence_id` and `offset` in the
    sequence, where pieces are contiguous. Null or empty text yields only `end_id`, and rows are not
    deduplicated. At most one sequence needs more than `max_padding` padding tokens. Sequence IDs
    are unique but not consecutive, and depend on how `docs` is partitioned; the result is
    materialized to keep them stable.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    eos_bytes = np.array([end_id], TOKEN_ID_DTYPE).tobytes()

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[_Piece]:
        encoder = BytePairEncoder(*tokenizer.value)
        for batch in batches:
            for row_slice in iter_slices(batch["text"], 4 * MEGABYTE):
                ids, offsets = encoder.encode(batch["text"][row_slice])
                doc_ids = batch["doc_id"][row_slice].to_pylist()
                for doc_id, (start, end) in zip(doc_ids, pairwise(offsets)):
                    id_bytes = (
                        ids[start:end].astype(TOKEN_ID_DTYPE, copy=False).tobytes()
                        + eos_bytes
                    )
                    yield _Piece(doc_id, 0, int(end - start) + 1, id_bytes)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack_partition(
            tokenize_batches(batches),
            settings,
            0,
            TaskContext.get().partitionId(),
            False,
        )

    level_df = materialize(
        select_id_and_text(docs).mapInArrow(
            pack_batches, from_arrow_schema(_PIECES_SCHEMA)
        )
    )
    pieces = level_df
    is_unassigned = F.col("sequence_id").isNull()
    for depth in count(1):
        max_task_id = level_df.where(is_unassigned).agg(F.max("task")).first()[0]
        if max_task_id is None:
            return pieces.where(~is_unassigned).drop("task")
        num_groups = max_task_id // settings.merge_width + 1
        level_df = materialize(
            _repack_leftovers(
                level_df.where(is_unassigned), settings, depth, num_groups
            )
        )
        pieces = pieces.unionByName(level_df)


def assemble_sequences(
    pieces: DataFrame, sequence_tokens: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence, with `sequence_id`, `n_tokens` and `ids`.

    `ids` is padded to `sequence_tokens` unless `n_tokens` is a power of two.
    """
    ordered_ids = F.sort_array(F.collect_list(F.struct("offset", "ids"))).ids
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.aggregate(ordered_ids, F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
    )
    padding = F.lit(np.array([pad_id], TOKEN_ID_DTYPE).tobytes())
    padded_ids = F.rpad("ids", sequence_tokens * TOKEN_ID_DTYPE.itemsize, padding)
    is_power_of_two = F.bit_count("n_tokens") == 1
    return sequences.withColumn(
        "ids", F.when(is_power_of_two, sequences.ids).otherwise(padded_ids)
    )


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // TOKEN_ID_DTYPE.itemsize

    def part(self, start: int, end: int) -> "_Piece":
        ids = self.ids[start * TOKEN_ID_DTYPE.itemsize : end * TOKEN_ID_DTYPE.itemsize]
        return self._replace(start=self.start + start, ids=ids)


@dataclass
class _Sequence:
    free: int
    pieces: list[_Piece] = field(default_factory=list)

    def add(self, piece: _Piece) -> "_Sequence":
        self.pieces.append(piece)
        self.free -= piece.length
        return self


class _OpenSequences:
    """Sequences with remaining capacity, sorted fullest first."""

    def __init__(self, settings: PackingSettings, limit: int):
        self._size = settings.sequence_tokens
        self._max_padding = settings.max_padding
        self._limit = limit
        self.open: list[_Sequence] = []

    def place_all(self, pieces: Iterable[_Piece]) -> Iterator[_Sequence]:
        """Pack the pieces in order, yielding each sequence as it is closed."""
        for piece in pieces:
            aligned_length = piece.length - piece.length % self._size
            for start in range(0, aligned_length, self._size):
                yield _Sequence(self._size).add(piece.part(start, start + self._size))
            if aligned_length < piece.length:
                yield from self._place(piece.part(aligned_length, piece.length))

    def leftovers(self) -> list[_Piece]:
        return [piece for sequence in self.open for piece in sequence.pieces]

    def _place(self, piece: _Piece) -> Iterator[_Sequence]:
        if len(self.open) == self._limit and self.open[-1].free < piece.length:
            fullest = self.open.pop(0)
            if (free_slots := fullest.free) > self._max_padding:
                fullest.add(piece.part(0, free_slots))
                piece = piece.part(free_slots, piece.length)
            yield fullest
        best_idx = bisect_left(self.open, piece.length, key=attrgetter("free"))
        sequence = (
            self.open.pop(best_idx)
            if best_idx < len(self.open)
            else _Sequence(self._size)
        )
        if sequence.add(piece).free:
            insort(self.open, sequence, key=attrgetter("free"))
        else:
            yield sequence


def _repack_leftovers(
    leftovers: DataFrame, settings: PackingSettings, depth: int, num_groups: int
) -> DataFrame:
    """Bucket leftovers by task ID modulo `num_groups`, and pack each group longest first."""

    def pack_group(group: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("start", "ascending"),
        ]
        rows = group.sort_by(sort_keys).select(_Piece._fields).to_pylist()
        pieces = (_Piece(**row) for row in rows)
        task_id = group["task"][0].as_py()
        return pa.Table.from_batches(
            _pack_partition(pieces, settings, depth, task_id, num_groups == 1),
            _PIECES_SCHEMA,
        )

    bucketed_df = leftovers.withColumn("task", F.col("task") % num_groups)
    return bucketed_df.groupBy("task").applyInArrow(
        pack_group, from_arrow_schema(_PIECES_SCHEMA)
    )


def _pack_partition(
    pieces: Iterable[_Piece],
    settings: PackingSettings,
    depth: int,
    task_id: int,
    is_final: bool,
) -> Iterator[pa.RecordBatch]:
    """Pack one task's pieces. Leftovers get a null `sequence_id`, except in the final pass."""
    packer = _OpenSequences(settings, settings.open_sequences)

    def iter_sequences() -> Iterator[_Sequence]:
        yield from packer.place_all(pieces)
        if is_final:
            final_packer = _OpenSequences(settings, limit=1)
            yield from final_packer.place_all(packer.leftovers())
            yield from final_packer.open

    def iter_rows() -> Iterator[tuple]:
        for sequence_id, sequence in enumerate(
            iter_sequences(), depth << 58 | task_id << 32
        ):
            offset = 0
            for piece in sequence.pieces:
                yield *piece, piece.length, task_id, sequence_id, offset
                offset += piece.length
        if not is_final:
            yield from (
                (*piece, piece.length, task_id, None, None)
                for piece in packer.leftovers()
            )

    rows = iter_rows()
    while batch_rows := list(islice(rows, 2048)):
        yield pa.record_batch(list(map(list, zip(*batch_rows))), schema=_PIECES_SCHEMA)
