"""Fingerprint documents with invertible Bloom lookup tables (Goodrich and Mitzenmacher, 2011).

Each paragraph's digest is added to one cell in each of a sketch's three equal-sized subtables.
Subtracting two versions' sketches cancels their shared paragraphs, regardless of document length.
A digest can be recovered from a pure cell (one that holds a single digest), and removing it from
its other cells exposes more pure cells. If this peeling stalls, both sketches are rebuilt at four
times the size.

The value stored with a digest holds hashes of the paragraph's prefix and suffix. Peeling recovers
it too, which distinguishes an edited paragraph from one that was replaced entirely.

Sketches store only non-empty cells, so the cost scales with the number of paragraphs rather than
the sketch size. Everything runs as per-row SQL expressions, with no Python worker and no shuffle.

A paragraph is a non-blank line with surrounding whitespace trimmed. Order and duplicates are
ignored, and a null text has no paragraphs.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.llm.arrays import let

NUM_SUBTABLES = 3
CELLS_PER_SUBTABLE = 16
AFFIX_CHARS = 24

# An edited paragraph counts as this fraction of a shared one per unchanged prefix or suffix.
_WEIGHT_PER_AFFIX = 1 / 3

_GROWTH_FACTOR = 4
_MAX_CELLS_PER_SUBTABLE = 1 << 29
_PEELING_PASSES = 24


def fingerprint_documents(
    docs: DataFrame, part_cells: int = CELLS_PER_SUBTABLE
) -> DataFrame:
    """Return `doc_id`, `n_paragraphs` and `fingerprint`, the initial sketch as bounded-size text."""
    return compare_versions(docs, [], part_cells).select(
        "doc_id", "n_paragraphs", "fingerprint"
    )


def compare_versions(
    docs: DataFrame, version_cols: Sequence[str], part_cells: int = CELLS_PER_SUBTABLE
) -> DataFrame:
    """Compare each row's `text` with the texts in the columns named by `version_cols`.

    Adds or replaces `n_paragraphs`, `fingerprint` and one `<name>_diff` struct per version. The
    struct holds that version's `fingerprint`, the digests it `removed` and `added`, the number of
    `cells` needed to recover them, and `likeness`, the Jaccard similarity of the paragraph sets.
    An edited paragraph counts as one-third shared per unchanged prefix or suffix, so `likeness` is
    1 only for identical paragraph sets, including empty ones.
    """
    if not 1 <= part_cells <= _MAX_CELLS_PER_SUBTABLE:
        raise ValueError(f"part_cells must be from 1 to {_MAX_CELLS_PER_SUBTABLE}")
    sketches = [
        _sketch_text(F.col(name), part_cells) for name in ("text", *version_cols)
    ]
    sketched_docs = docs.select(
        F.struct("*").alias("row"), F.array(*sketches).alias("sides")
    )
    base = F.col("sides")[0]
    new_cols = {
        "n_paragraphs": F.size(base.entries),
        "fingerprint": _serialize_sketch(base),
    }
    for index, name in enumerate(version_cols, 1):
        new_cols[f"{name}_diff"] = _diff_sketches(
            base, F.col("sides")[index], part_cells
        )
    input_cols = {name: F.col("row")[name] for name in docs.columns}
    return sketched_docs.select(
        *(value.alias(name) for name, value in (input_cols | new_cols).items())
    )


def hash_paragraphs(text: Column) -> Column:
    """Hash each distinct paragraph to a 64-bit `digest` and `ends`, its two 32-bit affix hashes."""

    def hash_paragraph(paragraph: Column) -> Column:
        prefix_hash, suffix_hash = (
            F.crc32(affix_fn(paragraph, F.lit(AFFIX_CHARS)))
            for affix_fn in (F.left, F.right)
        )
        return _named_struct(
            digest=F.xxhash64(paragraph),
            ends=F.shiftleft(prefix_hash, 32) + suffix_hash,
        )

    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    trimmed = F.transform(lines, lambda line: F.btrim(line, F.lit(" \t\r")))
    return F.transform(F.array_distinct(F.array_remove(trimmed, "")), hash_paragraph)


def _sketch_text(text: Column, part_cells: int) -> Column:
    size = F.lit(part_cells)
    return let(
        hash_paragraphs(text),
        lambda entries: _named_struct(
            entries=entries, size=size, cells=_build_sketch(entries, size)
        ),
    )


def _serialize_sketch(sketch: Column) -> Column:
    def serialize_cell(cell: Column) -> Column:
        hex_sums = (
            F.lpad(F.hex(cell[field]), 16, "0")
            for field in ("digests", "ends", "checks")
        )
        return F.concat_ws(
            ":", cell.place, cell.total, F.base64(F.unhex(F.concat(*hex_sums)))
        )

    cells = F.transform(sketch.cells, serialize_cell)
    return F.concat(
        F.lit(f"{NUM_SUBTABLES}x"), sketch.size, F.lit("/"), F.array_join(cells, ",")
    )


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _get_cell_updates(entry: Column, sign: Column, size: Column) -> Column:
    """Return the three cell updates that insert or delete an entry, depending on `sign`."""
    digest = entry.digest
    cell_indices = (
        subtable * size + F.pmod(F.hash(F.lit(subtable), digest), size)
        for subtable in range(NUM_SUBTABLES)
    )
    update = {
        "total": sign,
        "digests": digest,
        "ends": entry.ends,
        "checks": F.xxhash64(digest),
    }
    return F.array(*(_named_struct(place=index, **update) for index in cell_indices))


def _build_sketch(entries: Column, size: Column) -> Column:
    return _sum_cell_updates(
        F.flatten(
            F.transform(entries, lambda entry: _get_cell_updates(entry, F.lit(1), size))
        )
    )


def _sum_cell_updates(updates: Column) -> Column:
    """Aggregate the updates by cell and drop the cells that end up empty."""

    def apply_update(cell: Column, update: Column) -> Column:
        return _named_struct(
            place=cell.place,
            total=cell.total + update.total,
            digests=cell.digests.bitwiseXOR(update.digests),
            ends=cell.ends.bitwiseXOR(update.ends),
            checks=cell.checks.bitwiseXOR(update.checks),
        )

    def aggregate_by_cell(sorted_updates: Column) -> Column:
        def is_boundary(index: Column) -> Column:
            return ~F.get(sorted_updates, index).place.eqNullSafe(
                F.get(sorted_updates, index - 1).place
            )

        def aggregate_groups(boundaries: Column) -> Column:
            def build_cell(end: Column, group_index: Column) -> Column:
                start = boundaries[group_index]
                remaining_updates = F.slice(sorted_updates, start + 2, end - start - 1)
                return F.aggregate(
                    remaining_updates, sorted_updates[start], apply_update
                )

            return F.transform(F.slice(boundaries, 2, F.size(boundaries)), build_cell)

        return let(
            F.filter(F.sequence(F.lit(0), F.size(sorted_updates)), is_boundary),
            aggregate_groups,
        )

    return F.filter(
        let(F.sort_array(updates), aggregate_by_cell), lambda cell: cell.checks != 0
    )


def _peel_sketch(cells: Column, size: Column) -> Column:
    """Peel a sketch, returning the recovered signed entries (`found`) and the remaining `cells`."""

    def peel(state: Column, _: Column) -> Column:
        def remove_entries(entries: Column) -> Column:
            deletions = F.transform(
                entries, lambda entry: _get_cell_updates(entry, -entry.sign, size)
            )
            remaining_cells = _sum_cell_updates(
                F.concat(state.cells, F.flatten(deletions))
            )
            next_state = _named_struct(
                cells=remaining_cells,
                found=F.concat(state.found, entries),
                done=F.lit(False),
            )
            return F.when(F.size(entries) > 0, next_state).otherwise(
                state.withField("done", F.lit(True))
            )

        pure_cells = F.filter(
            state.cells,
            lambda c: (F.abs(c.total) == 1) & (c.checks == F.xxhash64(c.digests)),
        )
        signed_entries = F.transform(
            pure_cells,
            lambda c: _named_struct(digest=c.digests, ends=c.ends, sign=c.total),
        )
        distinct_entries = let(F.sort_array(signed_entries), _deduplicate_sorted)
        return F.when(state.done, state).otherwise(
            let(distinct_entries, remove_entries)
        )

    initial_state = _named_struct(
        cells=cells, found=_empty_entries(), done=F.lit(False)
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_PEELING_PASSES)), initial_state, peel
    )


def _deduplicate_sorted(sorted_values: Column) -> Column:
    # On structs, `array_distinct` would compare every pair.
    return F.filter(
        sorted_values,
        lambda value, index: ~value.eqNullSafe(F.get(sorted_values, index - 1)),
    )


def _empty_entries() -> Column:
    return F.array().cast("array<struct<digest: long, ends: long, sign: int>>")


def _count_shared_affixes(removed: Column, added: Column) -> Column:
    """Count the prefix and suffix hashes that occur in both the removed and the added entries."""

    def count_shared(shift_fn: Callable[[Column, int], Column]) -> Column:
        affix_hashes = (
            F.transform(entries.ends, lambda packed: shift_fn(packed, 32))
            for entries in (removed, added)
        )
        return F.size(F.array_intersect(*affix_hashes))

    return count_shared(F.shiftright) + count_shared(F.shiftleft)


def _diff_sketches(base: Column, other: Column, part_cells: int) -> Column:
    def resize(sketch: Column, size: Column) -> Column:
        return F.when(size == sketch.size, sketch.cells).otherwise(
            _build_sketch(sketch.entries, size)
        )

    def try_decode(result: Column, size: Column) -> Column:
        negated = F.transform(
            resize(other, size), lambda c: c.withField("total", -c.total)
        )
        peeled = _peel_sketch(
            _sum_cell_updates(F.concat(resize(base, size), negated)), size
        )

        def to_result(state: Column) -> Column:
            return _named_struct(
                size=F.when(F.size(state.cells) == 0, size), found=state.found
            )

        return F.when(result.size.isNull(), let(peeled, to_result)).otherwise(result)

    def build_diff(result: Column) -> Column:
        removed = F.filter(result.found, lambda entry: entry.sign > 0)
        added = F.filter(result.found, lambda entry: entry.sign < 0)
        intersection_size = F.size(base.entries) - F.size(removed)
        union_size = F.size(base.entries) + F.size(added)
        similarity = let(
            _WEIGHT_PER_AFFIX * _count_shared_affixes(removed, added),
            lambda partial_overlap: F.try_divide(
                intersection_size + partial_overlap, union_size - partial_overlap
            ),
        )
        diff = _named_struct(
            fingerprint=_serialize_sketch(other),
            removed=F.sort_array(removed.digest),
            added=F.sort_array(added.digest),
            cells=NUM_SUBTABLES * result.size,
            likeness=F.coalesce(similarity, F.lit(1.0)),
        )
        failure = F.raise_error("Not even the largest sketch could be peeled")
        return F.when(result.size.isNull(), failure).otherwise(diff)

    sizes = [part_cells]
    while sizes[-1] * _GROWTH_FACTOR <= _MAX_CELLS_PER_SUBTABLE:
        sizes.append(sizes[-1] * _GROWTH_FACTOR)
    initial_result = _named_struct(size=F.lit(None).cast("int"), found=_empty_entries())
    return F.aggregate(F.lit(sizes), initial_result, try_decode, build_diff)
