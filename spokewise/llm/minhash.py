"""Shingle sets and their b-bit MinHash sketches (Li and König, 2010)."""

from dataclasses import dataclass
from itertools import pairwise
from math import sqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from spokewise.llm.batches import (
    list_array,
    sizes_to_offsets,
    get_parent_indices,
    concat_ranges,
    flag_run_starts,
    struct_array,
)
from spokewise.llm.words import (
    WHITESPACE_LOWER_TABLE,
    combine_hashes,
    add_boundary_markers,
    mix64,
    hash_windows,
    hash_words,
)

# A signature stores the two lowest bits of each MinHash value, packed 32 values per long.
PERMUTATIONS = 256
SIGNATURE_LONGS = PERMUTATIONS // 32
SKETCH_SCHEMA = (
    "n_shingles long, digest binary, signature array<long>, bands array<long>"
)

_LOW_BITS_MASK = 0x5555555555555555
_COLLISION_PROBABILITY = 1 / 4
_MULTIPLIERS = (
    mix64(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)).astype(np.uint32) | 1
)


@dataclass(frozen=True)
class SimilaritySettings:
    """The shingle size in words and the minimum Jaccard similarity, in percent, for a match.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than `shingle_words`
    forms a single shingle. A text without words has no shingles and matches nothing.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 5 <= self.percent <= 100:
            raise ValueError(
                "shingle_words must be at least 1, and percent from 5 to 100"
            )

    @property
    def band_rows(self) -> int:
        """The most rows per LSH band with a false negative rate below 1e-5 at the threshold."""
        return max(
            rows
            for rows in range(1, 33)
            if (1 - (self.percent / 100) ** rows) ** (PERMUTATIONS // rows) < 1e-5
        )

    @property
    def least_estimate(self) -> float:
        """The lowest estimate needing exact comparison: six standard errors below the threshold."""
        match_prob = 1 - (1 - self.percent / 100) * (1 - _COLLISION_PROBABILITY)
        std_error = sqrt(match_prob * (1 - match_prob) / PERMUTATIONS) / (
            1 - _COLLISION_PROBABILITY
        )
        return self.percent / 100 - 6 * std_error

    def holds(self, intersection_sizes, sizes, other_sizes):
        """Check elementwise whether the Jaccard similarity meets the threshold."""
        return 100 * intersection_sizes >= self.percent * (
            sizes + other_sizes - intersection_sizes
        )


def build_shingle_sets(
    texts: pa.Array, likeness: SimilaritySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    hashes, offsets = hash_words(texts, WHITESPACE_LOWER_TABLE)
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(
        word_counts - likeness.shingle_words + 1, word_counts > 0
    )
    padded, offsets = add_boundary_markers(
        hashes, offsets, [], [0] * (likeness.shingle_words - 1)
    )
    shingles = hash_windows(padded, likeness.shingle_words)[
        concat_ranges(offsets[:-1], shingle_counts)
    ]
    offsets = sizes_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    unique_indices = np.flatnonzero(
        flag_run_starts(shingles, get_parent_indices(offsets))
    )
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)


def sketch(texts: pa.Array, likeness: SimilaritySettings) -> pa.StructArray:
    """Compute each text's shingle count, 128-bit set digest, packed signature and LSH band keys."""
    shingles, offsets = build_shingle_sets(texts, likeness)
    minhashes = _compute_minhashes(shingles, offsets)
    # Mix the bits first so that different MinHash values have independent low bits.
    low_bits = (mix64(minhashes) & 3).reshape(-1, 32)
    signatures = np.bitwise_or.reduce(
        low_bits << np.arange(0, 64, 2, dtype=np.uint64), axis=1
    )
    num_bands = PERMUTATIONS // likeness.band_rows
    bands = np.arange(num_bands, dtype=np.uint64)
    for row in range(likeness.band_rows):
        bands = combine_hashes(
            bands, minhashes[:, row * num_bands : (row + 1) * num_bands]
        )
    digests = [
        xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(offsets.tolist())
    ]
    row_offsets = np.arange(len(texts) + 1)
    return struct_array(
        n_shingles=np.diff(offsets),
        digest=digests,
        signature=list_array(row_offsets * SIGNATURE_LONGS, signatures.view(np.int64)),
        bands=list_array(row_offsets * num_bands, bands.ravel().view(np.int64)),
    )


def estimate_jaccard(signature: Column, other: Column) -> Column:
    """Estimate Jaccard similarity from two signatures, correcting for random collisions."""
    differences = (signature[i].bitwiseXOR(other[i]) for i in range(SIGNATURE_LONGS))
    mismatches = (bits.bitwiseOR(F.shiftrightunsigned(bits, 1)) for bits in differences)
    return _correct_for_collisions(
        sum(F.bit_count(bits.bitwiseAND(_LOW_BITS_MASK)) for bits in mismatches)
    )


def estimate_jaccard_matrix(signatures: pa.Array) -> np.ndarray:
    """Estimate pairwise Jaccard similarities. The number of signatures must be bounded."""
    packed = (
        signatures.flatten().to_numpy().view(np.uint64).reshape(-1, SIGNATURE_LONGS)
    )
    bits = packed[:, None] ^ packed
    return _correct_for_collisions(
        np.bitwise_count((bits | bits >> 1) & _LOW_BITS_MASK).sum(axis=2)
    )


def alike_in_pairs(
    texts: pa.Array, other_texts: pa.Array, likeness: SimilaritySettings
) -> pa.Array:
    """Check whether the exact Jaccard similarity of each row's text pair meets the threshold."""
    (shingles, offsets), (other_shingles, other_offsets) = build_shingle_sets(
        texts, likeness
    ), build_shingle_sets(other_texts, likeness)
    pairs = zip(
        np.split(shingles, offsets[1:-1]), np.split(other_shingles, other_offsets[1:-1])
    )
    intersection_sizes = np.array(
        [len(np.intersect1d(a, b, assume_unique=True)) for a, b in pairs]
    )
    return pa.array(
        likeness.holds(intersection_sizes, np.diff(offsets), np.diff(other_offsets))
    )


def compute_match_matrix(
    texts: pa.Array, likeness: SimilaritySettings, columns_per_chunk: int = 4096
) -> np.ndarray:
    """Compute pairwise matches by exact Jaccard similarity. The number of texts must be bounded."""
    shingles, offsets = build_shingle_sets(texts, likeness)
    order = np.argsort(shingles)
    is_run_start = flag_run_starts(shingles[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    rows = get_parent_indices(offsets)[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    intersection_sizes = np.zeros((len(texts), len(texts)), np.int64)
    chunk_starts = np.flatnonzero(flag_run_starts(columns // columns_per_chunk))
    for start, end in pairwise([*chunk_starts, len(columns)]):
        incidence = np.zeros(
            (len(texts), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - columns[start]] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    return likeness.holds(
        intersection_sizes, np.diff(offsets)[:, None], np.diff(offsets)
    )


def _compute_minhashes(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each set's minimum hash under each permutation, or zeros for an empty set."""
    non_empty = np.flatnonzero(np.diff(offsets))
    values = (shingles >> 32).astype(np.uint32) | 1
    starts = offsets[non_empty]
    permuted = np.empty_like(values)
    minhashes = np.zeros((len(offsets) - 1, PERMUTATIONS), np.uint64)
    for i, multiplier in enumerate(_MULTIPLIERS):
        np.multiply(values, multiplier, out=permuted)
        minhashes[non_empty, i] = np.minimum.reduceat(permuted, starts)
    return minhashes


def _correct_for_collisions(num_mismatches):
    return 1 - num_mismatches / (PERMUTATIONS * (1 - _COLLISION_PROBABILITY))
