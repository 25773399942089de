"""Extract hashed word n-grams from a slice of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from spokewise.llm.batches import sizes_to_offsets, get_parent_indices, concat_ranges
from spokewise.llm.words import combine_hashes, add_boundary_markers, hash_words

# Arbitrary hashes for the beginning-of-sequence (BOS) and end-of-sequence (EOS) markers.
_BOS_HASH = 0x243F6A8885A308D3
_EOS_HASH = 0x13198A2E03707344


class Grams(NamedTuple):
    """Hashed n-grams, where `keys[n][i]` is the hash of the n-gram ending at position i.

    `offsets` marks where each text starts. A text's tokens are its words plus an EOS marker.
    `tokens` holds their positions, excluding BOS markers, and `texts` holds each token's text index.
    """

    keys: dict[int, np.ndarray]
    offsets: np.ndarray
    tokens: np.ndarray
    texts: np.ndarray

    def sum_per_text(self, token_values: np.ndarray | None = None) -> np.ndarray:
        """Sum `token_values` for each text, or count its tokens if no values are given."""
        return np.bincount(self.texts, token_values)

    def without_repeats(self) -> "Grams":
        """Deduplicate each text's tokens by highest-order n-gram, keeping the first occurrence."""
        dedup_keys = combine_hashes(
            self.texts.view(np.uint64), self.keys[len(self.keys)][self.tokens]
        )
        _, first_indices = np.unique(dedup_keys, return_index=True)
        return self._replace(
            tokens=self.tokens[first_indices], texts=self.texts[first_indices]
        )


def ngrams(
    texts: pa.Array, order: int, translation_table: bytes, stem_chars: int | None = None
) -> Grams:
    """Extract n-grams of every length up to `order`, tokenizing with `hash_words`."""
    hashes, word_offsets = hash_words(texts, translation_table, stem_chars)
    padded, offsets = add_boundary_markers(
        hashes, word_offsets, [_BOS_HASH] * (order - 1), [_EOS_HASH]
    )
    keys = {1: padded}
    for length in range(2, order + 1):
        keys[length] = combine_hashes(np.roll(keys[length - 1], 1), padded)
    token_counts = np.diff(word_offsets) + 1
    return Grams(
        keys,
        offsets,
        concat_ranges(offsets[:-1] + order - 1, token_counts),
        get_parent_indices(sizes_to_offsets(token_counts)),
    )
