"""A suffix array over the word IDs of one shard, with vectorized search for many sequences."""

import numpy as np

from spokewise.llm.batches import flag_run_starts

SENTINEL = 0


class SuffixArray:
    """The suffixes of `tokens`, sorted by at least their first `depth` tokens.

    `SENTINEL` never matches, so it terminates a suffix. It must also be the last token.
    """

    def __init__(self, tokens: np.ndarray, depth: int):
        self._tokens = tokens
        self.order = np.flatnonzero(tokens != SENTINEL)
        rank = tokens.astype(np.int64)
        is_extendable = tokens != SENTINEL
        tied, prefix_len = np.arange(len(self.order)), 1
        # Prefix doubling: suffixes tied on `prefix_len` tokens are ranked by the next `prefix_len`.
        while len(tied) and prefix_len <= depth:
            suffixes = self.order[tied]
            keys = rank[suffixes] << 32 | rank[suffixes + prefix_len]
            sort_order = np.argsort(keys)
            self.order[tied] = suffixes = suffixes[sort_order]
            is_run_start = flag_run_starts(keys[sort_order])
            rank[suffixes] = np.maximum.accumulate(np.where(is_run_start, tied, 0)) + 1
            is_extendable[suffixes] = is_extendable[suffixes + prefix_len]
            is_unique = is_run_start & np.append(is_run_start[1:], True)
            tied = tied[~is_unique & is_extendable[suffixes]]
            prefix_len = 2 * prefix_len

    def longest_matches(
        self, queries: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the longest matching prefix of each `queries[start:start + length]`.

        Returns each match's length and one position where it occurs.
        """
        _, best_lengths, best_positions = self._bisect(
            queries, starts, lengths, after_equal=False
        )
        return best_lengths, best_positions

    def occurrences(
        self, queries: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the `order` range of suffixes starting with each `queries[start:start + length]`."""
        lower_bounds, _, _ = self._bisect(queries, starts, lengths, after_equal=False)
        upper_bounds, _, _ = self._bisect(queries, starts, lengths, after_equal=True)
        return lower_bounds, upper_bounds

    def _bisect(self, queries, starts, lengths, after_equal: bool):
        """Binary search for each query's insertion point and best match length and position.

        The best match is adjacent to the insertion point, and the search probes both neighbours.
        """
        low, best_lengths, best_positions = np.zeros((3, len(starts)), np.int64)
        high = np.full(len(starts), len(self.order))
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            positions = self.order[middle]
            start = starts[active]
            length = lengths[active]
            prefix_lengths = self._shared_prefix(positions, queries, start, length)
            is_smaller = (
                self._tokens[positions + prefix_lengths]
                < queries[start + prefix_lengths]
            )
            search_right = np.where(prefix_lengths == length, after_equal, is_smaller)
            low[active[search_right]] = middle[search_right] + 1
            high[active[~search_right]] = middle[~search_right]
            is_longer = prefix_lengths > best_lengths[active]
            best_lengths[active[is_longer]], best_positions[active[is_longer]] = (
                prefix_lengths[is_longer],
                positions[is_longer],
            )
        return low, best_lengths, best_positions

    def _shared_prefix(self, positions, queries, starts, lengths) -> np.ndarray:
        prefix_lengths = np.zeros(len(positions), np.int64)
        active, offset = np.arange(len(positions)), 0
        while len(active):
            active = active[
                self._tokens[positions[active] + offset]
                == queries[starts[active] + offset]
            ]
            prefix_lengths[active] = offset = offset + 1
            active = active[lengths[active] > offset]
        return prefix_lengths
