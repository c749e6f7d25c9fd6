"""A word-level suffix array over one corpus shard, with vectorised search."""

from __future__ import annotations

import numpy as np

from towerlake.llm.words import run_starts


def sort_suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first ``depth`` symbols using prefix doubling.

    Symbols must be non-negative, and the last must be unique. Each pass sorts only the suffixes
    that are still tied; in prose, few ties remain after three words.
    """
    size = len(symbols)
    order = np.arange(size)
    rank = np.empty(size, dtype=np.int64)
    tied = np.arange(size)
    keys = symbols.astype(np.int64)
    prefix_length = 1
    symbol_bits = int(symbols.max(initial=1)).bit_length()
    while (prefix_length + 1) * symbol_bits < 64:
        keys <<= symbol_bits
        keys[: max(size - prefix_length, 0)] |= symbols[prefix_length:]
        prefix_length += 1
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = order[tied[key_order]]
        if prefix_length >= depth:
            break
        is_run_start = run_starts(keys[key_order])
        rank[order[tied]] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        keys = rank[order[tied]] * size + rank[order[tied] + prefix_length]
        prefix_length *= 2
    return order


class SuffixArraySearch:
    """Binary search for every suffix of ``queries`` in the suffix array of ``symbols``.

    The occurrences of a phrase form an interval of ``order``, and one binary search combines the
    intervals of two phrases into that of their concatenation. Doubling the phrase length (1, 2,
    4, ...) therefore takes few passes even for very long matches. Negative query symbols are
    sentinels that match nothing. ``queries`` must end with one and contain at most ``depth``
    consecutive non-sentinel symbols.
    """

    def __init__(self, symbols: np.ndarray, queries: np.ndarray, depth: int):
        self.order = sort_suffixes(symbols, depth)
        self._rank = np.empty_like(self.order)
        self._rank[self.order] = np.arange(len(symbols))
        level = symbols[self.order].searchsorted([queries, queries + 1])
        self._levels = [level]
        while (has_match := level[0] < level[1]).any():
            step = 1 << (len(self._levels) - 1)
            starts = np.flatnonzero(has_match[:-step] & has_match[step:])
            previous, level = level, np.zeros_like(level)
            lengths = np.full(len(starts), step)
            level[:, starts] = self._join(
                previous[:, starts], lengths, previous[:, starts + step]
            )
            self._levels.append(level)

    def longest(
        self, max_length: np.ndarray | float = np.inf
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and interval of each suffix's longest match, up to ``max_length``."""
        intervals = np.zeros_like(self._levels[0]) + [[0], [len(self.order)]]
        lengths = np.zeros(intervals.shape[1], dtype=np.int64)
        for power, level in reversed(list(enumerate(self._levels))):
            extension = level[:, np.arange(len(lengths)) + lengths]
            starts = np.flatnonzero(
                (extension[0] < extension[1]) & (lengths + 2**power <= max_length)
            )
            joined = self._join(
                intervals[:, starts], lengths[starts], extension[:, starts]
            )
            has_match = joined[0] < joined[1]
            intervals[:, starts[has_match]] = joined[:, has_match]
            lengths[starts[has_match]] += 2**power
        return lengths, intervals

    def _join(
        self, first: np.ndarray, lengths: np.ndarray, second: np.ndarray
    ) -> np.ndarray:
        """Narrow each interval in ``first`` to occurrences followed by the phrase in ``second``."""
        low, high, offsets = (np.tile(values, 2) for values in (*first, lengths))
        target_ranks = second.ravel()
        active = np.arange(len(low))
        while len(active := active[low[active] < high[active]]):
            mid = (low[active] + high[active]) // 2
            below_target = (
                self._rank[self.order[mid] + offsets[active]] < target_ranks[active]
            )
            low[active[below_target]] = mid[below_target] + 1
            high[active[~below_target]] = mid[~below_target]
        return low.reshape(2, -1)
