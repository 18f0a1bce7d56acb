"""A word-level suffix array over one shard of a corpus."""

from collections.abc import Iterator

import numpy as np

from tallyshelf.llm.batches import TokenizedTexts, lengths_to_offsets, run_start_mask


class SuffixArray:
    """The shard's texts concatenated into one sequence of word ids, with its suffixes in sorted order.

    Each text ends with a unique sentinel, so matches never cross text boundaries.
    """

    def __init__(self, words: TokenizedTexts):
        sentinels = len(words.vocabulary) + np.arange(len(words.counts))
        self.sequence = np.insert(
            words.ids.astype(np.int64), words.offsets[1:], sentinels
        )
        self.text_starts = words.offsets[:-1] + np.arange(len(sentinels))
        self.suffixes = _sort_suffixes(self.sequence)
        self._word_ranges = lengths_to_offsets(np.bincount(self.sequence))

    def search(
        self, pattern: np.ndarray, words: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Binary-search every suffix of `pattern`, extending the match one word at a time up to length `words`.

        Yields the match length, the start positions of the pattern suffixes that match to that length, and
        each one's range `low:high` in `suffixes`. The id -1 matches nothing and must terminate the pattern.
        """
        # The first word's range is precomputed from the word counts, which avoids the widest search.
        starts = np.flatnonzero(pattern >= 0)
        low = self._word_ranges[pattern[starts]]
        high = self._word_ranges[pattern[starts] + 1]
        for depth in range(words):
            if depth:
                target_ids = pattern[starts + depth]
                low = self._first_at_least(target_ids, depth, low, high)
                high = self._first_at_least(target_ids + 1, depth, low, high)
            found = low < high
            if not found.any():
                return
            starts = starts[found]
            low = low[found]
            high = high[found]
            yield depth + 1, starts, low, high

    def match_lengths(
        self, positions: np.ndarray, pattern: np.ndarray, starts: np.ndarray, words: int
    ) -> np.ndarray:
        """Return the full match length at each of the `positions` where `search` matched `words` words from `starts`.

        Extending word by word would take quadratic time for a long item. Instead, the matched spans of both sides
        are ranked by prefix doubling, and each position is compared with the two starts nearest to it in rank.
        """
        shard_indices = _expand_span_positions(positions, words, len(self.sequence))
        pattern_indices = _expand_span_positions(starts, words, len(pattern))
        combined = np.append(self.sequence[shard_indices], pattern[pattern_indices])
        # Give out-of-vocabulary words unique ids so they match nothing, not even each other.
        ranks = _compute_prefix_ranks(
            np.where(combined < 0, -1 - np.arange(len(combined)), combined)
        )
        queries = np.searchsorted(shard_indices, positions)
        candidates = len(shard_indices) + np.searchsorted(pattern_indices, starts)
        candidates = candidates[np.argsort(ranks[-1][candidates])]
        nearest = np.searchsorted(ranks[-1][candidates], ranks[-1][queries]) + np.array(
            [[-1], [0]]
        )
        neighbors = candidates[nearest.clip(0, len(candidates) - 1)]
        lengths = np.zeros_like(nearest)
        for level, rank in reversed(list(enumerate(ranks))):
            lengths += (rank[queries + lengths] == rank[neighbors + lengths]) * (
                1 << level
            )
        return lengths.max(axis=0)

    def _first_at_least(
        self, words: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            below = self.sequence[self.suffixes[middle] + depth] < words[active]
            low[active[below]] = middle[below] + 1
            high[active[~below]] = middle[~below]
            active = active[low[active] < high[active]]
        return low


def _expand_span_positions(starts: np.ndarray, words: int, size: int) -> np.ndarray:
    """Return the positions of `words` words from each start, plus the following word, where a match must end."""
    coverage_deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        starts + words + 1, minlength=size + 1
    )
    return np.flatnonzero(np.cumsum(coverage_deltas))


def _compute_prefix_ranks(sequence: np.ndarray) -> list[np.ndarray]:
    """Rank each suffix by its first 1, 2, 4, ... words, until all ranks are distinct."""
    ranks, keys = [], sequence
    while not ranks or ranks[-1].max() + 1 < len(sequence):
        rank = np.unique(keys, return_inverse=True)[1]
        span = 1 << len(ranks)
        ranks.append(rank.astype(np.int32))
        keys = rank * (len(sequence) + 1)
        keys[:-span] += rank[span:] + 1
    return ranks


def _sort_suffixes(sequence: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those still tied (Larsson and Sadakane, 2007)."""
    length = len(sequence)
    bits_per_word = max(int(sequence.max()).bit_length(), 1)
    span = 63 // bits_per_word
    padded = np.append(sequence, np.zeros(span, np.int64))
    keys = np.zeros(length, np.int64)
    for offset in range(span):
        keys = keys << bits_per_word | padded[offset : offset + length]

    suffixes = np.arange(length)
    tied = np.arange(length)
    ranks = np.empty(length, np.int64)
    while len(tied):
        order = np.argsort(keys)
        starts = suffixes[tied[order]]
        is_run_start = run_start_mask(keys[order])
        suffixes[tied] = starts
        ranks[starts] = np.maximum.accumulate(tied * is_run_start)
        still_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        tied = tied[still_tied]
        starts = starts[still_tied]
        keys = ranks[starts] * length + ranks[starts + span]
        span *= 2
    return suffixes
