"""Candidate filtering and verification within one similarity join tile (at most about a thousand sets)."""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from tallyshelf.llm.batches import (
    segment_sums,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_start_mask,
    splitmix64,
    unpack_column,
)
from tallyshelf.llm.shingles import prefix_length

_WORDS_PER_STEP = 1 << 20


def cluster_tile(tile: pa.Table, threshold: Fraction, orders: int) -> pa.Table:
    """Return the `node`, `root` (smallest node in its component) and `links` count of each linked set in the tile.

    The edges themselves never leave the task, so the output is never larger than the input.
    """
    tile = tile.sort_by("node")
    nodes, sizes, copies, parts = (
        tile[name].to_numpy() for name in ("node", "n_shingles", "copies", "part")
    )
    shingles, offsets = unpack_column(tile["shared"], np.uint64)
    sets = np.split(shingles, offsets[1:-1])

    # Compare each pair only once: under its first common leader, in the tile for its two parts.
    cliques = tile["clique"].to_numpy()
    candidates = np.triu(
        ~_find_overlapping_lists(list(tile["earlier_leaders"].to_numpy()))
        & (cliques[:, None] != cliques),
        1,
    )
    if tile["low"][0] != tile["high"][0]:
        candidates &= parts[:, None] != parts
    for order in range(orders):
        candidates &= _find_overlapping_lists(
            [
                _select_prefix(shared, int(size), threshold, order)
                for shared, size in zip(sets, sizes)
            ]
        )
    left, right = np.nonzero(candidates)
    passes_size_filter = _meets_threshold(
        np.minimum(sizes[left], sizes[right]),
        np.maximum(sizes[left], sizes[right]),
        threshold,
    )
    left = left[passes_size_filter]
    right = right[passes_size_filter]

    intersection_sizes = _overlaps(sets, left, right)
    is_similar = _meets_threshold(
        intersection_sizes, sizes[left] + sizes[right] - intersection_sizes, threshold
    )
    src = np.append(left[is_similar], right[is_similar])
    dst = np.append(right[is_similar], left[is_similar])
    link_counts = np.bincount(src, copies[dst], len(nodes)).astype(np.int64)
    roots = nodes[_find_component_roots(len(nodes), src, dst)]
    return pa.table({"node": nodes, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def find_near_consensus_sets(group: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the sets in the `target` part that are within half the maximum distance of the consensus set.

    The consensus set contains the shingles found in a majority of the sets in part 0. Jaccard distance
    satisfies the triangle inequality, so the matching sets of all parts form a clique.
    """
    shingles, offsets = unpack_column(group["shared"], np.uint64)
    sizes, parts, targets = (
        group[name].to_numpy() for name in ("n_shingles", "part", "target")
    )
    unique_shingles, counts = np.unique(
        shingles[parts[offsets_to_segment_ids(offsets)] == 0], return_counts=True
    )
    consensus = unique_shingles[2 * counts > np.count_nonzero(parts == 0)]
    intersection_sizes = segment_sums(np.isin(shingles, consensus), offsets).astype(
        np.int64
    )
    is_near = _meets_threshold(
        intersection_sizes,
        sizes + len(consensus) - intersection_sizes,
        (1 + threshold) / 2,
    )
    return group.select(["node", "copies", "leader"]).filter(
        is_near & (parts == targets)
    )


def _meets_threshold(
    part: np.ndarray, total: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return part * threshold.denominator >= total * threshold.numerator


def _select_prefix(
    shared: np.ndarray, size: int, threshold: Fraction, order: int
) -> np.ndarray:
    """Return a set's prefix. Order 0 is the input order (rarest first); each other order permutes the hashes."""
    ordered = np.sort(splitmix64(shared + np.uint64(order))) if order else shared
    return ordered[: prefix_length(size, len(shared), threshold)]


def _build_postings(
    token_lists: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the list ids, dense token ids and distinct count of the tokens that occur in at least two lists."""
    list_ids = offsets_to_segment_ids(
        lengths_to_offsets([len(tokens) for tokens in token_lists])
    )
    _, token_ids, counts = np.unique(
        np.concatenate(token_lists), return_inverse=True, return_counts=True
    )
    is_repeated = counts > 1
    mask = is_repeated[token_ids]
    return (
        list_ids[mask],
        (np.cumsum(is_repeated) - 1)[token_ids[mask]],
        int(is_repeated.sum()),
    )


def _build_bitmaps(
    rows: np.ndarray, bits: np.ndarray, height: int, width: int
) -> np.ndarray:
    bitmaps = np.zeros((height, width // 64 + 1), "<u8")
    np.bitwise_or.at(
        bitmaps, (rows, bits >> 6), np.uint64(1) << (bits & 63).astype(np.uint64)
    )
    return bitmaps


def _find_overlapping_lists(token_lists: list[np.ndarray]) -> np.ndarray:
    """Return a boolean matrix of the list pairs that share a token, using a bitmap inverted index."""
    list_ids, token_ids, n_tokens = _build_postings(token_lists)
    inverted_index = _build_bitmaps(token_ids, list_ids, n_tokens, len(token_lists))
    overlap_bitmaps = np.zeros((len(token_lists), inverted_index.shape[1]), "<u8")
    starts = np.flatnonzero(run_start_mask(list_ids))
    overlap_bitmaps[list_ids[starts]] = np.bitwise_or.reduceat(
        inverted_index[token_ids], starts
    )
    return np.unpackbits(
        overlap_bitmaps.view(np.uint8),
        axis=1,
        count=len(token_lists),
        bitorder="little",
    ).view(bool)


def _overlaps(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each candidate pair."""
    intersection_sizes = np.zeros(len(left), np.int64)
    if len(left):
        set_ids, token_ids, n_tokens = _build_postings(sets)
        bitmaps = _build_bitmaps(set_ids, token_ids, len(sets), n_tokens)
        batch_size = _WORDS_PER_STEP // bitmaps.shape[1] + 1
        for start in range(0, len(left), batch_size):
            batch = slice(start, start + batch_size)
            intersection_sizes[batch] = np.bitwise_count(
                bitmaps[left[batch]] & bitmaps[right[batch]]
            ).sum(axis=1)
    return intersection_sizes


def _find_component_roots(count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    roots = np.arange(count)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
