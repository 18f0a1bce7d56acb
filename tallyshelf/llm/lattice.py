"""Sum over all segmentations of words into vocabulary pieces using the forward algorithm."""

import base64
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tallyshelf.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    get_binary_buffers,
    slice_by_size,
)

# (transition key per state, id of the piece ending at each state or -1, maximum piece length).
# A transition key is `256 * parent + last byte`. State 0 is the root.
Trie = tuple[pd.Index, np.ndarray, int]

# Words longer than this many bytes are processed in chunks of this size.
STRETCH_BYTES = 1 << 14


def read_pieces(path: str | Path) -> list[bytes]:
    """Read the pieces of a tiktoken rank file, adding all single bytes so that any word can be segmented."""
    file_pieces = {
        base64.b64decode(line.split()[0])
        for line in Path(path).read_bytes().splitlines()
        if line.strip()
    }
    return sorted((file_pieces | {bytes([byte]) for byte in range(256)}) - {b""})


def build_trie(pieces: list[bytes]) -> Trie:
    states, keys = {b"": 0}, [-1]
    for piece in pieces:
        for length in range(1, len(piece) + 1):
            if piece[:length] not in states:
                states[piece[:length]] = len(keys)
                keys.append(256 * states[piece[: length - 1]] + piece[length - 1])
    state_to_piece = np.full(len(keys), -1)
    state_to_piece[[states[piece] for piece in pieces]] = np.arange(len(pieces))
    return pd.Index(keys), state_to_piece, max(map(len, pieces))


class SegmentationLattice:
    """Lattice over a batch of non-empty words, with a node per byte offset and an edge per matching piece.

    Nodes are ordered by offset, then by descending word length. The nodes at each offset therefore form a
    contiguous slice, which allows vectorizing across words.
    """

    def __init__(self, words: pa.Array, trie: Trie):
        data, starts = get_binary_buffers(words)
        lengths = np.diff(starts)
        longest_first = np.argsort(-lengths, kind="stable")
        self.layers = lengths_to_offsets(np.bincount(lengths)[::-1].cumsum()[::-1])
        offset = offsets_to_segment_ids(self.layers)
        index_in_layer = np.arange(len(offset)) - self.layers[offset]
        self.word = longest_first[index_in_layer]
        self.last_nodes = self.layers[lengths] + np.argsort(longest_first)

        keys, state_to_piece, _ = trie
        remaining_bytes = lengths[self.word] - offset
        byte_index = starts[self.word] + offset
        nodes = np.flatnonzero(remaining_bytes)
        states = np.zeros_like(nodes)
        length = 0
        edges = []
        while len(nodes):
            states = keys.get_indexer(256 * states + data[byte_index[nodes] + length])
            nodes = nodes[states >= 0]
            states = states[states >= 0]
            length = length + 1
            pieces = state_to_piece[states]
            sources = nodes[pieces >= 0]
            edges.append(
                (
                    sources,
                    self.layers[offset[sources] + length] + index_in_layer[sources],
                    pieces[pieces >= 0],
                )
            )
            can_extend = remaining_bytes[nodes] > length
            nodes = nodes[can_extend]
            states = states[can_extend]
        self.source, self.target, self.piece = map(np.concatenate, zip(*edges))

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood per language, given a (pieces, languages) log-probability matrix."""
        return self.forward(log_probabilities[self.piece])[self.last_nodes]

    def expected_counts(
        self, log_probabilities: np.ndarray, languages: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece per language, given each word's language and count."""
        word = self.word[self.source]
        flat_indices = self.piece * log_probabilities.shape[1] + languages[word]
        weights = log_probabilities.ravel()[flat_indices]
        forward = self.forward(weights)
        backward = self.backward(weights)
        posteriors = np.exp(
            forward[self.source]
            + weights
            + backward[self.target]
            - forward[self.last_nodes][word]
        )
        return np.bincount(
            flat_indices, posteriors * counts[word], log_probabilities.size
        ).reshape(log_probabilities.shape)

    def forward(
        self, weights: np.ndarray, initial_sums: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the log-sum over paths to each node. For a single word, `initial_sums` can seed the first nodes."""
        sums = np.zeros((self.layers[-1], *weights.shape[1:]))
        num_seeded = 1
        if initial_sums is not None:
            sums[: (num_seeded := len(initial_sums))] = initial_sums
        layers = zip(self.layers[num_seeded:-1], self.layers[num_seeded + 1 :])
        return self._sum_paths(self.source, self.target, weights, list(layers), sums)

    def backward(
        self, weights: np.ndarray, initial_sums: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the log-sum over paths from each node. For a single word, `initial_sums` can seed the last nodes."""
        sums = np.zeros((self.layers[-1], *weights.shape[1:]))
        num_seeded = 1
        if initial_sums is not None:
            sums[-(num_seeded := len(initial_sums)) :] = initial_sums
        non_final_ranges = list(
            zip(self.layers[:-2], self.layers[:-2] + np.diff(self.layers)[1:])
        )
        return self._sum_paths(
            self.target,
            self.source,
            weights,
            non_final_ranges[::-1][num_seeded - 1 :],
            sums,
        )

    @staticmethod
    def _sum_paths(
        sources: np.ndarray,
        targets: np.ndarray,
        weights: np.ndarray,
        node_ranges: list,
        sums: np.ndarray,
    ):
        """Accumulate log path weights into `sums` in place, one node range at a time."""
        order = np.argsort(targets, kind="stable")
        sources = sources[order]
        weights = weights.take(order, axis=0)
        edge_offsets = lengths_to_offsets(np.bincount(targets, minlength=len(sums)))
        for start, end in node_ranges:
            edges = slice(edge_offsets[start], edge_offsets[end])
            incoming = sums.take(sources[edges], axis=0) + weights[edges]
            sums[start:end] = np.logaddexp.reduceat(
                incoming, edge_offsets[start:end] - edges.start
            )
        return sums


class LongWordLattice:
    """Equivalent of `SegmentationLattice` for one long word, holding only one chunk in memory at a time.

    Each chunk overlaps its neighbours by the maximum piece length and reuses their sums for the shared nodes,
    so segmentations that cross chunk boundaries are fully counted.
    """

    def __init__(self, word: bytes, trie: Trie):
        self._word = word
        self._trie = trie
        self._overlap = trie[2]
        self._starts = range(0, len(word), STRETCH_BYTES)

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        return self._carried_forward(log_probabilities)[-1][-1:]

    def expected_counts(
        self, log_probabilities: np.ndarray, languages: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        lang_log_probs = log_probabilities[:, languages[0]]
        expected = np.zeros_like(log_probabilities)
        *forward_seeds, final_sums = self._carried_forward(lang_log_probs)
        backward_seed = np.zeros(1)
        for start, forward_seed in zip(reversed(self._starts), reversed(forward_seeds)):
            lattice, first, last = self._stretch(start)
            weights = lang_log_probs[lattice.piece]
            forward = lattice.forward(weights, forward_seed)
            backward = lattice.backward(weights, backward_seed)
            ends_in_chunk = (first < lattice.target) & (lattice.target <= last)
            edge_scores = (
                forward[lattice.source] + weights + backward[lattice.target]
            )[ends_in_chunk]
            expected[:, languages[0]] += np.bincount(
                lattice.piece[ends_in_chunk],
                np.exp(edge_scores - final_sums[-1]),
                len(lang_log_probs),
            )
            backward_seed = backward[first : first + self._overlap + 1]
        return expected * counts[0]

    def _stretch(self, start: int) -> tuple[SegmentationLattice, int, int]:
        """Return the lattice for a chunk plus its overlap, and the first and last nodes of the chunk itself."""
        left_overlap = min(start, self._overlap)
        window = self._word[
            start - left_overlap : start + STRETCH_BYTES + self._overlap
        ]
        return (
            SegmentationLattice(pa.array([window]), self._trie),
            left_overlap,
            min(left_overlap + STRETCH_BYTES, len(window)),
        )

    def _carried_forward(self, log_probabilities: np.ndarray) -> list[np.ndarray]:
        """Return the forward sums of the nodes leading up to each chunk start and, finally, to the end of the word."""
        boundary_sums = [np.zeros((1, *log_probabilities.shape[1:]))]
        for start in self._starts:
            lattice, _, last = self._stretch(start)
            sums = lattice.forward(log_probabilities[lattice.piece], boundary_sums[-1])
            boundary_sums.append(sums[max(last - self._overlap, 0) : last + 1].copy())
        return boundary_sums


def build_lattices(
    words: pa.Array, trie: Trie, max_nodes: int
) -> Iterator[tuple[np.ndarray, SegmentationLattice | LongWordLattice]]:
    """Split non-empty words into lattices of bounded size, yielding `(word indices, lattice)` pairs."""
    lengths = pc.binary_length(words).to_numpy()
    short_indices = np.flatnonzero(lengths <= STRETCH_BYTES)
    for rows in slice_by_size(lengths[short_indices], max_nodes):
        yield short_indices[rows], SegmentationLattice(
            words.take(short_indices[rows]), trie
        )
    for row in np.argwhere(lengths > STRETCH_BYTES):
        yield row, LongWordLattice(words[row[0]].as_py(), trie)
