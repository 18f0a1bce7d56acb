"""Task-local text utilities: split Arrow batches into size-bounded slices and tokenize them with NumPy."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITESPACE = b" \t\n\x0b\x0c\r"
# Approximate amount of text a task processes at once, which bounds the size of its intermediate arrays.
SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of dictionary-encoded texts. The words of text i are `vocabulary[ids[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word occurrence. Hashes are stable across tasks."""
        vocabulary_hashes = map(xxhash.xxh3_64_intdigest, self.vocabulary.to_pylist())
        return np.fromiter(vocabulary_hashes, np.uint64, len(self.vocabulary))[self.ids]


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> TokenizedTexts:
    """Lowercase A-Z and split on spaces and the given ASCII separators. Null texts produce no words."""
    data, text_offsets = get_binary_buffers(
        pc.binary_join_element_wise(texts.cast(pa.binary()).fill_null(b""), b"", b" ")
    )
    normalized = data.tobytes().translate(
        bytes.maketrans(separators, b" " * len(separators)).lower()
    )
    word_boundaries = np.flatnonzero(
        np.diff(np.frombuffer(normalized, np.uint8) != ord(" "), prepend=False)
    )
    starts = word_boundaries[0::2]
    ends = word_boundaries[1::2]
    words = build_binary_array(
        normalized.translate(None, b" "), lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
    )


def slice_texts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices with at most `max_bytes` of text each, excluding the last row of the slice."""
    for row_slice in slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes
    ):
        yield row_slice
        # Arrow's pool retains freed memory, which NumPy cannot reuse and an idle worker would keep allocated.
        pa.default_memory_pool().release_unused()


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return row slices with a total size of at most `limit` each, excluding the last row of the slice."""
    starts = np.flatnonzero(run_start_mask(lengths_to_offsets(sizes)[:-1] // limit))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def packed(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize numeric lists as binary values, which Spark can transfer without per-element overhead."""
    return build_binary_array(values.tobytes(), offsets * values.itemsize)


def unpack_column(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a column created by `packed` into its values and offsets."""
    data, offsets = get_binary_buffers(column.combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    sums = np.zeros(len(offsets) - 1)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=np.float64)
    return sums


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a fixed permutation of the unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
