"""Feature extraction for text quality models."""

import numpy as np
import pyarrow as pa

from tallyshelf.llm.batches import (
    segment_sums,
    offsets_to_segment_ids,
    get_binary_buffers,
    run_start_mask,
    splitmix64,
    split_words,
)

_WORD_BUCKETS = 128
_NGRAM_WIDTHS = 4
# One class per ASCII character, plus one shared by all other bytes.
_NUM_BYTE_CLASSES = 129
NUM_FEATURES = 3 + _NGRAM_WIDTHS + _NUM_BYTE_CLASSES + _WORD_BUCKETS


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature vector per text: length, word length, repetition, and character and hashed word frequencies."""
    words, (data, byte_offsets) = split_words(texts), get_binary_buffers(texts)
    word_counts = np.maximum(words.counts, 1)
    byte_counts = np.maximum(np.diff(byte_offsets), 1)
    hashes = words.hashes()
    text_ids = offsets_to_segment_ids(words.offsets)
    word_positions = np.arange(len(hashes)) - words.offsets[text_ids]
    adjacent_repeats = segment_sums(
        (hashes == np.roll(hashes, 1)) & (word_positions > 0), words.offsets
    )

    # Prefix each n-gram key with its text index, so that sorting keeps each text's n-grams in their own segment.
    text_bits = np.uint64(len(texts).bit_length())
    key_prefixes = text_ids.astype(np.uint64) << (np.uint64(64) - text_bits)
    ngrams, repeat_ratios = np.zeros_like(hashes), []
    for _ in range(_NGRAM_WIDTHS):
        ngrams = splitmix64(np.roll(ngrams, 1) * (word_positions > 0) + hashes)
        repeat_ratios.append(
            segment_sums(
                ~run_start_mask(np.sort(key_prefixes | ngrams >> text_bits)),
                words.offsets,
            )
            / word_counts
        )

    char_histograms = _compute_histograms(
        offsets_to_segment_ids(byte_offsets),
        np.minimum(data, _NUM_BYTE_CLASSES - 1),
        len(texts),
        _NUM_BYTE_CLASSES,
    )
    word_histograms = _compute_histograms(
        text_ids, (hashes % _WORD_BUCKETS).astype(np.int64), len(texts), _WORD_BUCKETS
    )
    summary_features = [
        np.log(word_counts) / 10,
        np.log(byte_counts / word_counts) / 3,
        adjacent_repeats / word_counts,
        *repeat_ratios,
    ]
    return np.column_stack(
        [
            *summary_features,
            np.sqrt(char_histograms / byte_counts[:, None]),
            word_histograms / word_counts[:, None],
        ]
    )


def _compute_histograms(
    row_ids: np.ndarray, bin_ids: np.ndarray, num_rows: int, num_bins: int
) -> np.ndarray:
    return np.bincount(
        row_ids * num_bins + bin_ids, minlength=num_rows * num_bins
    ).reshape(num_rows, num_bins)
