"""Build each document's set of word shingles, ordered by document frequency.

The corpus is hash-partitioned into blocks. Each block emits its distinct shingles for global counting, then sorts
its sets by the returned frequencies. Shingles are recomputed rather than stored, as they are larger than the text.
"""

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from tallyshelf.llm.batches import (
    lengths_to_offsets,
    ranges,
    run_start_mask,
    splitmix64,
    split_words,
)
from tallyshelf.llm.expressions import doc_id, text_or_empty
from tallyshelf.llm.frequencies import MESSAGE_SCHEMA, Routes, decode_frequency_levels

_BLOCKS_PER_BUCKET = 3
# Per-row overhead added to the text size, so that short texts cannot put too many rows in one block.
_ROW_BYTES = 64


def prefix_length(size: int, n_shared: int, threshold: Fraction) -> int:
    """Return the number of shared shingles in a set's prefix, assuming unshared shingles sort first.

    A similar set contains at least `threshold * size` of the shingles, so it must overlap the prefix.
    """
    return n_shared - math.ceil(threshold * size) + 1 if size else 0


def build_ordered_shingle_sets(
    documents: DataFrame, width: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `n_shingles` and the similarity join columns for each row.

    `shared` packs the `n_shared` shingles that may also occur in another row, rarest first, and `prefix`
    lists the leading ones. All three are null if too few are shared for any other row to be similar.
    """
    texts = documents.select(doc_id(), text_or_empty().alias("text"))
    total_bytes = (
        texts.agg(F.sum(octet_length("text") + lit(_ROW_BYTES).cast("long"))).first()[0]
        or 0
    )
    n_blocks = total_bytes // block_bytes + 1
    routes = Routes.to_at_least(math.ceil(n_blocks / _BLOCKS_PER_BUCKET))
    blocked_texts = texts.withColumn("text_hash", xxhash64("text")).withColumn(
        "block", pmod(xxhash64("doc_id", "text_hash"), lit(n_blocks))
    )
    messages = blocked_texts.groupBy("block").applyInArrow(
        lambda block: _count_block_shingles(block, width, routes), MESSAGE_SCHEMA
    )
    return (
        blocked_texts.groupBy("block")
        .cogroup(routes.answers(messages).groupBy("sender"))
        .applyInArrow(
            lambda block, responses: _sort_block_shingles(
                block, responses, width, routes, threshold
            ),
            "doc_id long, text_hash long, n_shingles long, n_shared long, shared binary, prefix array<long>",
        )
    )


def _hash_shingles(block: pa.Table, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    words = split_words(block["text"].combine_chunks())
    window_counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    # Zero-pad each text so that one with fewer than `width` words still yields a single shingle.
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], width), 0)
    starts = ranges(words.offsets[:-1] + width * np.arange(len(block)), window_counts)
    shingles = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        shingles = splitmix64(shingles + padded[starts + offset])
    sorted_shingles = (
        np.sort(shingles[start:end])
        for start, end in pairwise(lengths_to_offsets(window_counts))
    )
    return [hashes[run_start_mask(hashes)] for hashes in sorted_shingles]


def _count_block_shingles(block: pa.Table, width: int, routes: Routes) -> pa.Table:
    cells, counts = np.unique(
        routes.cells(np.concatenate(_hash_shingles(block, width))), return_counts=True
    )
    return routes.messages(block["block"][0].as_py(), cells, counts)


def _sort_block_shingles(
    block: pa.Table,
    responses: pa.Table,
    width: int,
    routes: Routes,
    threshold: Fraction,
) -> pa.Table:
    sets = _hash_shingles(block, width)
    sizes = np.array([len(shingles) for shingles in sets])
    _, cell_indices = np.unique(routes.cells(np.concatenate(sets)), return_inverse=True)
    frequency_levels = decode_frequency_levels(responses)[cell_indices]
    shared_counts, shared, prefixes = ([None] * len(sets) for _ in range(3))
    for row, (shingles, row_levels) in enumerate(
        zip(sets, np.split(frequency_levels, lengths_to_offsets(sizes)[1:-1]))
    ):
        n_shared = int(np.count_nonzero(row_levels))
        if (length := prefix_length(len(shingles), n_shared, threshold)) > 0:
            rarest_first = shingles[
                np.argsort(row_levels, kind="stable")[-n_shared:]
            ].view(np.int64)
            shared_counts[row], shared[row], prefixes[row] = (
                n_shared,
                rarest_first.tobytes(),
                rarest_first[:length],
            )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "text_hash": block["text_hash"],
            "n_shingles": sizes,
            "n_shared": pa.array(shared_counts, pa.int64()),
            "shared": pa.array(shared, pa.binary()),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
        }
    )
