"""Detect verbatim overlap between a training corpus and a benchmark using suffix arrays.

The corpus is sharded within its existing partitions, without a shuffle. Each task builds a suffix array per shard
and binary-searches it for every suffix of every benchmark item, one block of items at a time to bound memory usage.
A single pass over the corpus, and therefore a single suffix sort, covers as many blocks as fit in one broadcast.
Larger benchmarks require additional passes, which materialize only their results, never the texts.
"""

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    arrow_udf,
    col,
    collect_set,
    concat,
    concat_ws,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyshelf.joins import lookup_side
from tallyshelf.llm.batches import (
    TokenizedTexts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    run_start_mask,
    split_words,
    slice_texts,
)
from tallyshelf.llm.expressions import (
    doc_id,
    row_key,
    unique_column_name,
    text_or_empty,
)
from tallyshelf.llm.suffix_array import SuffixArray
from tallyshelf.sinks.staging import stage

# Words are runs of ASCII letters, digits and any non-ASCII characters.
SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
BLOCK_BYTES = 8 << 20
BLOCKS_PER_PASS = 8

_OVERLAP_SCHEMA = (
    "struct<n_words: long, longest: struct<length: long, start: long>,"
    " passages: array<struct<start: long, end: long, item_id: string>>>"
)


def find_benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
    blocks_per_pass: int = BLOCKS_PER_PASS,
) -> DataFrame:
    """Return one row per document describing its overlap with the `(item_id, text)` rows of a benchmark.

    A window is `window` consecutive words of an item, or all words of a shorter item. Matching ignores
    ASCII case and punctuation. Positions are zero-based word offsets within the document.

    - `n_words` and `n_hit`: the total word count and the number of words covered by a matching window.
    - `passages`: `(start, end, item_id)` for each contiguous span of words matched by one item.
    - `item_ids`: the distinct ids of the matching items, sorted as strings.
    - `longest_match` and `longest_start`: the longest word sequence that also occurs in an item, even
      if shorter than a window. Ties go to the last match; the start is null if nothing matches.

    Null and empty texts have no words in either input. Long texts are not truncated. Duplicate documents
    and null document ids each produce a row. Items sharing an id are listed once; an item with a null id
    still matches but is omitted from `item_ids`. Extra columns are ignored; an empty benchmark matches nothing.
    """

    def select_overlap(overlap: Column) -> DataFrame:
        keyed_df = documents.select(
            doc_id(), row_key().alias("key"), overlap.alias("overlap")
        )
        return keyed_df.select("doc_id", "key", "overlap.*")

    first_partition, *other_partitions = _partition_benchmark(
        benchmark, block_bytes * blocks_per_pass
    )
    overlap_df = select_overlap(_overlap(_shared(first_partition, block_bytes), window))
    if other_partitions:
        other_overlap_df = (
            _materialize_passes(other_partitions, block_bytes, window, select_overlap)
            .groupBy("key")
            .agg(
                F.max("longest").alias("other_longest"),
                flatten(collect_set(struct("portion", "passages"))["passages"]).alias(
                    "other_passages"
                ),
            )
        )
        overlap_df = overlap_df.join(other_overlap_df, "key").withColumns(
            {
                "longest": greatest("longest", "other_longest"),
                "passages": concat("passages", "other_passages"),
            }
        )
    return overlap_df.withColumn("passages", sort_array("passages")).select(
        "doc_id",
        "n_words",
        _count_covered_words(col("passages")).alias("n_hit"),
        "passages",
        sort_array(array_distinct(array_compact("passages.item_id"))).alias("item_ids"),
        col("longest.length").alias("longest_match"),
        when(col("longest.length") > 0, col("longest.start")).alias("longest_start"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
    blocks_per_pass: int = BLOCKS_PER_PASS,
) -> DataFrame:
    """Drop rows in which `find_benchmark_overlap` finds a matching window, preserving all columns."""
    key_column = unique_column_name(documents, "row_key")

    def select_contaminated_keys(overlap: Column) -> DataFrame:
        return documents.where(F.size(overlap["passages"]) > 0).select(
            row_key().alias(key_column)
        )

    first_partition, *other_partitions = _partition_benchmark(
        benchmark, block_bytes * blocks_per_pass
    )
    clean_df = documents.where(
        F.size(_overlap(_shared(first_partition, block_bytes), window)["passages"]) == 0
    )
    if not other_partitions:
        return clean_df
    hits_df = _materialize_passes(
        other_partitions, block_bytes, window, select_contaminated_keys
    ).select(key_column)
    return (
        clean_df.withColumn(key_column, row_key())
        .join(lookup_side(hits_df, hits_df.count()), key_column, "left_anti")
        .drop(key_column)
    )


def _partition_benchmark(benchmark: DataFrame, bytes_per_pass: int) -> list[DataFrame]:
    """Deduplicate and hash-partition the items into one or more passes of up to roughly `bytes_per_pass` each."""
    items = benchmark.select(
        col("item_id").cast("string"), text_or_empty().alias("text")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    num_passes = total_bytes // bytes_per_pass + 1
    return [
        items.where(pmod(xxhash64("item_id", "text"), lit(num_passes)) == pass_id)
        for pass_id in range(num_passes)
    ]


def _shared(partition_df: DataFrame, block_bytes: int) -> Broadcast:
    """Broadcast the item ids and tokenized blocks, tokenizing once on the driver instead of in every task."""
    item_ids, texts = (
        column.combine_chunks() for column in partition_df.toArrow().columns
    )
    blocks = [
        split_words(texts[rows], SEPARATORS) for rows in slice_texts(texts, block_bytes)
    ]
    return partition_df.sparkSession.sparkContext.broadcast((item_ids, blocks))


def _materialize_passes(
    partitions: list[DataFrame],
    block_bytes: int,
    window: int,
    build_result: Callable[[Column], DataFrame],
) -> DataFrame:
    """Stage and union `build_result` for each partition's overlap, destroying each broadcast once its pass is staged."""
    pass_dfs = []
    for pass_id, partition_df in enumerate(partitions):
        shared = _shared(partition_df, block_bytes)
        pass_dfs.append(
            stage(build_result(_overlap(shared, window))).withColumn(
                "portion", lit(pass_id)
            )
        )
        shared.destroy()
    return reduce(DataFrame.union, pass_dfs)


def _overlap(shared: Broadcast, window: int) -> Column:
    """Return a struct column describing the overlap between `text` and the broadcast benchmark items."""
    if window < 1:
        raise ValueError("a window must have at least one word")

    @arrow_udf(_OVERLAP_SCHEMA)
    def search_shards(texts: pa.Array) -> pa.Array:
        item_ids, blocks = shared.value
        shards = (split_words(texts[rows], SEPARATORS) for rows in slice_texts(texts))
        return pa.concat_arrays(
            [_search_shard(shard, blocks, item_ids, window) for shard in shards]
        )

    return search_shards(text_or_empty())


def _search_block(
    index: SuffixArray, vocabulary: pa.Array, items: TokenizedTexts, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the longest match at each shard position, and window occurrences encoded as `item * size + position`."""
    size = len(index.suffixes)
    shard_token_ids = pc.index_in(items.vocabulary, vocabulary).fill_null(-1).to_numpy()
    pattern = np.insert(shard_token_ids[items.ids], items.offsets[1:], -1)
    item_indices = offsets_to_segment_ids(lengths_to_offsets(items.counts + 1))
    window_sizes = np.minimum(items.counts, window)

    match_lengths = np.zeros(size, np.int64)
    occurrences = [np.zeros(0, np.int64)]
    for length, starts, low, high in index.search(pattern, window):
        # Ranges for the same match length are identical or disjoint, so deduplicate before expanding them.
        _, unique_indices = np.unique(low, return_index=True)
        match_positions = index.suffixes[
            ranges(low[unique_indices], (high - low)[unique_indices])
        ]
        match_lengths[match_positions] = (
            length
            if length < window
            else index.match_lengths(match_positions, pattern, starts, window)
        )
        windows = np.flatnonzero(window_sizes[item_indices[starts]] == length)
        windows = windows[
            np.unique(
                item_indices[starts[windows]] * size + low[windows], return_index=True
            )[1]
        ]
        counts = (high - low)[windows]
        positions = index.suffixes[ranges(low[windows], counts)]
        occurrences.append(
            np.repeat(item_indices[starts[windows]], counts) * size + positions
        )
    return match_lengths, np.concatenate(occurrences)


def _search_shard(
    shard: TokenizedTexts,
    blocks: Sequence[TokenizedTexts],
    item_ids: pa.Array,
    window: int,
) -> pa.StructArray:
    index = SuffixArray(shard)
    size = len(index.suffixes)
    match_lengths = np.zeros(size, np.int64)
    window_sizes = np.zeros(0, np.int64)
    occurrences = [np.zeros(0, np.int64)]
    for items in blocks:
        block_lengths, block_occurrences = _search_block(
            index, shard.vocabulary, items, window
        )
        occurrences.append(len(window_sizes) * size + block_occurrences)
        match_lengths = np.maximum(match_lengths, block_lengths)
        window_sizes = np.append(window_sizes, np.minimum(items.counts, window))

    length, position = np.divmod(
        np.maximum.reduceat(match_lengths * size + np.arange(size), index.text_starts),
        size,
    )
    longest = pa.StructArray.from_arrays(
        [length, position - index.text_starts], ["length", "start"]
    )
    item_indices, start = np.divmod(np.sort(np.concatenate(occurrences)), size)
    passages = _merge_passages(
        item_indices,
        start,
        start + window_sizes[item_indices],
        index.text_starts,
        item_ids,
    )
    return pa.StructArray.from_arrays(
        [shard.counts, longest, passages], ["n_words", "longest", "passages"]
    )


def _merge_passages(
    item_indices: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    text_starts: np.ndarray,
    item_ids: pa.Array,
) -> pa.ListArray:
    """Merge overlapping or adjacent occurrences and group them by text. Input must be sorted by item and start."""
    is_passage_start = run_start_mask(item_indices) | (start > np.roll(end, 1))
    item_indices = item_indices[is_passage_start]
    start = start[is_passage_start]
    end = end[np.roll(is_passage_start, -1)]
    order = np.argsort(start, kind="stable")
    item_indices = item_indices[order]
    start = start[order]
    end = end[order]
    offsets = np.append(np.searchsorted(start, text_starts), len(start))
    text_start = text_starts[offsets_to_segment_ids(offsets)]
    passages = pa.StructArray.from_arrays(
        [start - text_start, end - text_start, item_ids.take(item_indices)],
        ["start", "end", "item_id"],
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), passages)


def _count_covered_words(passages: Column) -> Column:
    """Count the words covered by at least one passage. Passages must be sorted by start."""

    def add_passage(acc: Column, passage: Column) -> Column:
        max_end = greatest(acc["reach"], passage["end"])
        new_words = max_end - greatest(acc["reach"], passage["start"])
        return struct((acc["words"] + new_words).alias("words"), max_end.alias("reach"))

    initial_value = struct(
        lit(0).cast("long").alias("words"), lit(0).cast("long").alias("reach")
    )
    return aggregate(passages, initial_value, add_passage)["words"]
