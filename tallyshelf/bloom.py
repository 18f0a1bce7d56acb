"""A Bloom filter over ids, used to pre-filter the large side of a join before the shuffle.

It helps when the other side has too many rows to broadcast: each id costs at most two bytes instead of a full row.
Spark only injects its own runtime filters when that side is a few megabytes. All bits for an id fall in one 64-bit
word, so the filter is built with a bitwise aggregate and probed with a single lookup, both within generated code.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    collect_list,
    isnotnull,
    lit,
    map_from_entries,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from tallyshelf import joins
from tallyshelf.sinks.staging import stage

# The false positive rate is about 1 in 200 at BITS_PER_ID and about 1 in 5 at MIN_BITS_PER_ID.
BITS_PER_ID = 16
MIN_BITS_PER_ID = 4
# Each row stores 1 KiB of the filter, which caps the broadcast at 64 MiB.
MAX_ROWS = 65_536

_WORDS_PER_BLOCK = 128
_NUM_HASHES = 4


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter. `table` stores its 64-bit words in up to `rows` indexed rows, one per block."""

    table: DataFrame
    rows: int

    @staticmethod
    def capacity() -> int:
        """Return the maximum number of ids for which a broadcastable filter is still effective."""
        return _max_filter_rows() * _WORDS_PER_BLOCK * 64 // MIN_BITS_PER_ID

    @classmethod
    def of(cls, df: DataFrame, column: str, count: int) -> BloomFilter:
        """Build a filter from a column with approximately `count` distinct ids."""
        rows = max(
            min(
                math.ceil(count * BITS_PER_ID / 64 / _WORDS_PER_BLOCK),
                _max_filter_rows(),
            ),
            1,
        )
        row_index, word_index, bitmask = _place(column, rows)
        bits_by_word = map_from_entries(collect_list(struct("word", "bits")))
        word_indices = sequence(lit(0), lit(_WORDS_PER_BLOCK - 1))
        table = (
            df.groupBy(row_index.alias("_row"), word_index.alias("word"))
            .agg(bit_or(bitmask).alias("bits"))
            .groupBy("_row")
            .agg(bits_by_word.alias("filled"))
            .select(
                "_row",
                transform(word_indices, lambda i: zeroifnull(col("filled")[i])).alias(
                    "_words"
                ),
            )
        )
        return cls(stage(table), rows)

    def thin_out(self, df: DataFrame, column: str) -> DataFrame:
        """Return all rows whose id is in the filter, plus a few false positives, without a shuffle."""
        return self._probe(df, column, "left_semi")

    def ruled_out(self, df: DataFrame, column: str) -> DataFrame:
        """Return exactly the rows that `thin_out` drops. Their ids are definitely not in the filter."""
        return self._probe(df, column, "left_anti")

    def _probe(self, df: DataFrame, column: str, how: str) -> DataFrame:
        row_index, word_index, bitmask = _place(column, self.rows)
        might_contain = (col("_row") == row_index) & (
            col("_words")[word_index].bitwiseAND(bitmask) == bitmask
        )
        return df.join(joins.lookup_side(self.table, self.rows), might_contain, how)


def flag_members(
    df: DataFrame, members_df: DataFrame, column: str, flag_column: str
) -> DataFrame:
    """Add `flag_column`, true where the id is in `members_df`. Each row appears once, and null ids never match.

    A small `members_df` is broadcast. For a larger one, a Bloom filter is broadcast instead, so only matching rows
    and a few false positives are shuffled. All rows are shuffled only when the filter's capacity is exceeded.
    """
    count = members_df.count()
    flags_df = members_df.select(column, lit(True).alias(flag_column)).distinct()
    if joins.BROADCAST_ROWS < count <= BloomFilter.capacity():
        bloom_filter = BloomFilter.of(members_df, column, count)
        candidates_df = bloom_filter.thin_out(df, column).join(flags_df, column, "left")
        flagged_df = candidates_df.unionByName(
            bloom_filter.ruled_out(df, column), allowMissingColumns=True
        )
    else:
        flagged_df = df.join(joins.lookup_side(flags_df, count), column, "left")
    return flagged_df.select(*df.columns, isnotnull(flag_column).alias(flag_column))


def _max_filter_rows() -> int:
    return min(MAX_ROWS, joins.BROADCAST_ROWS)


def _place(column: str, rows: int) -> tuple[Column, Column, Column]:
    """Return an id's row index, word index and bitmask, derived from disjoint bit ranges of a single hash."""
    id_hash = xxhash64(col(column).cast("long"))

    def extract_bits(index: int, num_values: int) -> Column:
        return shiftright(id_hash, 6 * index).bitwiseAND(num_values - 1).cast("int")

    masks = (
        call_function("shiftleft", lit(1).cast("long"), extract_bits(i, 64))
        for i in range(_NUM_HASHES)
    )
    bitmask = reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
    return (
        shiftrightunsigned(id_hash, 32) % rows,
        extract_bits(_NUM_HASHES, _WORDS_PER_BLOCK),
        bitmask,
    )
