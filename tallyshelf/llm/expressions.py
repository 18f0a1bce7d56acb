"""Column expressions shared by the corpus operators."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    flatten,
    from_json,
    inline,
    lit,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

# In Spark regexes, whitespace is the ASCII space, tab, line feed, vertical tab, form feed and carriage return.
WORD_PATTERN = r"\S+"
_SCAN_BLOCK_SIZE = 256


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def row_key() -> Column:
    """Build a non-null join key from the document id and text hash, for matching rows across passes."""
    return concat_ws(":", col("doc_id").cast("long"), xxhash64(text_or_empty()))


def nested_literal(value: object, data_type: str) -> Column:
    """Encode a nested Python value as a single literal, regardless of its number of elements."""
    return from_json(lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark would otherwise re-evaluate it per element in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def expand_struct_once(struct_col: Column) -> Column:
    """Expand an expensive struct into columns so that downstream filters and projections do not re-evaluate it."""
    return inline(array(struct_col))


def index_range(count: Column) -> Column:
    """Return the array `[0, ..., count - 1]`, or an empty array if `count` is null or not positive."""
    return when(count > 0, sequence(lit(0), count.cast("int") - 1)).otherwise(
        array().cast("array<int>")
    )


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute an exclusive prefix scan, such as a running sum or maximum, over non-negative ints, starting from 0.

    Appending to an array copies it, so long arrays are scanned in blocks.
    """

    def scan(array_col: Column, initial_value: Column) -> Column:
        return aggregate(
            array_col,
            array(initial_value).cast("array<int>"),
            lambda acc, x: concat(acc, array(combine(element_at(acc, -1), x))),
            lambda acc: F.slice(acc, 1, size(acc) - 1),
        )

    def split_into_blocks(array_col: Column) -> Column:
        block_indices = index_range(ceil(size(array_col) / _SCAN_BLOCK_SIZE))
        return transform(
            block_indices,
            lambda i: F.slice(array_col, i * _SCAN_BLOCK_SIZE + 1, _SCAN_BLOCK_SIZE),
        )

    def scan_blocks(blocks: Column) -> Column:
        block_totals = transform(
            blocks, lambda block: aggregate(block, lit(0), combine)
        )
        return let(
            scan(block_totals, lit(0)),
            lambda prefixes: flatten(
                transform(blocks, lambda block, i: scan(block, prefixes[i]))
            ),
        )

    return let(let(values, split_into_blocks), scan_blocks)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to a lowercase `name` until it matches no column of `df`, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
