"""Helpers for adding expensive columns so that they are evaluated only once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline_outer, struct


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like `withColumns`, but block predicate pushdown so later filters do not recompute them.

    Spark pushes a filter below a projection by inlining the column's expression at every reference.
    It cannot push the filter below a generator, even one that yields a single row.
    """
    columns_struct = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline_outer(array(columns_struct)))
