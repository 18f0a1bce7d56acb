"""Scalable lookup joins: broadcast hints based on row count, and salting for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

# Maximum number of rows to broadcast to the executors.
BROADCAST_ROWS = 250_000


def lookup_side(df: DataFrame, rows: int | None) -> DataFrame:
    """Add a broadcast hint if the row count is known and at most `BROADCAST_ROWS`.

    Spark estimates size from the input files, so it would shuffle both sides before seeing how selective a
    filter is. For a larger or unknown row count, Spark chooses the join strategy based on size in bytes.
    """
    return df.hint("broadcast") if rows is not None and rows <= BROADCAST_ROWS else df


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_source: Column
) -> DataFrame:
    """Inner join skewed `rows` to a lookup table that is unique on `keys`, using salting.

    Each key's rows are distributed across tasks by a hash of `salt_source`, and its lookup row is replicated
    only for the salt values that occur. `rows` is scanned twice.
    """
    num_salts = 8 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = rows.withColumn("_salt", pmod(xxhash64(salt_source), lit(num_salts)))
    replicated_df = (
        salted_df.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"]).drop("_salt")
