"""Ranks and running totals that scale to groups of any size.

A window function sorts each group in a single task. These helpers instead range-partition the rows into
roughly equal partitions, number each one independently, and add an offset for the preceding partitions.
The sort order must have no ties, or a retried task could number its rows differently.
"""

from collections.abc import Sequence
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    element_at,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tallyshelf.functions.exact import to_wide_decimal
from tallyshelf.sinks.staging import stage


def rank_within(
    rows: DataFrame, groups: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add `rank`, the 1-based row number within each group. Group keys must not be null."""
    partitioned_df = stage(
        _range_partition(rows, [*groups, *order])
        .sortWithinPartitions(*groups, *order)
        .withColumn("_serial", monotonically_increasing_id())
    )
    running_window = Window.partitionBy(*groups).orderBy("_slice")
    offsets_df = (
        partitioned_df.groupBy(*groups, "_slice")
        .agg(F.count("*").alias("rows"), F.max("_serial").alias("last"))
        .select(
            *groups,
            "_slice",
            (F.sum("rows").over(running_window) - col("last")).alias("_shift"),
        )
    )
    return partitioned_df.join(offsets_df, [*groups, "_slice"]).select(
        *rows.columns, (col("_serial") + col("_shift")).alias("rank")
    )


def with_running_totals(
    rows: DataFrame, order: Sequence[Column | str], value: Column
) -> DataFrame:
    """Add a global `rank`, plus the `running_total` and `grand_total` of the integer column `value`."""
    partitioned_df = stage(
        _range_partition(rows, order).withColumn("_value", to_wide_decimal(value))
    )
    # Safe to collect: there is at most one row per shuffle partition.
    partition_stats = (
        partitioned_df.groupBy("_slice").agg(F.count("*"), F.sum("_value")).collect()
    )
    stats_by_id = {
        partition_id: (count, total) for partition_id, count, total in partition_stats
    }
    counts, totals = zip(
        *(
            stats_by_id.get(partition_id, (0, 0))
            for partition_id in range(max(stats_by_id, default=0) + 1)
        )
    )
    row_offsets = lit(list(accumulate(counts, initial=0))).cast("array<bigint>")
    total_offsets = lit(list(accumulate(totals, initial=Decimal(0))))

    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned_df.select(
        *rows.columns,
        (row_offsets[col("_slice")] + row_number().over(running_window)).alias("rank"),
        (total_offsets[col("_slice")] + F.sum("_value").over(running_window)).alias(
            "running_total"
        ),
        to_wide_decimal(element_at(total_offsets, -1)).alias("grand_total"),
    )


def with_global_rank(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add `rank`, the 1-based row number across all rows."""
    return with_running_totals(rows, order, lit(0)).select(*rows.columns, "rank")


def _range_partition(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    # Partition boundaries come from sampling, so callers must stage the result before reading it twice.
    return rows.repartitionByRange(*order).withColumn("_slice", spark_partition_id())
