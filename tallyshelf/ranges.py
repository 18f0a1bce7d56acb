"""Range filters that cover a column's values and enable Parquet data skipping through predicate pushdown."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, shiftright

MAX_RANGES = 32

# Values are bucketed at widths of 2**8, 2**14 and so on. The finest granularity within the bucket limit is used.
_SHIFTS = list(range(8, 64, 6))
_MAX_BUCKETS = 4096


@dataclass(frozen=True)
class RangeCover:
    """Inclusive integer ranges that cover a set of values. `rows` is the number of values covered."""

    ranges: tuple[tuple[int, int], ...]
    rows: int = 0

    @classmethod
    def of(cls, df: DataFrame, column: Column | str) -> RangeCover:
        """Build a cover that excludes the widest gaps between values, in a single pass however sparse they are."""
        agg_exprs = [
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("rows").alias("rows"),
        ]
        buckets = (
            df.select(column)
            .toDF("value")
            .where("value IS NOT NULL")
            .selectExpr("value AS first", "value AS last", "1 AS rows")
            .groupBy(shiftright("first", _SHIFTS[0]))
            .agg(*agg_exprs)
            .withColumn(
                "shift", expr(f"explode(array({', '.join(map(str, _SHIFTS))}))")
            )
            .groupBy("shift", expr("shiftright(bigint(first), shift)").alias("bucket"))
            .agg(*agg_exprs)
            .orderBy(desc("shift"), "bucket")
            .take(_MAX_BUCKETS + 1)
        )
        if len(buckets) > _MAX_BUCKETS:
            buckets = [bucket for bucket in buckets if bucket.shift > buckets[-1].shift]
        finest_buckets = [
            bucket for bucket in buckets if bucket.shift == buckets[-1].shift
        ]
        if not finest_buckets:
            return cls(())
        gaps = [
            (low.last, high.first)
            for low, high in pairwise(finest_buckets)
            if high.bucket > low.bucket + 1
        ]
        widest_gaps = sorted(
            sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
        )
        bounds = [
            finest_buckets[0].first,
            *(bound for gap in widest_gaps for bound in gap),
            finest_buckets[-1].last,
        ]
        return cls(
            tuple(zip(bounds[0::2], bounds[1::2])),
            sum(bucket.rows for bucket in finest_buckets),
        )

    @classmethod
    def of_ids(cls, df: DataFrame, column: str) -> RangeCover:
        """Like `of`, but for unique IDs. Skips the gap search if they fill at least a quarter of their range."""
        min_id, max_id, row_count = df.agg(
            F.min(column), F.max(column), count(column)
        ).collect()[0]
        return (
            cls(((min_id, max_id),), row_count)
            if row_count and max_id - min_id < 4 * row_count
            else cls.of(df, column)
        )

    @classmethod
    def since(cls, lower: int) -> RangeCover:
        return cls(((lower, 2**63 - 1),))

    def widened(self, before: int = 0, after: int = 0) -> RangeCover:
        return RangeCover(
            tuple((lower - before, upper + after) for lower, upper in self.ranges),
            self.rows,
        )

    def contains(self, column: str) -> Column:
        conditions = (
            f"`{column}` >= {lower}L AND `{column}` <= {upper}L"
            for lower, upper in self.ranges
        )
        return expr(" OR ".join(conditions) or "false")
