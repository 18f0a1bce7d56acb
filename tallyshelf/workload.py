"""Scale the number of shuffle partitions with the data volume to keep per-task memory bounded.

A session has a fixed number of shuffle partitions, and Spark coalesces them by compressed size, down to one
per core. Narrow rows take up many times that size in memory once they are sorted or hashed.
"""

from dataclasses import dataclass
from functools import cached_property
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

ROWS_PER_TASK = 1_000_000
# Rows sampled per task to detect a hot key, meaning one that would fill a task on its own.
_PROBES_PER_TASK = 200


@dataclass(frozen=True)
class Workload:
    """Size shuffles for the given `rows` and join `key`. This affects performance only, never results.

    The rows are counted lazily, once. If `rows` is None, shuffle partitioning is left to Spark.
    """

    rows: DataFrame | None = None
    key: str | None = None
    in_buckets: bool = False

    @cached_property
    def tasks(self) -> int | None:
        """Number of tasks the rows require, or None if Spark's default is sufficient."""
        if self.rows is None:
            return None
        spark = self.rows.sparkSession
        required_tasks = estimate_task_count(self.rows.count())
        default_tasks = min(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            spark.sparkContext.defaultParallelism,
        )
        return required_tasks if required_tasks > default_tasks else None

    def deal(self, df: DataFrame, *columns: str) -> DataFrame:
        """Repartition, if needed, for a join or aggregation on columns with roughly evenly distributed values."""
        return df.repartition(self.tasks, *columns) if self.tasks else df

    def by_key(self, df: DataFrame) -> DataFrame:
        """Repartition by the join key, unless bucketing avoids the shuffle or a hot key needs Spark's skew handling."""
        if self.in_buckets or not self.tasks or self._has_hot_key:
            return df
        return self.deal(df, self.key)

    @cached_property
    def _has_hot_key(self) -> bool:
        sample_fraction = min(_PROBES_PER_TASK / ROWS_PER_TASK, 1.0)
        sampled_key_counts = (
            self.rows.select(self.key)
            .sample(sample_fraction, seed=0)
            .groupBy(self.key)
            .count()
        )
        return (
            not sampled_key_counts.where(col("count") > sample_fraction * ROWS_PER_TASK)
            .dropna()
            .isEmpty()
        )


def estimate_task_count(rows: float) -> int:
    return ceil(rows / ROWS_PER_TASK)
