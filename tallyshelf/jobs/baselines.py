"""Incremental rolling quantity baselines, updated nightly from a single day of order lines."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyshelf.defaults import LOOKBACK_DAYS
from tallyshelf.functions.zscore import (
    MOMENTS,
    merge_moments,
    aggregate_moments,
    with_baseline,
)
from tallyshelf.jobs.output import JobOutput
from tallyshelf.periods import DAY, Calendar
from tallyshelf.sinks.dated import DatePartitionedTable
from tallyshelf.sinks.files import Folder
from tallyshelf.store import Store

_MOMENTS_SCHEMA = ", ".join(f"{name} bigint" for name in ("product_id", *MOMENTS))
_BASELINES_SCHEMA = (
    f"baseline_date date, {_MOMENTS_SCHEMA}, mean double, deviation double"
)
_FINISHED_MARKER = "_FINISHED"


@dataclass(frozen=True)
class RollingBaselines:
    """Per-product quantity baselines over the `window_days` full sale days ending on each date.

    Each day's moments are persisted when it enters the window. The same values are subtracted when
    it expires, so orders inserted or updated in between cannot cause the baselines to drift.
    """

    folder: Folder
    window_days: int = LOOKBACK_DAYS

    def advance(self, store: Store, day: date) -> None:
        """Compute a date's baselines, incrementally if the previous day is complete, otherwise from scratch."""
        if self._is_finished(day):
            return
        moments_df = (
            self._rolled(store, day)
            if self._is_finished(day - DAY)
            else self._fresh(store, day)
        )
        merged_df = moments_df.groupBy("product_id").agg(*merge_moments())
        self._baselines.replace(
            with_baseline(merged_df.where(col("observations") > 0)), [day]
        )
        self._baselines.partition(day).mark(_FINISHED_MARKER)

    def read(self, dates: Calendar) -> DataFrame:
        return self._baselines.read(_BASELINES_SCHEMA, dates.days).select(
            "baseline_date",
            "product_id",
            col("observations").alias("line_count"),
            col("mean").alias("mean_quantity"),
            col("deviation").alias("std_quantity"),
        )

    def _fresh(self, store: Store, day: date) -> DataFrame:
        return self._enter(store, Calendar.before(day + DAY, self.window_days))

    def _rolled(self, store: Store, day: date) -> DataFrame:
        previous_df = self._baselines.read(_MOMENTS_SCHEMA, [day - DAY])
        expired_df = self._days.read(_MOMENTS_SCHEMA, [day - self.window_days * DAY])
        negated_df = expired_df.withColumns({name: -col(name) for name in MOMENTS})
        return previous_df.unionByName(negated_df).unionByName(
            self._enter(store, Calendar(day, 1))
        )

    def _enter(self, store: Store, dates: Calendar) -> DataFrame:
        daily_moments_df = store.during(dates.period).per_product_and_day(
            *aggregate_moments(col("quantity"))
        )
        return self._days.publish(daily_moments_df, dates.days).drop("sale_date")

    def _is_finished(self, day: date) -> bool:
        return self._baselines.partition(day).is_marked(_FINISHED_MARKER)

    @property
    def _baselines(self) -> DatePartitionedTable:
        return DatePartitionedTable(self.folder / "baselines", "baseline_date")

    @property
    def _days(self) -> DatePartitionedTable:
        return DatePartitionedTable(self.folder / "day_moments", "sale_date")


def run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    first_date: date,
    last_date: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> JobOutput:
    """Update the quantity baselines for a date range, skipping dates that are already complete."""
    dates = Calendar.spanning(first_date, last_date)
    folder = Folder(spark, output_dir) / f"quantity_baselines_{lookback_days}d"
    baselines = RollingBaselines(folder, lookback_days)
    store = Store.read(spark, data_dir, verify=True)
    for day in dates.days:
        baselines.advance(store, day)
    return JobOutput({"baselines": baselines.read(dates)})
