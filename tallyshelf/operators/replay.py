"""Batch recomputation of historical nightly runs with overlapping lookback windows."""

from dataclasses import dataclass
from datetime import datetime, time
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    inline_outer,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tallyshelf.defaults import HORIZON_DAYS, LOOKBACK_DAYS, Z_THRESHOLD
from tallyshelf.functions.trend import TrendSeries
from tallyshelf.functions.zscore import (
    merge_moments,
    aggregate_moments,
    with_baseline,
    z_score_exceeds,
)
from tallyshelf.operators import anomalies, forecast
from tallyshelf.operators.sales import units_sold
from tallyshelf.periods import Calendar, Period, start_of_day
from tallyshelf.session import run_concurrently
from tallyshelf.sinks.staging import stage
from tallyshelf.store import PRODUCT_COLUMNS, Store


@dataclass(frozen=True)
class NightlyRuns:
    """A schedule of one run per date at `run_time`, each covering the previous `lookback_days` of orders.

    All lookback windows start and end at `run_time`. Order lines can therefore be aggregated once,
    by day and by whether they precede that time, and only the aggregates are replicated per run.
    """

    dates: Calendar
    run_time: time
    lookback_days: int = LOOKBACK_DAYS

    @property
    def period(self) -> Period:
        """The period covering the lookback windows of all runs."""
        first_run_at = datetime.combine(self.dates.first, self.run_time)
        last_run_at = datetime.combine(self.dates.last, self.run_time)
        return Period.lookback(first_run_at, self.lookback_days, until=last_run_at)

    def after_run(self) -> Column:
        """Return whether a line was ordered at or after `run_time` on its sale date."""
        offset = datetime.combine(self.dates.first, self.run_time) - start_of_day(
            self.dates.first
        )
        return col("order_date") >= col("sale_date").cast("timestamp_ntz") + offset

    def keys(self) -> list[Column | str]:
        """Return the coarsest grouping keys from which every run can be computed."""
        return ["sale_date", self.after_run().alias("after_run")]

    def with_span(self, df: DataFrame) -> DataFrame:
        """Add the `first_run` and `last_run` indices, derived from `sale_date` and `after_run`."""
        offset = col("after_run").cast("int")
        return self._spanning(df, offset, offset + self.lookback_days - 1)

    def revenue_versions(self, profile_df: DataFrame) -> DataFrame:
        """Return each version of a product-day's revenue with the range of runs it applies to.

        The same-day run includes only revenue before `run_time`, the last run covering that day
        includes only revenue from `run_time` onward, and the runs in between include the full day.
        """
        revenue = col("revenue_ticks")
        is_late = col("after_run")
        days = self.lookback_days
        segments = [
            (when(~is_late, revenue), 0, 0),
            (revenue, 1, days - 1),
            (when(is_late, revenue), days, days),
        ]
        versions = [
            struct(F.sum(amount), lit(first), lit(last))
            for amount, first, last in segments
        ]
        versions_df = (
            profile_df.groupBy("product_id", "sale_date")
            .agg(array(versions).alias("versions"))
            .select(
                "*", inline_outer("versions").alias("revenue_ticks", "first", "last")
            )
            .dropna(subset="revenue_ticks")
        )
        return self._spanning(versions_df, col("first"), col("last")).drop(
            "versions", "first", "last"
        )

    def for_each_run(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per `run_date` from `first_run` to `last_run`."""
        exploded_df = df.withColumn(
            "run_date", explode(sequence("first_run", "last_run"))
        )
        return exploded_df.withColumn("run_date", self.dates.day_at(col("run_date")))

    def _spanning(
        self, df: DataFrame, first_offset: Column, last_offset: Column
    ) -> DataFrame:
        sale_day_index = self.dates.index_of(col("sale_date"))
        run_bounds = {
            "first_run": greatest(sale_day_index + first_offset, lit(0)),
            "last_run": least(sale_day_index + last_offset, lit(self.dates.length - 1)),
        }
        return df.withColumns(run_bounds).where(col("first_run") <= col("last_run"))


def past_forecasts(
    store: Store, runs: NightlyRuns, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Recompute all forecasts with product details in one scan of the lines, using a calendar per run."""
    steps = forecast.get_forecast_calendar(runs.dates.first, horizon)
    partial_days_df = runs.with_span(
        stage(store.during(runs.period).per_product(runs.keys(), units_sold()))
    )
    calendars_df = (
        runs.for_each_run(
            partial_days_df.select("sale_date", "first_run", "last_run").distinct()
        )
        .groupBy("run_date")
        .agg(
            F.min("sale_date").alias("first_day"),
            (datediff(F.max("sale_date"), F.min("sale_date")) + 1).alias("day_count"),
        )
    )
    series = TrendSeries(col("day_count"))
    products_df = (
        runs.for_each_run(partial_days_df)
        .join(
            broadcast(calendars_df), "run_date"
        )  # Safe to broadcast: one row per run.
        .groupBy("run_date", "product_id", "day_count")
        .agg(series.summed(datediff("sale_date", "first_day"), col("units_sold")))
    )
    return forecast.with_forecast_steps(store.named(products_df), steps).select(
        "run_date",
        *PRODUCT_COLUMNS,
        date_add("run_date", "step").alias("forecast_date"),
        *forecast.measures(series),
    )


class FlaggedRecords(NamedTuple):
    """Flagged order lines (`lines`) and product-days (`days`) per `run_date`, with their baselines.

    `scanned` holds the line count per run, and `profile` aggregates the lines covered by any run.
    """

    lines: DataFrame
    days: DataFrame
    scanned: DataFrame
    profile: DataFrame


def past_scans(
    store: Store, runs: NightlyRuns, z_threshold: float = Z_THRESHOLD
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Return the findings by category and the `lines_scanned` counts, all keyed by `run_date`.

    Negative stock findings are excluded because stock levels have no history.
    """
    flagged = flag_past_runs(store, runs, z_threshold)
    findings = {
        anomalies.HIGH_QUANTITY_ORDERS: flagged.lines.select(
            "run_date", *anomalies.quantity_report_columns()
        ),
        anomalies.SALES_SPIKES: flagged.days.select(
            "run_date", *anomalies.spike_report_columns()
        ),
    }
    return findings, flagged.scanned


def flag_past_runs(
    store: Store, runs: NightlyRuns, z_threshold: float = Z_THRESHOLD
) -> FlaggedRecords:
    """Apply both z-score detectors to every run, sharing one aggregation of the order lines."""
    store, quantity, revenue = (
        store.during(runs.period),
        col("quantity"),
        col("revenue_ticks"),
    )
    profile_df = stage(anomalies.build_sales_profile(store, runs.keys()))

    def compute_baselines(
        df: DataFrame, value: Column, frequency: Column | int = 1
    ) -> DataFrame:
        """Compute per-run baselines, pre-aggregating by run range since most rows belong to all runs."""
        by_range_df = df.groupBy("product_id", "first_run", "last_run").agg(
            *aggregate_moments(value, frequency)
        )
        by_run_df = (
            runs.for_each_run(by_range_df)
            .groupBy("run_date", "product_id")
            .agg(*merge_moments())
        )
        return stage(with_baseline(by_run_df))

    def filter_candidates(
        df: DataFrame, value: Column, baselines_df: DataFrame
    ) -> DataFrame:
        """Prefilter to the few rows at or above their product's lowest threshold across all runs."""
        min_threshold = F.min(
            floor(col("mean") + z_threshold * col("deviation"))
        ).alias("limit")
        thresholds_df = stage(
            baselines_df.where(col("deviation") > 0)
            .groupBy("product_id")
            .agg(min_threshold)
        )
        return df.join(thresholds_df, "product_id").where(value >= col("limit"))

    def filter_outliers(
        df: DataFrame, value: Column, baselines_df: DataFrame
    ) -> DataFrame:
        joined_df = runs.for_each_run(df).join(baselines_df, ["run_date", "product_id"])
        return joined_df.where(z_score_exceeds(value, z_threshold))

    def detect_high_quantity_lines() -> tuple[DataFrame, DataFrame]:
        baselines_df = compute_baselines(
            runs.with_span(profile_df), quantity, col("lines")
        )
        lines_df = store.with_items(
            filter_candidates(store.items, quantity, baselines_df)
        ).lines()
        outliers_df = filter_outliers(
            runs.with_span(lines_df.withColumn("after_run", runs.after_run())),
            quantity,
            baselines_df,
        )
        return outliers_df, baselines_df.groupBy("run_date").agg(
            F.sum("observations").alias("lines_scanned")
        )

    def detect_spikes() -> DataFrame:
        revenue_df = stage(runs.revenue_versions(profile_df))
        baselines_df = compute_baselines(revenue_df, revenue)
        return store.named(
            filter_outliers(
                filter_candidates(revenue_df, revenue, baselines_df),
                revenue,
                baselines_df,
            )
        )

    (lines_df, scanned_df), spikes_df = run_concurrently(
        store.spark, detect_high_quantity_lines, detect_spikes
    )
    return FlaggedRecords(lines_df, spikes_df, scanned_df, profile_df)
