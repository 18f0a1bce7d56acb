"""Queries that span the four nightly jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tallyshelf.jobs import nightly, schedule
from tallyshelf.operators import demand, inventory
from tallyshelf.plans.context import (
    AS_OF,
    resolve_output_path,
    load_poll_entries,
    load_recent_store,
)


def nightly_run_job(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Run all four jobs and return the row count of each output dataset."""
    outcomes_df = nightly.run(
        spark, data_dir, resolve_output_path(spark, output_dir), as_of
    )["outcomes"]
    return outcomes_df.select("job", "dataset", "row_count")


def schedule_catch_up_job(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 6, 29),
    until: datetime = datetime(2025, 7, 1),
    threshold: int = 15,
    z_threshold: float = 2.5,
    lookback_days: int = 30,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill the scheduled runs missed during an outage and return row counts per run and dataset."""
    output_dir = resolve_output_path(spark, output_dir)
    output = schedule.catch_up(
        spark, data_dir, output_dir, start, until, threshold, z_threshold, lookback_days
    )
    return output["outcomes"].select("job", "as_of", "dataset", "row_count")


def run_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return nightly run metrics: products forecast, stock records fetched and alerts raised."""
    poll_counts_df = inventory.compute_run_counts(load_poll_entries(spark, data_dir))
    sold_products_df = demand.get_sold_products(
        load_recent_store(spark, data_dir, as_of)
    )
    return poll_counts_df.unpivot([], poll_counts_df.columns, "metric", "value").union(
        sold_products_df.agg(lit("products_forecast"), count("*"))
    )
