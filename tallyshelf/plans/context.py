"""Shared inputs and default dates for the predefined queries."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyshelf.defaults import LOOKBACK_DAYS
from tallyshelf.operators import inventory, stock
from tallyshelf.operators.demand import DemandSeries
from tallyshelf.periods import Period
from tallyshelf.sinks.files import Folder
from tallyshelf.sinks.staging import create_scratch_folder
from tallyshelf.sources.tables import INVENTORY_POLLS
from tallyshelf.store import Store

# Queries never read the system clock. By default they report as of the end of H1 2025.
# FEED_START is the date the point-of-sale feed went live.
AS_OF = datetime(2025, 6, 30, 23, 30)
FEED_START = date(2025, 6, 9)


def load_recent_store(spark: SparkSession, data_dir: str, as_of: datetime) -> Store:
    """Load the store with orders filtered to the default lookback window."""
    return Store.read(spark, data_dir).during(Period.lookback(as_of, LOOKBACK_DAYS))


def load_recent_demand(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DemandSeries:
    return DemandSeries.of(load_recent_store(spark, data_dir, as_of))


def load_poll_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, parse and normalize all inventory poll responses."""
    return inventory.normalize_responses(INVENTORY_POLLS.read(spark, data_dir))


def load_stock_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one stock reading per product and poll."""
    return stock.readings(stock.usable_records(load_poll_entries(spark, data_dir)))


def load_latest_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest stock reading for each product."""
    return stock.latest_readings(
        stock.usable_records(load_poll_entries(spark, data_dir))
    )


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> Folder:
    return Folder(spark, output_dir) if output_dir else create_scratch_folder(spark)


def resolve_output_path(spark: SparkSession, output_dir: str | None) -> str:
    return resolve_output_folder(spark, output_dir).path
