"""The nightly demand forecast: detail rows and a product-by-date pivot, partitioned by run date."""

from datetime import date, datetime, time

from pyspark.sql import SparkSession

from tallyshelf.defaults import HORIZON_DAYS, LOOKBACK_DAYS
from tallyshelf.jobs.output import JobOutput, backfill_in_batches, report_job_output
from tallyshelf.operators import forecast
from tallyshelf.operators.demand import DemandSeries
from tallyshelf.operators.replay import NightlyRuns, past_forecasts
from tallyshelf.periods import Calendar, Period
from tallyshelf.sinks.commits import CommitLog
from tallyshelf.sinks.dated import DatePartitionedTable
from tallyshelf.sinks.files import Folder
from tallyshelf.sinks.metering import ObservedRows
from tallyshelf.store import Store

FOLDER = "forecast"
BACKFILL_FOLDER = "past_forecasts"
RUN_TIME = time(23, 30)

_DETAIL_SCHEMA = """run_date date, product_id bigint, product_name string, sku string, forecast_date date,
    sma_forecast_units double, lr_forecast_units double, recommended_reorder double"""


def run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    as_of: datetime,
    lookback_days: int = LOOKBACK_DAYS,
    horizon: int = HORIZON_DAYS,
    until: datetime | None = None,
) -> JobOutput:
    """Forecast demand for the days after `as_of` for every product sold in the lookback window.

    The pivot's columns are named after the forecast dates, so read it one run date at a time.
    Detail and pivot are committed atomically, so they always come from the same run.
    """
    run_date = as_of.date()
    folder = Folder(spark, output_dir) / FOLDER
    forecast.validate_horizon(horizon)
    store = Store.read(spark, data_dir, verify=True)
    demand = DemandSeries.of(store.during(Period.lookback(as_of, lookback_days, until)))
    with CommitLog(folder).transaction() as txn:
        detail_table, pivot_table = (
            txn.dates_of(_table(folder, dataset), [run_date])
            for dataset in ("detail", "pivot")
        )
        detail_df = detail_table.publish_date(
            forecast.forecast_with_product_details(store, demand, run_date, horizon),
            run_date,
        )
        observed_pivot = ObservedRows(
            forecast.pivot_forecast(detail_df, run_date, horizon)
        )
        pivot_table.replace(observed_pivot.rows, [run_date])
    staged_dfs = {"detail": detail_df, "pivot": observed_pivot.rows}
    datasets = {
        dataset: _table(folder, dataset).read(df.schema, [run_date])
        for dataset, df in staged_dfs.items()
    }
    return report_job_output(
        f"forecast of {run_date}",
        datasets,
        {"products_forecast": observed_pivot["count"]},
    )


def backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    first_date: date,
    last_date: date,
    lookback_days: int = LOOKBACK_DAYS,
    horizon: int = HORIZON_DAYS,
    days_per_step: int = 14,
) -> JobOutput:
    """Backfill the forecast detail for past run dates, using only the orders placed by each run's time.

    The output is stored separately from the published forecasts, which must stay consistent with their pivots.
    """
    dates = Calendar.spanning(first_date, last_date)
    folder = Folder(spark, output_dir) / BACKFILL_FOLDER
    store = Store.read(spark, data_dir, verify=True)
    detail_table = _table(folder, "detail")

    def process_batch(batch: Calendar) -> None:
        runs = NightlyRuns(batch, RUN_TIME, lookback_days)
        with CommitLog(folder).transaction() as txn:
            txn.dates_of(detail_table, batch.days).replace(
                past_forecasts(store, runs, horizon), batch.days
            )

    backfill_in_batches(
        folder, dates, days_per_step, process_batch, settings=(lookback_days, horizon)
    )
    return JobOutput({"detail": detail_table.read(_DETAIL_SCHEMA, dates.days)})


def _table(folder: Folder, dataset: str) -> DatePartitionedTable:
    return DatePartitionedTable(folder / dataset, "run_date")
