"""Catch-up of scheduled runs missed during an outage, each executed as of its scheduled time."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, zeroifnull

from tallyshelf.defaults import (
    LOOKBACK_DAYS,
    LOW_STOCK_THRESHOLD,
    REPORT_RECIPIENT,
    REPORT_SENDER,
    Z_THRESHOLD,
)
from tallyshelf.functions.dates import (
    moment,
    format_path_timestamp,
    format_path_datetime,
)
from tallyshelf.jobs import anomalies, forecast, low_stock, sales_report
from tallyshelf.jobs.nightly import JobsFailedError
from tallyshelf.jobs.output import JobOutput
from tallyshelf.periods import Calendar, Period
from tallyshelf.session import run_concurrently
from tallyshelf.sinks.dated import TimestampPartitionedTable
from tallyshelf.sinks.files import Folder
from tallyshelf.sinks.staging import scratch_scope
from tallyshelf.sources.tables import INVENTORY_POLLS

log = logging.getLogger(__name__)

FOLDER = "schedule"
DAILY_TIMES = {
    "anomaly_job": anomalies.RUN_TIME,
    "sales_report_job": sales_report.RUN_TIME,
    "forecast_job": forecast.RUN_TIME,
}
# The low-stock check is scheduled for every poll. This is the number of polls processed in one pass.
POLLS_PER_BATCH = 96

_OUTCOMES_SCHEMA = "job string, as_of timestamp_ntz, status string, dataset string, row_count bigint, error string"


def catch_up(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    start: datetime,
    until: datetime,
    threshold: int = LOW_STOCK_THRESHOLD,
    z_threshold: float = Z_THRESHOLD,
    lookback_days: int = LOOKBACK_DAYS,
    sender: str = REPORT_SENDER,
    recipient: str = REPORT_RECIPIENT,
) -> JobOutput:
    """Execute every run of the four jobs scheduled from `start` (inclusive) to `until` (exclusive).

    Each run reads only orders placed before its scheduled time. `lookback_days` applies only to the anomaly scan.
    Runs that already succeeded with the same settings are skipped, and a failed run does not block the others.
    """
    period = Period(start, until)
    job_args = (spark, data_dir, output_dir)
    settings = f"{threshold}_{float(z_threshold)}_{lookback_days}"
    daily_jobs: dict[str, Callable[[datetime], JobOutput]] = {
        "anomaly_job": lambda run_time: anomalies.run(
            *job_args, run_time, lookback_days, z_threshold, until=run_time
        ),
        "sales_report_job": lambda run_time: sales_report.run(
            *job_args, run_time, sender=sender, recipient=recipient
        ),
        "forecast_job": lambda run_time: forecast.run(
            *job_args, run_time, until=run_time
        ),
    }

    def catch_up_daily_job(job: str) -> bool:
        history = _RunHistory(Folder(spark, output_dir) / FOLDER, job, settings)
        days = Calendar.spanning(start.date(), until.date()).days
        run_times = (datetime.combine(day, DAILY_TIMES[job]) for day in days)
        pending = history.unfinished(
            [run_time for run_time in run_times if start <= run_time < until]
        )
        return all(
            [
                history.attempt([run_time], partial(daily_jobs[job], run_time))
                for run_time in pending
            ]
        )

    def catch_up_polls() -> bool:
        history = _RunHistory(
            Folder(spark, output_dir) / FOLDER, "low_stock_job", settings
        )

        def process_batch(poll_times: list[datetime]) -> bool:
            """Process a batch of polls. On failure, bisect and retry so that only the faulty polls fail."""
            if history.attempt(
                poll_times,
                partial(low_stock.run_polls, *job_args, poll_times, threshold),
            ):
                return True
            mid = len(poll_times) // 2
            return mid > 0 and all(
                [process_batch(poll_times[:mid]), process_batch(poll_times[mid:])]
            )

        polls_df = (
            INVENTORY_POLLS.read(spark, data_dir)
            .select("polled_at")
            .where(period.contains(col("polled_at")))
        )
        pending = history.unfinished(
            sorted(polled_at for (polled_at,) in polls_df.distinct().collect())
        )
        return all(
            [
                process_batch(pending[i : i + POLLS_PER_BATCH])
                for i in range(0, len(pending), POLLS_PER_BATCH)
            ]
        )

    if not all(
        run_concurrently(
            spark,
            catch_up_polls,
            *(partial(catch_up_daily_job, job) for job in daily_jobs),
        )
    ):
        raise JobsFailedError(f"some runs failed; see {output_dir}/{FOLDER}")
    return JobOutput(
        {
            "outcomes": read_outcomes(spark, output_dir).where(
                period.contains(col("as_of"))
            )
        }
    )


def read_outcomes(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return one row per dataset for each successful run, and one error row for each failed run."""
    outcomes_df = (Folder(spark, output_dir) / FOLDER).read(_OUTCOMES_SCHEMA)
    return outcomes_df.select("job", "as_of", "status", "dataset", "row_count", "error")


@dataclass(frozen=True)
class _RunHistory:
    """Tracks the outcome of each scheduled run of a job."""

    folder: Folder
    job: str
    settings: str

    def unfinished(self, run_times: Sequence[datetime]) -> list[datetime]:
        markers = self._table.folder.matches(f"run=*/{self._marker}")
        finished_run_ids = set(self._table.dates_in(markers))
        return [
            run_time
            for run_time in run_times
            if format_path_datetime(run_time) not in finished_run_ids
        ]

    def attempt(
        self, run_times: Sequence[datetime], run_job: Callable[[], JobOutput]
    ) -> bool:
        """Call `run_job`, record the outcome for each of `run_times`, and return whether it succeeded."""
        run_ids = [format_path_datetime(run_time) for run_time in run_times]
        runs_df = (
            self.folder.spark.range(0, 1, 1, 1)
            .select(explode(array(*map(moment, run_times))).alias("as_of"))
            .withColumn("run", format_path_timestamp(col("as_of")))
        )
        try:
            with scratch_scope():
                count_dfs = [
                    _count_by_run(runs_df, df, name, run_ids)
                    for name, df in run_job().datasets.items()
                ]
                self._table.replace(
                    reduce(DataFrame.union, count_dfs).withColumn(
                        "status", lit("succeeded")
                    ),
                    run_ids,
                )
        except Exception as error:
            log.exception(
                "%s of %s to %s failed", self.job, run_times[0], run_times[-1]
            )
            failure_columns = {
                "status": lit("failed"),
                "error": lit(f"{type(error).__name__}: {error}"),
            }
            self._table.replace(runs_df.withColumns(failure_columns), run_ids)
            return False
        for run_id in run_ids:
            self._table.partition(run_id).mark(self._marker)
        return True

    @property
    def _table(self) -> TimestampPartitionedTable:
        return TimestampPartitionedTable(self.folder / f"job={self.job}", "run")

    @property
    def _marker(self) -> str:
        return f"_FINISHED_{self.settings}"


def _count_by_run(
    runs_df: DataFrame, df: DataFrame, dataset: str, run_ids: Sequence[str]
) -> DataFrame:
    run_id_col = col("poll") if len(run_ids) > 1 else lit(run_ids[0])
    counts_df = runs_df.join(df.groupBy(run_id_col.alias("run")).count(), "run", "left")
    return counts_df.select(
        "run",
        "as_of",
        lit(dataset).alias("dataset"),
        zeroifnull("count").alias("row_count"),
    )
