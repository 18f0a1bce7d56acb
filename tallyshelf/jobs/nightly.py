"""Orchestration of all four jobs for one `as_of` timestamp, recording each job's status and output row counts."""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tallyshelf.defaults import (
    LOOKBACK_DAYS,
    LOW_STOCK_THRESHOLD,
    REPORT_SENDER,
    Z_THRESHOLD,
)
from tallyshelf.jobs import anomalies, forecast, low_stock, sales_report
from tallyshelf.jobs.output import JobOutput
from tallyshelf.session import run_concurrently
from tallyshelf.sinks.files import Folder
from tallyshelf.sinks.journal import RunJournal

log = logging.getLogger(__name__)

JOBS = ("sales_report_job", "forecast_job", "low_stock_job", "anomaly_job")

_OUTCOMES_SCHEMA = (
    "job string, status string, dataset string, row_count bigint, error string"
)


class JobsFailedError(RuntimeError):
    """Raised if any job failed, after the others have finished and all outcomes have been recorded."""


def run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    as_of: datetime,
    jobs: Sequence[str] = JOBS,
    threshold: int = LOW_STOCK_THRESHOLD,
    z_threshold: float = Z_THRESHOLD,
    lookback_days: int = LOOKBACK_DAYS,
    sender: str = REPORT_SENDER,
    recipient: str | None = None,
) -> JobOutput:
    """Run the sales report, forecast, low-stock check and anomaly scan, or the subset named in `jobs`.

    The jobs are independent and run concurrently. After an interruption or a job failure, a rerun
    for the same `as_of` executes only the unfinished jobs and rejects different settings.
    `lookback_days` applies only to the anomaly scan.
    """
    if unknown_jobs := set(jobs) - set(JOBS):
        raise ValueError(
            f"unknown jobs {sorted(unknown_jobs)}; choose from {list(JOBS)}"
        )
    selected_jobs = [job for job in JOBS if job in jobs]
    folder = _run_folder(spark, output_dir, as_of)
    settings = {
        "threshold": threshold,
        "z_threshold": z_threshold,
        "lookback_days": lookback_days,
    }
    journal = RunJournal(
        folder / "_progress" / "+".join(selected_jobs),
        **settings,
        sender=sender,
        recipient=recipient,
    )
    job_runners = {
        "sales_report_job": partial(
            sales_report.run, as_of=as_of, sender=sender, recipient=recipient
        ),
        "forecast_job": partial(forecast.run, as_of=as_of),
        "low_stock_job": partial(low_stock.run, threshold=threshold),
        "anomaly_job": partial(
            anomalies.run,
            as_of=as_of,
            lookback_days=lookback_days,
            z_threshold=z_threshold,
        ),
    }

    def run_job(job: str) -> None:
        outcome_folder = folder / f"job={job}"
        try:
            outcome_folder.write(
                _count_output_rows(job_runners[job](spark, data_dir, output_dir))
            )
        except Exception as error:
            log.exception("%s failed", job)
            outcome_folder.write(_build_failure_row(spark, error))
        else:
            journal.finish(job)

    run_concurrently(
        spark,
        *(
            partial(run_job, job)
            for job in selected_jobs
            if not journal.is_finished(job)
        ),
    )
    if failed_jobs := [job for job in selected_jobs if not journal.is_finished(job)]:
        raise JobsFailedError(f"{', '.join(failed_jobs)} failed; see {folder.path}")
    journal.close()
    return JobOutput(
        {
            "outcomes": read_outcomes(spark, output_dir, as_of).where(
                col("job").isin(selected_jobs)
            )
        }
    )


def read_outcomes(spark: SparkSession, output_dir: str, as_of: datetime) -> DataFrame:
    """Return one row per dataset for each successful job, and one error row for each failed job."""
    outcomes_df = _run_folder(spark, output_dir, as_of).read(_OUTCOMES_SCHEMA)
    return outcomes_df.select("job", "status", "dataset", "row_count", "error")


def _run_folder(spark: SparkSession, output_dir: str, as_of: datetime) -> Folder:
    return Folder(spark, output_dir) / "nightly" / f"run={as_of:%Y%m%dT%H%M%S}"


def _count_output_rows(output: JobOutput) -> DataFrame:
    count_dfs = [
        df.agg(lit(dataset).alias("dataset"), count("*").alias("row_count"))
        for dataset, df in output.datasets.items()
    ]
    return reduce(DataFrame.union, count_dfs).withColumn("status", lit("succeeded"))


def _build_failure_row(spark: SparkSession, error: Exception) -> DataFrame:
    message = f"{type(error).__name__}: {error}"
    return spark.range(0, 1, 1, 1).select(
        lit("failed").alias("status"), lit(message).alias("error")
    )
