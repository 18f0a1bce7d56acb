"""Nightly anomaly scan. Writes one dataset per category and a combined CSV, partitioned by run date."""

from collections.abc import Mapping
from datetime import date, datetime, time
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tallyshelf.defaults import LOOKBACK_DAYS, Z_THRESHOLD
from tallyshelf.jobs.output import JobOutput, backfill_in_batches, report_job_output
from tallyshelf.operators import anomalies
from tallyshelf.operators.replay import NightlyRuns, past_scans
from tallyshelf.periods import Calendar, Period
from tallyshelf.session import run_concurrently
from tallyshelf.sinks.commits import CommitLog, PendingCommit
from tallyshelf.sinks.dated import DatePartitionedCsv, DatePartitionedTable
from tallyshelf.sinks.files import Folder
from tallyshelf.sinks.metering import ObservedRows
from tallyshelf.sinks.versions import TableVersion
from tallyshelf.store import Store

FOLDER = "anomalies"
BACKFILL_FOLDER = "past_anomalies"
RUN_TIME = time(2, 0)

DATASETS = {
    anomalies.HIGH_QUANTITY_ORDERS: "high_quantity_orders",
    anomalies.NEGATIVE_STOCK: "negative_stock",
    anomalies.SALES_SPIKES: "sales_spikes",
}

_RUN_COUNTS_SCHEMA = "run_date date, lines_scanned bigint, high_quantity_orders bigint, sales_spikes bigint"
# Key columns that identify a finding. Columns missing from a category are read as null.
_FINDING_SCHEMA = "run_date date, product_id bigint, order_id bigint, quantity int, sale_date date, stock_quantity int"


def run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    as_of: datetime,
    lookback_days: int = LOOKBACK_DAYS,
    z_threshold: float = Z_THRESHOLD,
    until: datetime | None = None,
) -> JobOutput:
    """Detect high-quantity order lines and revenue spikes in the lookback window, and negative stock in the catalog.

    The category datasets and the CSV are committed atomically, so a failed rerun leaves the previous scan intact.
    """
    run_date = as_of.date()
    folder = Folder(spark, output_dir) / FOLDER
    store = Store.read(spark, data_dir, verify=True).during(
        Period.lookback(as_of, lookback_days, until)
    )
    observed = {
        category: ObservedRows(df)
        for category, df in anomalies.detect_anomalies(
            store, as_of, z_threshold
        ).items()
    }
    with CommitLog(folder).transaction() as draft:
        findings = _stage_categories(
            draft,
            {category: observed[category].rows for category in observed},
            [run_date],
        )
        combined_df = _stage_csv(draft, findings, run_date)
    datasets = {
        DATASETS[category]: df
        for category, df in _read_categories(findings, run_date, folder).items()
    }
    datasets["combined_csv"] = _csv_table(folder).read(combined_df.schema, [run_date])
    counts = {category: observed[category]["count"] for category in observed}
    return report_job_output(
        f"anomaly scan of {run_date}",
        datasets,
        {**counts, anomalies.TOTAL: sum(counts.values())},
    )


def read_changes(spark: SparkSession, output_dir: str, since: int) -> DataFrame:
    """Return the findings added or removed by commits after version `since`, with a signed row count in `change`.

    A score update alone does not count as a change. Only the run dates affected by those commits are read.
    """
    folder = Folder(spark, output_dir) / FOLDER
    base_version = TableVersion.of(folder, since)
    latest_version = TableVersion.of(folder)

    def read_category_changes(category: str) -> DataFrame:
        changes_df = latest_version.changes_since(
            base_version, _table(folder, category), _FINDING_SCHEMA
        )
        return changes_df.select(
            "run_date", lit(category).alias("anomaly_category"), *changes_df.columns[1:]
        )

    return reduce(DataFrame.union, map(read_category_changes, DATASETS))


def write_categories(
    findings: Mapping[str, DataFrame], run_date: date, folder: Folder
) -> dict[str, DataFrame]:
    """Overwrite the `run_date` partition of each category's dataset in one commit and return the written findings."""
    with CommitLog(folder).transaction() as draft:
        _stage_categories(draft, findings, [run_date])
    return _read_categories(findings, run_date, folder)


def write_csv(
    findings: Mapping[str, DataFrame], run_date: date, folder: Folder
) -> DataFrame:
    """Overwrite the `run_date` partition of the combined CSV and return the rows read back from it."""
    with CommitLog(folder).transaction() as draft:
        combined_df = _stage_csv(draft, findings, run_date)
    return _csv_table(folder).read(combined_df.schema, [run_date])


def backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    first_date: date,
    last_date: date,
    lookback_days: int = LOOKBACK_DAYS,
    z_threshold: float = Z_THRESHOLD,
    days_per_step: int = 14,
) -> JobOutput:
    """Backfill high-quantity order lines and sales spikes, using only the orders placed by each past run.

    Results are stored separately from the original scans, whose negative stock findings cannot be reconstructed.
    """
    dates = Calendar.spanning(first_date, last_date)
    folder = Folder(spark, output_dir) / BACKFILL_FOLDER
    store = Store.read(spark, data_dir, verify=True)
    run_counts_table = DatePartitionedTable(
        folder / "run_counts", "run_date", few_rows=True
    )

    def backfill_batch(batch_dates: Calendar) -> None:
        runs = NightlyRuns(batch_dates, RUN_TIME, lookback_days)
        findings, scanned_counts_df = past_scans(store, runs, z_threshold)
        counts_df = batch_dates.to_frame(spark, "run_date").join(
            scanned_counts_df, "run_date", "left"
        )
        with CommitLog(folder).transaction() as draft:
            for category, staged_df in _stage_categories(
                draft, findings, batch_dates.days
            ).items():
                category_counts_df = staged_df.groupBy("run_date").agg(
                    count("*").alias(DATASETS[category])
                )
                counts_df = counts_df.join(category_counts_df, "run_date", "left")
            draft.dates_of(run_counts_table, batch_dates.days).replace(
                counts_df.fillna(0), batch_dates.days
            )

    backfill_in_batches(
        folder,
        dates,
        days_per_step,
        backfill_batch,
        settings=(lookback_days, z_threshold),
    )
    return JobOutput(
        {"run_counts": run_counts_table.read(_RUN_COUNTS_SCHEMA, dates.days)}
    )


def _stage_categories(
    draft: PendingCommit, findings: Mapping[str, DataFrame], days: list[date]
) -> dict[str, DataFrame]:
    write_tasks = [
        partial(draft.dates_of(_table(draft.root, category), days).publish, df, days)
        for category, df in findings.items()
    ]
    return dict(zip(findings, run_concurrently(draft.root.spark, *write_tasks)))


def _stage_csv(
    draft: PendingCommit, findings: Mapping[str, DataFrame], run_date: date
) -> DataFrame:
    combined_df = anomalies.union_findings(findings)
    draft.dates_of(_csv_table(draft.root), [run_date]).replace(combined_df, [run_date])
    return combined_df


def _read_categories(
    findings: Mapping[str, DataFrame], run_date: date, folder: Folder
) -> dict[str, DataFrame]:
    return {
        category: _table(folder, category).read(df.schema, [run_date])
        for category, df in findings.items()
    }


def _csv_table(folder: Folder) -> DatePartitionedCsv:
    return DatePartitionedCsv(folder / "combined_csv", "run_date")


def _table(folder: Folder, category: str) -> DatePartitionedTable:
    return DatePartitionedTable(folder / DATASETS[category], "run_date")
