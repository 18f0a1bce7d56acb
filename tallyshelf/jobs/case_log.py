"""A persistent log of anomaly cases, updated from the nightly scans in chronological order."""

from datetime import date

from pyspark.sql import SparkSession

from tallyshelf.defaults import LOOKBACK_DAYS, Z_THRESHOLD
from tallyshelf.jobs.anomalies import RUN_TIME
from tallyshelf.jobs.output import JobOutput
from tallyshelf.operators.cases import add_nights
from tallyshelf.operators.replay import NightlyRuns, flag_past_runs
from tallyshelf.periods import Calendar
from tallyshelf.sinks.files import Folder
from tallyshelf.sinks.journal import save_or_verify_settings
from tallyshelf.sinks.snapshot import SnapshotTable
from tallyshelf.sinks.staging import scratch_scope
from tallyshelf.store import Store

FOLDER = "anomaly_cases"

_CASES_SCHEMA = """anomaly_category string, product_id bigint, sale_date date, line_id bigint, first_run_date date,
    last_run_date date, runs_flagged int, last_z_score double, state string, order_date timestamp_ntz"""


def run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    first_date: date,
    last_date: date,
    lookback_days: int = LOOKBACK_DAYS,
    z_threshold: float = Z_THRESHOLD,
    days_per_step: int = 14,
) -> JobOutput:
    """Update the anomaly case log through the nightly run of `last_date`.

    A new log starts at `first_date`. An existing log resumes from the first unprocessed date, so no
    run is skipped or double-counted. Dates are processed in batches, with one pass over the lines per batch.
    The lookback and threshold are fixed when the log is created; other values need a separate output folder.
    """
    dates = Calendar.spanning(first_date, last_date)
    cases_table = SnapshotTable(Folder(spark, output_dir) / FOLDER, _CASES_SCHEMA)
    save_or_verify_settings(
        cases_table.folder, lookback_days=lookback_days, z_threshold=z_threshold
    )
    if (checkpoint_ordinal := cases_table.version()) is not None:
        dates = Calendar(
            date.fromordinal(checkpoint_ordinal + 1),
            max(last_date.toordinal() - checkpoint_ordinal, 0),
        )
    store = Store.read(spark, data_dir, verify=True)
    for batch in dates.split(days_per_step):
        runs = NightlyRuns(batch, RUN_TIME, lookback_days)
        with scratch_scope():
            flagged_df = flag_past_runs(store, runs, z_threshold)
            cases_table.replace(
                add_nights(cases_table.read(), flagged_df, runs), batch.last.toordinal()
            )
    return JobOutput({"cases": cases_table.read().drop("order_date")})
