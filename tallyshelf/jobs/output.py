"""The common job return type and the shared backfill loop."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tallyshelf.periods import Calendar
from tallyshelf.sinks.files import Folder
from tallyshelf.sinks.journal import RunJournal
from tallyshelf.sinks.staging import scratch_scope

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobOutput:
    """A job's output datasets, read back from storage, and the metrics it reports."""

    datasets: Mapping[str, DataFrame]
    figures: Mapping[str, int | float] = field(default_factory=dict)

    def __getitem__(self, dataset: str) -> DataFrame:
        return self.datasets[dataset]


def report_job_output(
    job: str, datasets: Mapping[str, DataFrame], metrics: Mapping[str, int | float]
) -> JobOutput:
    log.info(
        "%s: %s", job, ", ".join(f"{name} = {value}" for name, value in metrics.items())
    )
    return JobOutput(datasets, metrics)


def backfill_in_batches(
    folder: Folder,
    dates: Calendar,
    days_per_step: int,
    process_batch: Callable[[Calendar], object],
    settings: Sequence[int | float] = (),
) -> None:
    """Backfill a date range in batches, so that each pass over the input covers multiple dates.

    After an interruption, a rerun with the same dates and `settings` processes only the unfinished batches.
    """
    journal = RunJournal(
        folder / "_backfills" / "_".join(map(str, [dates.first, dates.last, *settings]))
    )
    for batch in dates.split(days_per_step):
        batch_name = f"{batch.first}_{batch.last}"
        if not journal.is_finished(batch_name):
            with scratch_scope():
                process_batch(batch)
            journal.finish(batch_name)
            log.info("rebuilt %s to %s in %s", batch.first, batch.last, folder.path)
    journal.close()
