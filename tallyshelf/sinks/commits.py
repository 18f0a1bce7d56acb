"""All-or-nothing commits across all datasets of a run.

A run writes to a hidden staging directory that readers do not see. Once all data is written, a small commit
record is published and the staged directories are renamed to their final paths. A run that fails before the
record is published changes nothing, and one interrupted after that is rolled forward by the next run. Tables
remain plain directories of files.

Data replaced by a commit is retained under `_replaced/commit=<number>` until the directory's owner removes it.
`TableVersion` reads the tables as of a given commit (time travel).
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field, replace
from datetime import date
from typing import Any

from tallyshelf.sinks.dated import DatePartitionedTable
from tallyshelf.sinks.files import Folder


class CommitConflict(RuntimeError):
    """Raised when a concurrent run commits to the same directory while this run is writing."""


@dataclass
class PendingCommit:
    """Staged changes for commit `number`.

    `notes` is metadata that is initialized from the previous commit and stored with this one.
    """

    number: int
    notes: dict[str, Any]
    root: Folder
    name: str = field(default_factory=lambda: f"_drafts/{uuid.uuid4().hex}")
    paths: list[str] = field(default_factory=list)

    def instead_of(self, folder: Folder) -> Folder:
        """Register a directory under the root for overwrite and return its staging directory.

        If nothing is written there, the commit leaves the target empty.
        """
        self.paths.append(folder.relative_to(self.root))
        return self.mirror(folder)

    def dates_of(
        self, table: DatePartitionedTable, days: Sequence[date]
    ) -> DatePartitionedTable:
        """Register date partitions of a table under the root for overwrite and return an empty staging table."""
        self.paths.extend(table.partition(day).relative_to(self.root) for day in days)
        return replace(table, folder=self.mirror(table.folder))

    def mirror(self, folder: Folder) -> Folder:
        """Return the staging directory for `folder`, for a single write to multiple registered subdirectories."""
        return self.root / self.name / folder.relative_to(self.root)


@dataclass(frozen=True)
class CommitLog:
    """Commit log for the datasets under a root directory. Versions start at 1. Assumes a single writer."""

    root: Folder

    def version(self) -> int:
        """Return the latest fully applied commit version, or 0 if there is none."""
        latest_version = self.last_recorded()
        return (
            latest_version
            if not latest_version or self.is_done(latest_version)
            else latest_version - 1
        )

    def notes(self, version: int | None = None) -> dict[str, Any]:
        """Return a commit's metadata, defaulting to the latest fully applied commit."""
        version = self.version() if version is None else version
        return self.record(version)["notes"] if version else {}

    def recover(self) -> int:
        """Roll forward any commit interrupted after its record was written, and return the current version."""
        latest_version = self.last_recorded()
        if latest_version and not self.is_done(latest_version):
            self._put_in_place(latest_version)
        return latest_version

    @contextmanager
    def transaction(self) -> Iterator[PendingCommit]:
        """Commit everything staged in the block. No commit is made if the block fails or changes nothing.

        DataFrames that read staged data are invalid after the block, because the staged directories have moved.
        """
        latest_version = self.recover()
        pending = PendingCommit(
            latest_version + 1, self.notes(latest_version), self.root
        )
        with ExitStack() as stack:
            (self.root / pending.name).make(stack)
            yield pending
            if not pending.paths and pending.notes == self.notes(latest_version):
                return
            if self._records.is_marked(f"{pending.number}.json"):
                raise CommitConflict(
                    f"{self.root.path} got commit {pending.number} from another run"
                )
            has_data_by_path = {
                path: (self.root / pending.name / path).exists()
                for path in pending.paths
            }
            replaced_paths = [
                path for path in pending.paths if (self.root / path).exists()
            ]
            record = json.dumps(
                {
                    "draft": pending.name,
                    "paths": has_data_by_path,
                    "replaces": replaced_paths,
                    "notes": pending.notes,
                }
            )
            # From here on, staged data must survive a failure so that the next run can finish the commit.
            staging_cleanup = stack.pop_all()
        self._records.publish_text(f"{pending.number}.json", record)
        self._put_in_place(pending.number)
        staging_cleanup.close()

    def record(self, version: int) -> dict[str, Any]:
        """Read a commit record.

        It contains the staging directory (`draft`), the metadata (`notes`), whether each target path has staged
        data (`paths`) and the paths whose existing data is overwritten (`replaces`).
        """
        return json.loads(self._records.read_text(f"{version}.json"))

    def is_done(self, version: int) -> bool:
        return self._records.is_marked(f"{version}.done")

    def replaced_by(self, version: int) -> Folder:
        """Return the directory that retains the data a commit replaced, under its original relative paths."""
        return self.root / "_replaced" / f"commit={version}"

    def last_recorded(self) -> int:
        """Return the latest recorded version. Versions are contiguous, so exponential search avoids a listing."""
        latest_version, step = 0, 1
        while self._records.is_marked(f"{latest_version + step}.json"):
            latest_version = latest_version + step
            step = 2 * step
        while step := step // 2:
            if self._records.is_marked(f"{latest_version + step}.json"):
                latest_version += step
        return latest_version

    @property
    def _records(self) -> Folder:
        return self.root / "_commits"

    def _put_in_place(self, version: int) -> None:
        """Move staged directories to their final paths. Idempotent: those already moved are skipped."""
        record = self.record(version)
        for path, has_data in record["paths"].items():
            staged_dir = self.root / record["draft"] / path
            target_dir = self.root / path
            if has_data and not staged_dir.exists():
                continue
            if target_dir.exists():
                target_dir.move_to(self.replaced_by(version) / path)
            if has_data:
                staged_dir.move_to(target_dir)
        self._records.mark(f"{version}.done")
