"""A fully overwritten table for streaming state where each batch updates most rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyshelf.sinks.files import Folder

_BATCH_MARKER = "_BATCH"


@dataclass(frozen=True)
class SnapshotTable:
    """A double-buffered table: each batch reads the active buffer and overwrites the standby buffer.

    A buffer becomes active through a commit marker that is written last, so an interrupted write
    leaves the previous snapshot in effect.
    """

    folder: Folder
    schema: StructType | str

    def read(self) -> DataFrame:
        _, (batch_id, active_buffer) = self._copies()
        df = active_buffer.read(self.schema)
        return df if batch_id >= 0 else df.limit(0)

    def version(self) -> int | None:
        """Return the ID of the batch that wrote the current snapshot, or None if there is no snapshot."""
        _, (latest_batch_id, _) = self._copies()
        return latest_batch_id if latest_batch_id >= 0 else None

    def includes(self, batch_id: int) -> bool:
        """Return whether this batch was already applied, as when it is replayed after a restart."""
        _, (latest_batch_id, _) = self._copies()
        if batch_id < latest_batch_id:
            raise RuntimeError(
                f"{self.folder.path} is at batch {latest_batch_id}, but the stream at {batch_id}: "
                "the table and the stream's checkpoint must be kept together"
            )
        return batch_id == latest_batch_id

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        (_, standby_buffer), _ = self._copies()
        standby_buffer.write(rows)
        standby_buffer.mark(f"{_BATCH_MARKER}={batch_id}")

    def _copies(self) -> list[tuple[int, Folder]]:
        """Return (batch ID, folder) for the standby and active buffers, in that order. The ID is -1 if uncommitted."""
        buffers = [self.folder / "copy-a", self.folder / "copy-b"]
        batch_ids = [
            max(map(int, buffer.values(_BATCH_MARKER)), default=-1)
            for buffer in buffers
        ]
        return sorted(zip(batch_ids, buffers), key=lambda entry: entry[0])
