"""Intermediate tables in the cluster's shared folder, `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyshelf.sinks.files import Folder

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create an empty folder accessible to all executors, deleted on scope exit or, if unscoped, application exit."""
    return Folder(spark, _get_shared_root(spark)).new_temporary_child(_scope.get())


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data staged within the block on exit, so that long runs do not accumulate temporary tables."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to scratch storage and read it back, for reuse across several steps.

    Unlike a cache, the staged table survives executor loss. It also gives the optimizer accurate
    size statistics, so Spark broadcasts it if and only if it is small.
    """
    return create_scratch_folder(rows.sparkSession).write(rows)


class IterativeStaging:
    """Staging for iterative computations: each table is derived from the previous one, which is then deleted.

    The final table is retained until the scope in which this instance was created exits.
    """

    def __init__(self) -> None:
        self._scope = _scope.get()
        self._latest = ExitStack()

    def stage(self, rows: DataFrame) -> DataFrame:
        spark, previous_scope, self._latest = (
            rows.sparkSession,
            self._latest,
            ExitStack(),
        )
        if self._scope is not None:
            self._scope.enter_context(self._latest)
        with previous_scope:
            return (
                Folder(spark, _get_shared_root(spark))
                .new_temporary_child(self._latest)
                .write(rows)
            )


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the block. Lineage is kept so lost partitions can be recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _get_shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()
