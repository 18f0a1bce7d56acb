"""Tables hash-bucketed by a join key, so that joins on that key shuffle neither side."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract, zeroifnull
from pyspark.sql.types import StructType

from tallyshelf.sinks.files import Folder

# Each bucket is read by a single task. Above this multiple of the mean bucket size, a shuffle is
# preferable because it can split the skewed data.
MAX_SKEW_RATIO = 4

_BUCKET_SPEC_FILE = "_buckets.json"
_DATA_FILE_GLOB = "[^_.]*"


@dataclass(frozen=True)
class BucketSpec:
    """A layout of `count` buckets, hashed and sorted by `column`.

    Spark only reads bucketing metadata from a catalog. This spec is stored in a sidecar file in the table
    directory instead, so that the directory can be copied and read by sessions that share no metastore.
    """

    column: str
    count: int

    @classmethod
    def declared_in(cls, folder: Folder) -> BucketSpec | None:
        """Load a table's bucket spec. Returns None if it is missing or the data file count has since changed."""
        if not (folder.is_folder() and folder.is_marked(_BUCKET_SPEC_FILE)):
            return None
        metadata = json.loads(folder.read_text(_BUCKET_SPEC_FILE))
        return (
            cls(metadata["column"], metadata["count"])
            if metadata["files"] == folder.count(_DATA_FILE_GLOB)
            else None
        )

    def write(self, df: DataFrame, folder: Folder) -> None:
        """Overwrite `folder` with bucketed data. The rebalance hint lets multiple tasks write one large bucket."""
        writer = (
            df.hint("rebalance", self.count, self.column)
            .write.format("parquet")
            .mode("overwrite")
        )
        with _temporary_table(folder.spark) as table_name:
            writer.bucketBy(self.count, self.column).sortBy(self.column).saveAsTable(
                table_name, path=folder.location()
            )

    def are_even(self, folder: Folder, skew_threshold_bytes: int) -> bool:
        """Return True if no bucket exceeds both `skew_threshold_bytes` and `MAX_SKEW_RATIO` times the mean size."""
        files_df = folder.spark.read.format("binaryFile").load(folder.path)
        bucket_sizes_df = files_df.groupBy(
            regexp_extract("path", r"_(\d+)\.[^/]*$", 1)
        ).agg(F.sum("length").alias("size"))
        max_bytes, total_bytes = bucket_sizes_df.agg(
            zeroifnull(F.max("size")), zeroifnull(F.sum("size"))
        ).first()
        return max_bytes <= max(
            skew_threshold_bytes, MAX_SKEW_RATIO * total_bytes / self.count
        )

    def declare(self, folder: Folder) -> None:
        folder.publish_text(
            _BUCKET_SPEC_FILE,
            json.dumps({**asdict(self), "files": folder.count(_DATA_FILE_GLOB)}),
        )

    def read(self, folder: Folder, schema: StructType) -> DataFrame:
        escaped_path = folder.location().replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_table(folder.spark) as table_name:
            folder.spark.sql(
                f"""CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet OPTIONS (path '{escaped_path}')
                CLUSTERED BY ({self.column}) SORTED BY ({self.column}) INTO {self.count} BUCKETS"""
            )
            return folder.spark.table(table_name).select(schema.names)


def choose_bucket_count(
    spark: SparkSession, table_bytes: int, target_bytes: int
) -> int:
    """Return enough buckets to meet the target size and use all cores, capped at Spark's bucket limit."""
    num_buckets = max(
        table_bytes // target_bytes + 1, spark.sparkContext.defaultParallelism
    )
    return min(
        num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit. Its data files are not deleted."""
    table_name = f"tallyshelf_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
