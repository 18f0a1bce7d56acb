"""The five input tables. Each is stored in a data directory as a file or folder named `<name>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tallyshelf.sinks.buckets import BucketSpec
from tallyshelf.sinks.files import Folder

SOURCE_FILE = "source_file"
# The source file's modification time, in microseconds since the Unix epoch.
LANDED_AT = "landed_at"


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


@dataclass(frozen=True)
class Table:
    """An input table. Set `dense` if it compresses so well that its file splits give too little parallelism.

    If `join_key` is set, loads bucket the table by that column and reads take advantage of the bucketing.
    """

    name: str
    schema: StructType
    dense: bool = False
    join_key: str | None = None

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(
        self, spark: SparkSession, data_dir: str, verify: bool = False
    ) -> DataFrame:
        """Read the table with its declared schema.

        Parquet reads return nulls for a missing column, which would look like a day without sales.
        Jobs that publish their results therefore set `verify` to validate the stored schema first.
        """
        if verify:
            self.verify(spark.read.parquet(self.path(data_dir)).schema)
        static_df = self._stored(spark, data_dir)
        return self._spread(static_df, static_df) if self.dense else static_df

    def stream(
        self,
        spark: SparkSession,
        data_dir: str,
        files_per_batch: int | None = None,
        include_source_file: bool = False,
    ) -> DataFrame:
        """Stream the table's files as they arrive, optionally tagging each row with its source file.

        The table must exist but may be empty. If it has any files, its stored schema is validated.
        """
        static_df = self._stored(spark, data_dir)
        reader = spark.readStream.schema(self.schema)
        if static_df.inputFiles():
            self.verify(spark.read.parquet(self.path(data_dir)).schema)
        # By default, Spark ignores files more than a week older than the newest file.
        reader = reader.option("maxFileAge", "36500d")
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A plain path must be a directory, whereas a glob pattern can also match a single file.
        stream_df = reader.parquet(f"{data_dir}/{{{self.name}.parquet}}")
        if include_source_file:
            stream_df = with_source_file(stream_df)
        return self._spread(stream_df, static_df) if self.dense else stream_df

    def verify(self, stored_schema: StructType) -> None:
        """Raise on missing columns or type mismatches. TIMESTAMP is accepted for TIMESTAMP_NTZ and read as UTC."""
        stored_types = {
            field.name: field.dataType.simpleString() for field in stored_schema
        }
        stored_types = {
            name: "timestamp_ntz" if type_name == "timestamp" else type_name
            for name, type_name in stored_types.items()
        }
        mismatches = [
            f"{field.name} should be {expected_type} but is {stored_types.get(field.name, 'missing')}"
            for field in self.schema
            if stored_types.get(field.name)
            != (expected_type := field.dataType.simpleString())
        ]
        if mismatches:
            raise SchemaMismatch(f"{self.name}: {'; '.join(mismatches)}")

    def buckets(self, spark: SparkSession, data_dir: str) -> BucketSpec | None:
        return (
            BucketSpec.declared_in(Folder(spark, self.path(data_dir)))
            if self.join_key
            else None
        )

    def _stored(self, spark: SparkSession, data_dir: str) -> DataFrame:
        folder = Folder(spark, self.path(data_dir))
        if bucket_spec := self.buckets(spark, data_dir):
            return bucket_spec.read(folder, self.schema)
        return spark.read.schema(self.schema).parquet(folder.path)

    def _spread(self, df: DataFrame, static_df: DataFrame) -> DataFrame:
        """Repartition by the ID column if the input splits would leave at least half the cores idle."""
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        if 2 * static_df.rdd.getNumPartitions() > parallelism:
            return df
        return df.repartition(parallelism, self.schema.names[0])


def with_source_file(df: DataFrame) -> DataFrame:
    landed_at = unix_micros("_metadata.file_modification_time")
    return df.withColumns(
        {SOURCE_FILE: col("_metadata.file_path"), LANDED_AT: landed_at}
    )


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


PRODUCTS = Table(
    "products",
    _build_schema(
        id=LongType(),
        name=StringType(),
        sku=StringType(),
        stock_quantity=IntegerType(),
        price=DoubleType(),
        created_at=TimestampNTZType(),
    ),
)
ORDERS = Table(
    "store_orders",
    _build_schema(
        id=LongType(),
        order_date=TimestampNTZType(),
        total_amount=DoubleType(),
        status=StringType(),
        customer_name=StringType(),
    ),
    join_key="id",
)
ORDER_ITEMS = Table(
    "order_items",
    _build_schema(
        id=LongType(),
        order_id=LongType(),
        product_id=LongType(),
        quantity=IntegerType(),
        unit_price=DoubleType(),
    ),
    join_key="order_id",
)
ORDER_FEED = Table(
    "order_line_feed",
    _build_schema(
        line_id=LongType(),
        received_at=TimestampNTZType(),
        order_id=LongType(),
        order_date=TimestampNTZType(),
        customer_name=StringType(),
        product_id=LongType(),
        quantity=IntegerType(),
        unit_price=DoubleType(),
    ),
)
INVENTORY_POLLS = Table(
    "inventory_polls",
    _build_schema(
        response_id=LongType(),
        polled_at=TimestampNTZType(),
        http_status=IntegerType(),
        payload=StringType(),
    ),
    dense=True,
)

STORE_TABLES = (PRODUCTS, ORDERS, ORDER_ITEMS)
