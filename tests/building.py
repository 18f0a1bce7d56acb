"""Helpers for building small test stores."""

import json
import os
import uuid
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from typing import NamedTuple
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyshelf import Store
from tallyshelf.sources.tables import INVENTORY_POLLS, ORDER_FEED, STORE_TABLES

START = datetime(2024, 1, 1, 12)

_file_mtimes = count(1_700_000_000)


class OrderLine(NamedTuple):
    """An order line. An order takes its date, customer and status from its first line."""

    order: int
    product: int
    quantity: int = 1
    price: float = 10.0
    at: datetime = START
    customer: str | None = "Ann Example"
    status: str | None = "Delivered"


def day(offset):
    return START + timedelta(days=offset)


def make_daily_lines(quantities, product=1, price=10.0):
    """Build one order per day beginning at START, skipping days whose quantity is None."""
    return [
        OrderLine(1000 * product + offset, product, quantity, price, day(offset))
        for offset, quantity in enumerate(quantities)
        if quantity is not None
    ]


def product(product_id, stock=50, name=None, sku=None, price=10.0):
    return (
        product_id,
        f"Widget {product_id}" if name is None else name,
        sku or f"W{product_id:03}",
        stock,
        price,
        None,
    )


def make_store_rows(lines, products=None):
    """Build the product, order and item rows. `products` defaults to the products referenced by `lines`."""
    orders = {
        line.order: (line.order, line.at, 0.0, line.status, line.customer)
        for line in reversed(lines)
    }
    if products is None:
        products = [
            product(product_id)
            for product_id in sorted({line.product for line in lines})
        ]
    items = [
        (line_id, *line[:3], float(line.price)) for line_id, line in enumerate(lines, 1)
    ]
    return products, list(orders.values()), items


def make_arrow_table(schema, rows):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def make_df(spark, schema_ddl, rows):
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_table_df(spark, table, rows):
    return make_df(spark, table.schema.toDDL(), rows)


def make_store(spark, lines, products=None):
    tables = zip(STORE_TABLES, make_store_rows(lines, products))
    return Store.of(*(make_table_df(spark, table, rows) for table, rows in tables))


def land(data_dir, table, rows):
    """Add a Parquet file to a table's directory, with a later mtime than all previously landed files."""
    table_dir = Path(table.path(str(data_dir)))
    table_dir.mkdir(parents=True, exist_ok=True)
    mtime = next(_file_mtimes)
    temp_path = table_dir / f"_{mtime}"
    pq.write_table(make_arrow_table(table.schema, rows), temp_path)
    os.utime(temp_path, (mtime, mtime))
    temp_path.rename(table_dir / f"part-{mtime}.parquet")


def write_store(data_dir, lines=(), products=None, feed=(), polls=()):
    """Write all five tables to a data directory and return its path."""
    tables = (*STORE_TABLES, ORDER_FEED, INVENTORY_POLLS)
    for table, rows in zip(tables, (*make_store_rows(lines, products), feed, polls)):
        land(data_dir, table, rows)
    return str(data_dir)


def make_feed_row(line_id, line, delay=timedelta(minutes=1)):
    """Build an order feed row."""
    return (
        line_id,
        line.at + delay,
        line.order,
        line.at,
        line.customer,
        *line[1:3],
        float(line.price),
    )


def make_poll_row(response_id, body, at=START, status=200):
    """Build an inventory poll row. The body is JSON-encoded unless it is a string or None."""
    return (
        response_id,
        at,
        status,
        body if body is None or isinstance(body, str) else json.dumps(body),
    )


def make_stock_records(**stocks):
    """Build stock records from keyword arguments, e.g. `p1=3` for product 1 with 3 units."""
    return [
        {"id": int(key[1:]), "stockQuantity": stock} for key, stock in stocks.items()
    ]


class Stopped(Exception):
    """Simulated failure that interrupts a run."""


def fail_on_call(target, name, call_number):
    """Return a context manager that patches a function to raise `Stopped` on the given call (1-based)."""
    original = getattr(target, name)
    call_counter = count(1)

    def failing_wrapper(*args):
        if next(call_counter) == call_number:
            raise Stopped
        return original(*args)

    return mock.patch.object(target, name, failing_wrapper)


def list_data_files(directory):
    """Return the data files under a directory. Spark never reuses file names, so rewrites are detectable."""
    return set(Path(directory).rglob("part-*"))


def rows_scanned(rows):
    """Return the output row count of the scan in a filter/projection query, after Parquet data skipping."""
    rows.collect()
    metrics = rows._jdf.queryExecution().executedPlan().collectLeaves().head().metrics()
    return metrics.apply("numOutputRows").value()


def count_spark_jobs(spark, action):
    """Return the number of Spark jobs triggered by calling `action`."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def rows_of(df, *columns):
    """Collect a DataFrame as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )
