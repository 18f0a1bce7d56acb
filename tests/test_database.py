"""Tests for the JDBC extract, using an embedded in-memory database that opens no network port."""

import json
import uuid
from datetime import datetime

import pytest

from tallyshelf import cli
from tallyshelf.sources.tables import ORDER_ITEMS, ORDERS, PRODUCTS
from tests.building import rows_of

# Skewed keys: two contiguous ID ranges separated by a very large gap.
ITEM_IDS = [*range(-20, 130), *range(2**50, 2**50 + 50)]


@pytest.fixture
def url(spark, tmp_path_factory):
    url = f"jdbc:derby:memory:store{uuid.uuid4().hex}"
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path_factory.mktemp("derby") / "log")
    )
    connection = spark._jvm.java.sql.DriverManager.getConnection(f"{url};create=true")
    for statement in (
        """CREATE TABLE Products (id INT PRIMARY KEY, name VARCHAR(200), sku VARCHAR(100),
           stock_quantity INT, price FLOAT, created_at TIMESTAMP, shelf INT)""",
        """CREATE TABLE Orders (id INT PRIMARY KEY, order_date TIMESTAMP, total_amount DECIMAL(9, 2),
           status VARCHAR(50), customer_name VARCHAR(200))""",
        "CREATE TABLE OrderItems (id BIGINT PRIMARY KEY, order_id INT, product_id INT, quantity INT, unit_price FLOAT)",
        "INSERT INTO Products VALUES (1, ' Crème ', '007', NULL, 1.2345, '2025-01-02 03:04:05.678901', 9)",
        "INSERT INTO OrderItems VALUES "
        + ", ".join(f"({item_id}, 1, 1, 2, 0.5)" for item_id in ITEM_IDS),
    ):
        connection.createStatement().execute(statement)
    yield url
    connection.close()


def test_extract_writes_all_tables_with_expected_schemas_and_rows(
    spark, url, tmp_path, output_dir
):
    connection_file = tmp_path / "connection.json"
    connection_file.write_text(
        json.dumps({"url": url, "rows_per_partition": 30, "max_connections": 3})
    )
    cli.extract(spark, connection_file, output_dir)
    created_at = datetime(2025, 1, 2, 3, 4, 5, 678901)
    assert rows_of(PRODUCTS.read(spark, output_dir, verify=True)) == [
        (1, " Crème ", "007", None, 1.2345, created_at)
    ]
    assert rows_of(ORDERS.read(spark, output_dir, verify=True)) == []
    assert rows_of(ORDER_ITEMS.read(spark, output_dir, verify=True)) == [
        (n, 1, 1, 2, 0.5) for n in ITEM_IDS
    ]
