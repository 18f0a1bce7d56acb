"""Test that partition count, not size, grows with the data. A low rows-per-task target simulates a large store."""

import re
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tallyshelf import Store, joins, workload
from tallyshelf.operators import baskets
from tallyshelf.plans.registry import QUERIES
from tests.building import OrderLine, day, product, write_store
from tests.comparing import assert_matches_sql

ROWS_PER_TASK = 400


@pytest.fixture(autouse=True)
def small_tasks(settings, monkeypatch):
    settings(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr(workload, "ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write recent four-line orders, skewed toward one product and with a few products missing from the catalog."""
    rng = Random(1)
    lines = [
        OrderLine(
            order_id,
            max(rng.randrange(-10, 90), 0),
            rng.randint(-1, 5),
            order_id % 7 / 4,
            day(470 + order_id % 70),
        )
        for order_id in range(1000)
        for _ in range(4)
    ]
    return write_store(
        tmp_path_factory.mktemp("large"),
        lines,
        [product(product_id) for product_id in range(85)],
    )


def get_max_partition_size(df):
    return max(count for _, count in df.groupBy(spark_partition_id()).count().collect())


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_line_and_product_day_partition_sizes_are_bounded(spark, data_dir):
    store = Store.read(spark, data_dir)
    daily_units_df = QUERIES["daily_units"](spark, data_dir)
    for df in (
        store.dated_items(),
        store.per_order_and_product(F.count("*")),
        daily_units_df,
    ):
        assert get_max_partition_size(df) < 2 * ROWS_PER_TASK


@pytest.mark.parametrize(
    "name",
    ["daily_units", "daily_product_sales", "top_products_by_day", "revenue_by_status"],
)
def test_results_match_sql_after_repartitioning(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir)


def test_skewed_order_skips_repartition_to_allow_skew_join(spark, tmp_path):
    lines = [OrderLine(i * (i % 2), 1) for i in range(2000)]
    assert "REPARTITION" not in get_executed_plan(
        Store.read(spark, write_store(tmp_path, lines)).dated_items()
    )


def test_product_pair_partition_sizes_are_bounded(spark, data_dir, monkeypatch):
    max_partition_sizes = []
    original_best = baskets._best

    def record_partition_size(pair_counts_df, count):
        max_partition_sizes.append(get_max_partition_size(pair_counts_df))
        return original_best(pair_counts_df, count)

    monkeypatch.setattr(baskets, "_best", record_partition_size)
    assert_matches_sql(
        QUERIES["products_bought_together"](spark, data_dir),
        "products_bought_together",
        data_dir,
    )
    assert max(max_partition_sizes) < 2 * ROWS_PER_TASK


def test_rollup_uses_session_shuffle_partitions_only_for_period_totals(
    spark, data_dir, monkeypatch
):
    # The threshold allows broadcasting the five unknown products, but not the catalog or the orders.
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 5)
    result = QUERIES["sales_period_rollup"](spark, data_dir)
    assert not re.search(
        r"Exchange hashpartitioning\(.*(product|order)_id.*ENSURE_REQUIREMENTS",
        get_executed_plan(result),
    )
    assert_matches_sql(result, "sales_period_rollup", data_dir)
