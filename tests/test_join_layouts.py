"""Tests for bucketing and Bloom filters, which avoid or reduce shuffling items when joining them to orders."""

import shutil

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tallyshelf import Period, Store, bloom, joins
from tallyshelf.bloom import BloomFilter
from tallyshelf.plans import tables
from tallyshelf.sinks import buckets
from tests.building import day, land, rows_of
from tests.comparing import assert_matches_sql


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def no_broadcasts(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def test_bucketed_orders_and_items_join_without_shuffle(
    spark, odd_dir, output_dir, tmp_path, no_broadcasts
):
    totals_df = tables.loaded_order_totals(spark, odd_dir, output_dir)
    assert "Exchange" not in get_executed_plan(totals_df)
    assert "Exchange" in get_executed_plan(Store.read(spark, odd_dir).dated_items())
    assert spark.catalog.listTables() == []

    copy_dir = str(shutil.copytree(output_dir, tmp_path / "it's a copy"))
    assert "Exchange" not in get_executed_plan(
        Store.read(spark, copy_dir, verify=True).dated_items()
    )
    assert_matches_sql(
        tables.lines_lookback(spark, copy_dir), "lines_lookback", odd_dir
    )


@pytest.mark.parametrize(
    ("max_rows", "false_share"), [(bloom.MAX_ROWS, 0.01), (10, 0.25)]
)
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, max_rows, false_share
):
    monkeypatch.setattr(bloom, "MAX_ROWS", max_rows)
    keys_df = spark.range(200_000).selectExpr(
        "shiftleft(id - 1024, 40) AS key", "id % 10 = 0 AS wanted"
    )
    filtered_df = BloomFilter.of(keys_df.where("wanted"), "key", 20_000).thin_out(
        keys_df, "key"
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(filtered_df)
    counts = dict(rows_of(filtered_df.groupBy("wanted").count()))
    assert counts[True] == 20_000 and counts[False] < false_share * 180_000


@pytest.mark.parametrize(
    ("broadcast_rows", "is_filtered"), [(10_000, False), (100, True), (1, False)]
)
def test_membership_flags_match_across_join_strategies(
    spark, monkeypatch, broadcast_rows, is_filtered
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    df = spark.range(20_000).selectExpr("id", "nullif(id DIV 2, 0) AS key")
    members_df = spark.range(3000).selectExpr("nullif(id DIV 2 * 7, 0) AS key")
    flagged_df = bloom.flag_members(df, members_df, "key", "is_member")
    assert ("_words" in get_executed_plan(flagged_df)) == is_filtered
    assert rows_of(flagged_df) == [
        (i, i // 2 or None, i > 1 and i // 2 % 7 == 0) for i in range(20_000)
    ]


def test_bloom_filter_prunes_items_when_order_ids_are_not_chronological(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 100)
    ids_df = spark.range(60_000)
    noon_sql = "TIMESTAMP_NTZ '2024-01-01 12:00'"
    store = Store.of(
        spark.range(1).selectExpr("id", "'name' name", "'sku' sku"),
        ids_df.selectExpr(
            "xxhash64(id) id", f"{noon_sql} + make_dt_interval(id % 30) order_date"
        ),
        ids_df.selectExpr(
            "id",
            "xxhash64(id) order_id",
            "0L product_id",
            "1 quantity",
            "1D unit_price",
        ),
    )
    single_day_store = store.during(Period(day(3), day(4)))
    assert single_day_store.items.count() < 2600
    assert rows_of(single_day_store.lines(), "line_id") == [
        (line_id,) for line_id in range(3, 60_000, 30)
    ]
    assert "Join" not in get_executed_plan(
        store.during(Period(day(1))).items
    ), "nearly all orders are kept"
    monkeypatch.setattr(bloom, "MAX_ROWS", 1)
    assert "Join" not in get_executed_plan(
        store.during(Period(day(3), day(5))).items
    ), "too many for a filter"


@pytest.mark.parametrize("name", ["revoked_order_lines", "lines_for_date"])
def test_bloom_filtered_results_match_sql(spark, data_root, monkeypatch, name):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 20)
    monkeypatch.setattr("tallyshelf.store._LOOSE_RANGES", 0)
    result_df = getattr(tables, name)(spark, f"{data_root}/sf0.01")
    assert "_words" in get_executed_plan(result_df)
    assert_matches_sql(result_df, name, f"{data_root}/sf0.01")


def test_salted_join_spreads_hot_key_across_partitions(spark, settings, no_broadcasts):
    settings({"spark.sql.adaptive.enabled": "false"})
    skewed_df = spark.range(9000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    joined_df = joins.salted_join(
        skewed_df, spark.range(8000).toDF("key"), ["key"], col("id")
    )
    partition_sizes = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8500 and max(partition_sizes) < 2000
