"""Tests for physical plan properties that only matter at scale."""

import re
from datetime import date

import pytest

from tallyshelf import Period, Store, joins
from tallyshelf.operators.demand import daily_units
from tallyshelf.plans.registry import QUERIES
from tallyshelf.ranges import MAX_RANGES, RangeCover
from tallyshelf.sources.tables import ORDER_ITEMS
from tests.building import OrderLine, day, land, rows_scanned, write_store


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_period_filter_is_pushed_to_both_scans_and_columns_are_pruned(
    spark, odd_dir, plan_of
):
    sunday = date(2025, 6, 29)
    plan = plan_of(
        daily_units(Store.read(spark, odd_dir).during(Period.days(sunday, sunday)))
    )
    pushed_filters = " ".join(re.findall(r"PushedFilters: .*", plan))
    assert (
        "GreaterThanOrEqual(order_date" in pushed_filters
        and "GreaterThanOrEqual(order_id" in pushed_filters
    )
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "order_id:bigint,product_id:bigint,quantity:int",
        "id:bigint,order_date:timestamp_ntz",
        "id:bigint",
    }


def test_top_products_by_day_applies_group_limit_before_shuffle(
    spark, odd_dir, plan_of
):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        plan_of(QUERIES["top_products_by_day"](spark, odd_dir), "simple"),
    )


@pytest.mark.parametrize(
    ("rows", "strategy"),
    [(10, "Broadcast"), (10**6, "SortMergeJoin"), (None, "SortMergeJoin")],
)
def test_broadcast_hint_requires_known_small_row_count(
    spark, settings, plan_of, rows, strategy
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert strategy in plan_of(
        spark.range(5).join(joins.lookup_side(spark.range(5), rows), "id")
    )


def test_old_order_with_corrected_date_does_not_widen_items_scan(spark, tmp_path):
    data_dir = write_store(
        tmp_path, [OrderLine(5, 1, at=day(9)), OrderLine(2**40, 1, at=day(9))]
    )
    land(
        data_dir,
        ORDER_ITEMS,
        [(line_id, 10**6 + line_id, 1, 1, 1.0) for line_id in range(10, 1000)],
    )
    store = Store.read(spark, data_dir)
    assert rows_scanned(store.during(Period(day(9))).items) == 2
    assert store.during(Period(day(10))).items.isEmpty()


@pytest.mark.parametrize(
    "values",
    ["id * 3", "xxhash64(id)", "id % 100 * 1000000007", "if(id = 0, -9e18, id)"],
)
def test_range_cover_contains_all_values_within_max_ranges(spark, values):
    df = spark.range(50_000).selectExpr(f"bigint({values}) AS value")
    cover = RangeCover.of(df, "value")
    assert len(cover.ranges) <= MAX_RANGES
    assert cover.rows == df.where(cover.contains("value")).count() == 50_000


def test_hot_product_key_triggers_adaptive_skew_join(
    spark, settings, monkeypatch, plan_of
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    ids_df = spark.range(0, 60_000, 1, 8)
    store = Store.of(
        ids_df.selectExpr("id", "string(id) name", "string(id) sku"),
        ids_df.selectExpr("id", "TIMESTAMP_NTZ '2025-01-01' order_date"),
        ids_df.selectExpr(
            "id",
            "id order_id",
            "if(id % 3 = 0, 0, id) product_id",
            "1 quantity",
            "id / 8 unit_price",
        ),
    )
    lines_df = store.lines()
    assert lines_df.toArrow().num_rows == 60_000
    assert re.search(r"Join\(skew=true\) \[product_id", plan_of(lines_df, "simple"))


def test_catalog_lookup_does_not_shuffle_lines_by_product(
    spark, data_root, settings, plan_of
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1500"})
    assert "hashpartitioning(product_id" not in plan_of(
        QUERIES["sales_summary"](spark, f"{data_root}/sf0.01")
    )
