from datetime import date, datetime, timedelta

import pytest

from tallyshelf import Period
from tallyshelf.operators import orders, pricing, sales
from tests.building import START, OrderLine, day, make_store, product, rows_of

ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.mark.parametrize(
    ("lines", "figures"),
    [
        (
            [OrderLine(1, 10, 2, 10), OrderLine(1, 20, 1, 20), OrderLine(2, 10, 5, 10)],
            (90.0, 2, 45.0),
        ),
        (
            [
                OrderLine(1, 1, 1, 5),
                OrderLine(1, 2, 2, 5),
                OrderLine(2, 1, 1, 5),
                OrderLine(3, 1, 3, 5),
            ],
            (35.0, 3, 11.67),
        ),
        ([OrderLine(1, 7, 4, 25)], (100.0, 1, 100.0)),
        ([OrderLine(1, 1, 1, 0.001)], (0.0, 1, 0.0)),
        ([OrderLine(1, 1, 1, 5), OrderLine(2, 1, -3, 5)], (-10.0, 2, -5.0)),
        ([], (0.0, 0, 0.0)),
    ],
)
def test_totals_computes_summary_metrics(spark, lines, figures):
    assert rows_of(
        sales.totals(make_store(spark, lines).lines()), *sales.SUMMARY_METRICS
    ) == [figures]


def test_day_period_includes_start_and_excludes_next_midnight(spark):
    midnight = datetime(2024, 1, 2)
    timestamps = [
        midnight - ONE_MICROSECOND,
        midnight,
        midnight + timedelta(days=1) - ONE_MICROSECOND,
        midnight + timedelta(days=1),
    ]
    store = make_store(
        spark, [OrderLine(order_id, 1, at=ts) for order_id, ts in enumerate(timestamps)]
    )
    single_day_store = store.during(Period.days(midnight.date(), midnight.date()))
    assert rows_of(single_day_store.lines(), "order_id") == [(1,), (2,)]


def test_lookback_starts_at_exact_timestamp_and_has_no_upper_bound(spark):
    timestamps = [day(-90) - ONE_MICROSECOND, day(-90), day(5)]
    store = make_store(
        spark, [OrderLine(order_id, 1, at=ts) for order_id, ts in enumerate(timestamps)]
    )
    assert rows_of(store.during(Period.lookback(START, 90)).lines(), "order_id") == [
        (1,),
        (2,),
    ]


def test_period_filter_handles_non_chronological_order_ids(spark):
    store = make_store(
        spark,
        [
            OrderLine(1, 1, at=day(3)),
            OrderLine(5, 1, at=day(0)),
            OrderLine(9, 1, at=day(3)),
        ],
    )
    assert rows_of(store.during(Period(day(1))).lines(), "order_id") == [(1,), (9,)]


def test_keeps_cancelled_and_duplicate_lines_but_drops_unmatched(spark):
    lines = [OrderLine(1, 1, status="Cancelled"), OrderLine(1, 1), OrderLine(2, 99)]
    assert rows_of(make_store(spark, lines, [product(1)]).lines(), "line_id") == [
        (1,),
        (2,),
    ]


def test_returns_top_ten_products_by_revenue(spark):
    store = make_store(spark, [OrderLine(i, i, 1, i) for i in range(1, 20)])
    assert [row.product_id for row in sales.get_top_products(store).collect()] == list(
        range(19, 9, -1)
    )


def test_ranks_by_unrounded_revenue_and_breaks_ties_by_lowest_id(spark):
    lines = [OrderLine(i, i, 1, 5) for i in range(1, 12)] + [
        OrderLine(12, 12, 1, 5.001)
    ]
    ranked = rows_of(
        sales.top_products_by_day(make_store(spark, lines)),
        "rank",
        "product_id",
        "revenue",
    )
    assert ranked == [(1, 12, 5.0)] + [(i + 1, i, 5.0) for i in range(1, 10)]


def test_products_with_same_name_are_aggregated_separately(spark):
    same_name_products = [
        product(1, name="Mug", sku="M"),
        product(2, name="Mug", sku="M"),
    ]
    store = make_store(spark, [OrderLine(1, 1), OrderLine(1, 2)], same_name_products)
    assert rows_of(sales.aggregate_product_sales(store), "product_id", "revenue") == [
        (1, 10.0),
        (2, 10.0),
    ]


def test_week_over_week_comparison_resets_after_week_without_sales(spark):
    store = make_store(
        spark, [OrderLine(week, 1, week + 1, at=day(7 * week)) for week in (0, 1, 3)]
    )
    assert rows_of(
        sales.compare_week_over_week(store),
        "week_start",
        "previous_rank",
        "revenue_change",
    ) == [
        (date(2024, 1, 1), None, 10.0),
        (date(2024, 1, 8), 1, 10.0),
        (date(2024, 1, 22), None, 40.0),
    ]


def test_abc_class_thresholds_are_inclusive(spark):
    lines = [
        OrderLine(1, product_id, 1, price)
        for product_id, price in enumerate([80, 15, 5, 0])
    ] + [OrderLine(1, 9, -1)]
    classes_df = sales.assign_abc_classes(make_store(spark, lines))
    assert rows_of(classes_df, "rank", "cumulative_share", "revenue_class") == [
        (1, 0.8, "A"),
        (2, 0.95, "B"),
        (3, 1.0, "C"),
    ]


def test_detects_duplicate_submissions_across_time_buckets(spark):
    duplicates = [
        OrderLine(i, 1, at=START + i * timedelta(minutes=10)) for i in range(40)
    ]
    out_of_window_line = OrderLine(
        40, 1, at=duplicates[-1].at + timedelta(minutes=10) + ONE_MICROSECOND
    )
    actual_df = orders.find_duplicate_submissions(
        make_store(spark, [*duplicates, out_of_window_line])
    )
    assert rows_of(actual_df, "order_id", "previous_order_id") == [
        (n, n - 1) for n in range(1, 40)
    ]


def test_duplicates_with_same_timestamp_are_linked_across_id_blocks(spark):
    block_size = 2**orders.ID_BLOCK_BITS
    duplicate_ids = [
        -block_size - 1,
        -1,
        0,
        5,
        block_size - 1,
        block_size,
        9 * block_size,
    ]
    store = make_store(
        spark,
        [
            *(OrderLine(order_id, 1) for order_id in duplicate_ids),
            OrderLine(3, 1, at=START + ONE_MICROSECOND),
        ],
    )
    actual = rows_of(
        orders.find_duplicate_submissions(store), "previous_order_id", "order_id"
    )
    assert actual == list(zip(duplicate_ids, [*duplicate_ids[1:], 3]))


def test_duplicate_orders_require_same_count_of_each_line(spark):
    baskets = {1: [1, 1, 2], 2: [1, 2, 2], 3: [2, 1, 1]}
    store = make_store(
        spark,
        [
            OrderLine(order_id, item)
            for order_id, items in baskets.items()
            for item in items
        ],
    )
    assert rows_of(
        orders.find_duplicate_submissions(store), "order_id", "previous_order_id"
    ) == [(3, 1)]


def test_elasticity_recovers_known_power_law_exponent(spark):
    lines = [
        OrderLine(week, 1, 64 // price**2, price, day(7 * week))
        for week, price in enumerate([1, 2, 4, 8] * 2)
    ]
    assert rows_of(pricing.estimate_elasticity(make_store(spark, lines))) == [
        (1, 8, 1.0, 8.0, -2.0)
    ]
