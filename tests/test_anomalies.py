from datetime import date, datetime, time, timedelta

import pytest
from pyspark.sql.functions import col

from tallyshelf import Period
from tallyshelf.operators import anomalies, forecast, outliers, replay
from tallyshelf.operators.demand import DemandSeries
from tallyshelf.periods import Calendar
from tests.building import (
    START,
    OrderLine,
    make_daily_lines,
    day,
    make_store,
    product,
    rows_of,
)


def test_detect_anomalies_reports_all_three_categories(spark):
    store = make_store(
        spark,
        make_daily_lines([4] * 29 + [500], price=89.99),
        [product(1), product(7, stock=-3)],
    )
    findings = anomalies.detect_anomalies(store, START)
    combined_df = anomalies.union_findings(findings)
    z_score = pytest.approx(29 / 30**0.5, abs=1e-12)
    assert len(combined_df.columns) == 14
    assert rows_of(
        combined_df, "anomaly_category", "anomaly_type", "z_score", "detail"
    ) == [
        (
            "High Quantity Orders",
            "High Quantity Order",
            z_score,
            "qty=500 (μ=20.5, σ=90.6, z=5.29)",
        ),
        ("Negative Stock", "Negative Stock", None, "stock=-3 (must be ≥ 0)"),
        (
            "Sales Spikes",
            "Sales Spike",
            z_score,
            "revenue=$44995.00 (μ=$1847.79, σ=$8149.21, z=5.29)",
        ),
    ]
    assert dict(rows_of(anomalies.summarize_findings(findings)))["TOTAL"] == 3


def test_flags_only_values_strictly_above_z_threshold(spark):
    series = {
        "eleven values can exceed 3": [5] * 10 + [500],
        "ten cannot": [5] * 9 + [500],
        "a dip": [500] * 29 + [1],
        "no variation": [5] * 30,
        "one value": [500],
        "exactly 3": [3, 1] + [2] * 17,
    }
    lines = [
        line
        for product_id, values in enumerate(series.values())
        for line in make_daily_lines(values, product_id)
    ]
    store = make_store(spark, lines)
    assert rows_of(anomalies.high_quantity_orders(store), "product_id", "quantity") == [
        (0, 500)
    ]
    assert rows_of(
        anomalies.detect_sales_spikes(store), "product_id", "daily_revenue"
    ) == [(0, 5000.0)]


def test_identical_lines_are_flagged_separately(spark):
    store = make_store(spark, make_daily_lines([1] * 40) + [OrderLine(1, 1, 90)] * 2)
    assert rows_of(anomalies.high_quantity_orders(store), "order_id") == [(1,), (1,)]


def test_max_int_quantity_is_scored_without_overflow(spark):
    store = make_store(spark, make_daily_lines([1] * 29 + [2**31 - 1], price=2645.0))
    assert dict(rows_of(anomalies.count_findings(store)))["TOTAL"] == 2


def test_negative_stock_excludes_zero_and_null(spark):
    products_df = make_store(
        spark, [], [product(*entry) for entry in enumerate([50, -5, 0, -1, None])]
    ).products
    assert rows_of(
        anomalies.detect_negative_stock(products_df, START), "product_id"
    ) == [(1,), (3,)]


def test_extreme_outlier_masks_smaller_one_only_in_z_score_detector(spark):
    store = make_store(spark, make_daily_lines([1, 2] * 20 + [60, 50_000]))
    assert rows_of(anomalies.high_quantity_orders(store), "quantity") == [(50_000,)]
    assert rows_of(outliers.detect_robust_quantity_outliers(store), "quantity") == [
        (60,),
        (50_000,),
    ]
    assert rows_of(
        outliers.clip_outliers_iteratively(store), "found_in_round", "quantity"
    ) == [(1, 50_000), (2, 60)]


def test_clipping_stops_at_max_iterations(spark):
    store = make_store(
        spark, make_daily_lines([1] * 30 + [4**power for power in range(1, 13)])
    )
    actual = rows_of(
        outliers.clip_outliers_iteratively(store), "found_in_round", "quantity"
    )
    assert actual == [(iteration, 4 ** (13 - iteration)) for iteration in range(1, 11)]


def test_zero_sales_day_is_flagged_as_dip_for_steady_demand(spark):
    store = make_store(spark, make_daily_lines([10] * 20 + [None] + [10] * 9))
    deviations_df = outliers.detect_two_sided_deviations(
        store, Calendar(START.date(), 30)
    )
    assert rows_of(deviations_df, "sale_date", "daily_revenue", "direction") == [
        (day(20).date(), 0.0, "dip")
    ]


def test_trailing_baseline_excludes_days_outside_window(spark):
    store = make_store(spark, make_daily_lines([900] + [1, 2] * 5 + [9, 900]))
    spikes_df = outliers.detect_trailing_spikes(store, baseline_days=10)
    assert rows_of(spikes_df, "sale_date", "baseline_days") == [
        (day(11).date(), 10),
        (day(12).date(), 10),
    ]


def test_prices_at_exactly_twice_or_half_the_median_are_not_flagged(spark):
    prices = [0, 2.4999, 2.5, 4, 6, 10, 10.0001, 50]
    store = make_store(spark, [OrderLine(1, 1, 2, price) for price in prices])
    assert rows_of(
        outliers.detect_price_outliers(store),
        "unit_price",
        "direction",
        "revenue_effect",
    ) == [
        (0.0, "low", -10.0),
        (2.4999, "low", -5.0002),
        (10.0001, "high", 10.0002),
        (50.0, "high", 90.0),
    ]


@pytest.mark.parametrize("lookback_days", [1, 4])
def test_replayed_runs_match_individual_runs(spark, lookback_days):
    lines = [
        OrderLine(n, n % 2, 1 + n**2 % 7, at=START + n * timedelta(hours=3))
        for n in range(60)
    ]
    store = make_store(spark, lines)
    runs = replay.NightlyRuns(Calendar(date(2024, 1, 5), 2), time(18), lookback_days)
    findings, _ = replay.past_scans(store, runs, z_threshold=0.5)
    replayed_dfs = [replay.past_forecasts(store, runs), *findings.values()]
    for run_date in runs.dates.days:
        as_of = datetime.combine(run_date, runs.run_time)
        lookback_store = store.during(
            Period.lookback(as_of, lookback_days, until=as_of)
        )
        expected_dfs = [
            forecast.forecast_with_product_details(
                lookback_store, DemandSeries.of(lookback_store), run_date
            ),
            anomalies.high_quantity_orders(lookback_store, 0.5),
            anomalies.detect_sales_spikes(lookback_store, 0.5),
        ]
        for replayed_df, expected_df in zip(replayed_dfs, expected_dfs):
            actual = rows_of(
                replayed_df.where(col("run_date") == run_date).drop("run_date")
            )
            assert actual and actual == rows_of(expected_df)
