import random
from datetime import date
from fractions import Fraction

import pytest

from tallyshelf.operators import demand, evaluation, forecast, planning, smoothing
from tallyshelf.operators.demand import DemandSeries
from tests.building import (
    OrderLine,
    make_daily_lines,
    day,
    make_store,
    product,
    rows_of,
    make_df,
)

RUN_DATE = date(2024, 3, 1)


def make_demand_df(spark, *series, kind="bigint"):
    """Build a DemandSeries with one product per input series, omitting days whose value is None."""
    rows = [
        (product_id, day(day_index).date(), units)
        for product_id, values in enumerate(series)
        for day_index, units in enumerate(values)
        if units is not None
    ]
    return DemandSeries.from_daily_units(
        make_df(spark, f"product_id bigint, sale_date date, units_sold {kind}", rows)
    )


@pytest.mark.parametrize(
    ("series", "window", "average"),
    [
        ([5] * 20, 7, 5.0),
        ([1000] + [2] * 10, 7, 2.0),
        ([4, 6], 7, 5.0),
        ([42], 7, 42.0),
        ([1, 2, 3, 99], 1, 99.0),
    ],
)
def test_moving_average(spark, series, window, average):
    assert rows_of(
        forecast.compute_moving_average(make_demand_df(spark, series), window)
    ) == [(0, average)]


@pytest.mark.parametrize(
    ("series", "projection"),
    [
        (range(1, 15), [15, 16, 17, 18, 19, 20, 21]),
        ([10] * 20, [10] * 5),
        ([100, 50, 10, 2, 0.5], [0] * 5),
        ([0.5, 0.75], [1, 1.25]),
        ([1, 3], [5, 7, 9]),
        ([7], [7] * 4),
        ([-3], [-3, -3]),
    ],
)
def test_linear_trend_forecast(spark, series, projection):
    history = make_demand_df(spark, map(float, series), kind="double")
    forecast_df = forecast.forecast_reorders(history, RUN_DATE, horizon=len(projection))
    assert [
        units for _, units in rows_of(forecast_df, "forecast_date", "lr_forecast_units")
    ] == projection


def compute_exact_measures(units, step):
    """Compute the moving average, trend forecast and reorder quantity using textbook formulas and exact fractions."""
    count = len(units)
    x_mean = Fraction(count - 1, 2)
    y_mean = Fraction(sum(units), count)
    slope = sum((x - x_mean) * y for x, y in enumerate(units)) / sum(
        (x - x_mean) ** 2 for x in range(count)
    )
    trend = max(round(y_mean + slope * (x_mean + step), 2), 0)
    moving_average = Fraction(sum(units[-7:]), min(count, 7))
    return (
        float(round(moving_average, 2)),
        float(trend),
        float(max(moving_average, trend)),
    )


@pytest.mark.parametrize("length", [4, 16, 25])
def test_sparse_fit_matches_exactly_rounded_dense_fit(spark, length):
    rng = random.Random(length)
    series = [
        rng.choices([0, 1, 2, -1, 7, 10**9], [20, 8, 4, 1, 2, 0.1], k=length)
        for _ in range(400)
    ]
    history = make_demand_df(
        spark, *([units or None for units in values] for values in series)
    )
    actual = rows_of(forecast.forecast_reorders(history, RUN_DATE))
    assert [row[2:] for row in actual] == [
        compute_exact_measures(values, step)
        for values in series
        if any(values)
        for step in range(1, 8)
    ]


def test_reorder_forecast_uses_unrounded_average_and_starts_after_run_date(spark):
    forecast_df = forecast.forecast_reorders(
        make_demand_df(spark, [2, 0, 0, 0, 0, 0, 0]), RUN_DATE, horizon=1
    )
    assert rows_of(forecast_df) == [(0, date(2024, 3, 2), 0.29, 0.0, 2 / 7)]


def test_far_future_order_date_only_flattens_forecast(spark):
    store = make_store(
        spark, [OrderLine(1, 1, 50_000), OrderLine(2, 1, 7, at=day(2_500_000))]
    )
    assert rows_of(forecast.forecast_reorders(DemandSeries.of(store), RUN_DATE, 1))[0][
        2:
    ] == (1.0, 0.0, 1.0)


def test_rejects_zero_horizon_and_window(spark):
    history = make_demand_df(spark, [1])
    with pytest.raises(ValueError, match="horizon"):
        forecast.forecast_reorders(history, RUN_DATE, horizon=0)
    with pytest.raises(ValueError, match="window"):
        forecast.compute_moving_average(history, window=0)


def test_all_sold_products_share_one_zero_filled_calendar(spark):
    lines = [
        OrderLine(1, 1, 4),
        OrderLine(2, 1, 6),
        OrderLine(3, 2, 3, at=day(4)),
        OrderLine(4, 2, -1, at=day(2)),
    ]
    store = make_store(spark, lines, [product(1), product(2), product(3)])
    actual = rows_of(
        demand.build_daily_demand(store, DemandSeries.of(store)),
        "product_id",
        "day_index",
        "units_sold",
    )
    assert actual == [
        (product_id, *entry)
        for product_id, units in ((1, [10, 0, 0, 0, 0]), (2, [0, 0, -1, 0, 3]))
        for entry in enumerate(units)
    ]


def test_pivot_has_a_column_per_forecast_date(spark):
    store = make_store(
        spark,
        make_daily_lines([2] * 14, product=1) + make_daily_lines([4] * 14, product=2),
    )
    pivot_df = forecast.pivot_forecast(
        forecast.forecast_with_product_details(
            store, DemandSeries.of(store), RUN_DATE, 2
        ),
        RUN_DATE,
        2,
    )
    assert pivot_df.columns == [
        "product_id",
        "product_name",
        "sku",
        "2024-03-02",
        "2024-03-03",
    ]
    assert rows_of(pivot_df) == [
        (1, "Widget 1", "W001", 2.0, 2.0),
        (2, "Widget 2", "W002", 4.0, 4.0),
    ]


def test_fractional_demand_summing_to_stock_does_not_trigger_reorder(spark):
    stock_by_product = {1: 2, 2: 1, 3: -5, 4: None}
    lines = [
        line
        for product_id in stock_by_product
        for line in make_daily_lines([2, 0, 0, 0, 0, 0, 0], product_id)
    ]
    store = make_store(
        spark, lines, [product(*entry) for entry in stock_by_product.items()]
    )
    assert rows_of(
        planning.build_reorder_plan(store, DemandSeries.of(store), RUN_DATE)
    ) == [
        (1, 2, 2.0, 0, None),
        (2, 1, 2.0, 1, date(2024, 3, 5)),
        (3, -5, 2.0, 2, date(2024, 3, 2)),
        (4, None, 2.0, None, None),
    ]


def test_trend_fits_constant_and_linear_series_exactly(spark):
    history = make_demand_df(spark, [3, 3, 3, 3], [1, 3, 5, 7])
    assert rows_of(forecast.fit_linear_trend(history)) == [
        (0, 4, 12, 0.0, 3.0, None),
        (1, 4, 16, 2.0, 1.0, 1.0),
    ]
    intervals_df = forecast.compute_prediction_intervals(history, RUN_DATE, 1)
    assert rows_of(intervals_df, "trend_units", "margin") == [(3.0, 0.0), (9.0, 0.0)]


def test_handles_single_day_of_history(spark):
    store = make_store(spark, make_daily_lines([3]))
    history = DemandSeries.of(store)
    assert rows_of(forecast.fit_linear_trend(history)) == [(1, 1, 3, 0.0, 3.0, None)]
    assert rows_of(planning.compute_reorder_points(store, history)) == [
        (1, 3.0, 0.0, 0.0, 21.0, False, False)
    ]
    assert (
        rows_of(forecast.forecast_by_weekday(history, RUN_DATE), "forecast_units")
        == [(3.0,)] * 7
    )
    assert (
        rows_of(smoothing.forecast_holt(history, RUN_DATE), "forecast_units")
        == [(3.0,)] * 7
    )
    assert forecast.compute_prediction_intervals(history, RUN_DATE).isEmpty()
    assert smoothing.fit_robust_trend(history).isEmpty()
    assert evaluation.select_best_window(history).isEmpty()


def test_robust_slope_is_less_sensitive_to_spike_than_ols(spark):
    [fit] = smoothing.fit_robust_trend(
        make_demand_df(spark, [5] * 59 + [500])
    ).collect()
    assert 0 < fit.slope < fit.plain_slope / 20


def test_window_selection_breaks_ties_by_shortest_window(spark):
    windows_df = evaluation.select_best_window(make_demand_df(spark, [4] * 30))
    assert rows_of(windows_df, "window_days", "is_best") == [
        (3, True),
        (7, False),
        (14, False),
        (28, False),
    ]
