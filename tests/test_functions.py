"""Tests that compare column expressions against exact arithmetic in Python."""

from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from statistics import stdev

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyshelf.functions.dates import moment, time_bucket
from tallyshelf.functions.exact import divide_half_even
from tallyshelf.functions.money import average_order_value, to_rounded_amount, to_ticks
from tallyshelf.functions.text import format_fixed_point, normalize_match_key
from tallyshelf.functions.zscore import (
    aggregate_moments,
    with_baseline,
    z_score_exceeds,
)
from tests.building import make_df

few_examples = settings(max_examples=6, deadline=None, database=None, derandomize=True)


def evaluate_expression(spark, schema, rows, expression):
    return [
        value for (value,) in make_df(spark, schema, rows).select(expression).collect()
    ]


def test_division_rounds_half_to_even(spark):
    pairs = [
        (numerator, denominator)
        for numerator in range(-25, 26)
        for denominator in (1, 2, 4, 7, 10)
    ]
    actual = evaluate_expression(
        spark, "a bigint, b bigint", pairs, divide_half_even(col("a"), col("b"))
    )
    assert actual == [round(Fraction(*pair)) for pair in pairs]


@few_examples
@given(st.lists(st.floats(-1e7, 1e7), min_size=20))
@example([0.1, 89.99, 1.00005, -1.00005, 0.00004999, 2.67495, 0.0001, 123456.7891])
def test_to_ticks_matches_decimal_cast_with_scale_four(spark, amounts):
    actual = evaluate_expression(spark, "a double", zip(amounts), to_ticks(col("a")))
    expected = [
        Decimal(repr(amount)).scaleb(4).to_integral_value(ROUND_HALF_UP)
        for amount in amounts
    ]
    assert actual == expected


def test_half_cents_round_to_even(spark):
    ticks = [1250, 1350, -1250, 1251, 10, 0]
    actual = evaluate_expression(spark, "t bigint", zip(ticks), to_rounded_amount("t"))
    assert actual == [0.12, 0.14, -0.12, 0.13, 0.0, 0.0]


def test_average_order_value_rounds_revenue_before_dividing(spark):
    # 0.0251 rounds to 0.03, and half of that to 0.02. Rounding only once would give 0.01.
    rows = [(251, 2), (500, 2), (900_000, 2), (0, 0)]
    actual = evaluate_expression(
        spark, "t bigint, n bigint", rows, average_order_value(col("t"), col("n"))
    )
    assert actual == [0.02, 0.02, 45.0, 0.0]


@pytest.mark.parametrize("places", [1, 2])
@few_examples
@given(st.lists(st.floats(-1e9, 1e9), min_size=20))
@example(
    [number / 200 for number in range(-600, 601)] + [2.675, 2.665, 1234567.891, -0.001]
)
def test_format_fixed_point_matches_python_formatting(spark, places, numbers):
    actual = evaluate_expression(
        spark, "a double", zip(numbers), format_fixed_point(col("a"), places)
    )
    assert actual == [f"{number:.{places}f}" for number in numbers]


def test_match_key_ignores_only_case_and_surrounding_spaces(spark):
    names = [" ÉMILE ", "a\t", "", "   ", None]
    assert evaluate_expression(
        spark, "a string", zip(names), normalize_match_key("a")
    ) == ["émile", "a\t", None, None, None]


def test_time_buckets_ignore_daylight_saving(spark):
    times = [datetime(2025, 3, 9, hour, 30) for hour in (1, 2, 3)]
    first, *rest = evaluate_expression(
        spark, "t timestamp_ntz", zip(times), time_bucket(col("t"), timedelta(hours=1))
    )
    assert rest == [first + 1, first + 2]


def test_rejects_timezone_aware_datetimes():
    with pytest.raises(ValueError, match="zone"):
        moment(datetime(2025, 1, 1, tzinfo=UTC))


def find_exact_outliers(values, threshold):
    count = len(values)
    mean = Fraction(sum(values), len(values))
    variance = sum((value - mean) ** 2 for value in values) / max(count - 1, 1)
    max_squared_deviation = Fraction(str(threshold)) ** 2 * variance
    return sorted(
        value
        for value in values
        if value > mean and (value - mean) ** 2 > max_squared_deviation
    )


# The value 1 is exactly three sample standard deviations above the mean of this series.
THREE_SIGMA_VALUES = [1, -1] + [0] * 17


@pytest.mark.parametrize("threshold", [3, 2.9999999999999, 1.5, 0])
def test_z_scores_are_compared_exactly_at_any_magnitude(spark, threshold):
    series = [
        [offset + scale * value for value in values]
        for values in (THREE_SIGMA_VALUES, [1, 1, 1, 2], [5, 5, 5], [4], [1] * 10 + [9])
        for scale in (1, 3, 7, 49_950, 10**9 + 7)
        for offset in (0, 1, -(10**8), 10**15 + 1)
    ]
    df = make_df(
        spark,
        "key int, value bigint",
        [(k, v) for k, values in enumerate(series) for v in values],
    )
    baselines_df = with_baseline(
        df.groupBy("key").agg(*aggregate_moments(col("value")))
    )
    flagged_df = df.join(baselines_df, "key").where(
        z_score_exceeds(col("value"), threshold)
    )
    assert sorted(map(tuple, flagged_df.select("key", "value").collect())) == [
        (key, value)
        for key, values in enumerate(series)
        for value in find_exact_outliers(values, threshold)
    ]
    assert [row.deviation for row in sorted(baselines_df.collect())] == [
        pytest.approx(stdev(values), rel=1e-12, abs=0) if len(values) > 1 else None
        for values in series
    ]


def test_rejects_negative_z_threshold(spark):
    with pytest.raises(ValueError, match="negative"):
        z_score_exceeds(col("value"), -1)
