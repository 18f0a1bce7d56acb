import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from tallyshelf.jobs import scoring
from tallyshelf.models import weekday_clusters
from tallyshelf.models.pooled_demand import PooledDemandModel
from tallyshelf.operators.demand import daily_units
from tallyshelf.plans import context, models
from tallyshelf.sinks.metering import ObservedRows
from tallyshelf.sinks.staging import stage
from tallyshelf.sources.tables import ORDERS
from tests.building import (
    START,
    OrderLine,
    day,
    make_store,
    rows_of,
    make_df,
    write_store,
)
from tests.comparing import connect_duckdb

CUTOFF = date(2025, 6, 23)


@pytest.fixture(scope="module", autouse=True)
def observed_session(spark):
    """Observe metrics as a job would. This makes the session non-serializable, which models must tolerate."""
    stage(ObservedRows(spark.range(1)).rows)


@pytest.fixture
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


def test_pooled_model_is_robust_to_clearance_sale_and_store_closure(spark):
    rng = np.random.default_rng(4)
    demand_multipliers = {-20: 60, -30: 0}
    rows = [
        (
            product_id,
            CUTOFF + timedelta(days=offset),
            int(rng.poisson(rate * demand_multipliers.get(offset, 1))),
        )
        for product_id, rate in enumerate(rng.uniform(0.2, 30, 150))
        for offset in range(-132, 7)
        if offset % 7 != 6
    ]
    daily_df = make_df(
        spark, "product_id bigint, sale_date date, units_sold bigint", rows
    ).where("units_sold > 0")
    forecast_pdf = (
        PooledDemandModel.train(daily_df, CUTOFF)
        .predict(daily_df, CUTOFF)
        .toArrow()
        .to_pandas()
    )
    daily_totals_pdf = forecast_pdf.groupby("forecast_date")[
        ["predicted_units", "actual_units"]
    ].sum()
    np.testing.assert_allclose(
        daily_totals_pdf.predicted_units,
        daily_totals_pdf.actual_units,
        rtol=0.1,
        atol=1,
    )


def test_stock_risk_is_higher_for_products_that_run_low(spark, data_root, output_dir):
    data_dir = f"{data_root}/sf0.1"
    polled_at = datetime(2025, 6, 30, 16)
    scores_df = models.low_stock_risk_model(spark, data_dir, polled_at, output_dir)
    scores_pdf = scores_df.toArrow().to_pandas()
    positive_scores = scores_pdf.risk[scores_pdf.went_low].to_numpy()
    negative_scores = scores_pdf.risk[~scores_pdf.went_low].to_numpy()
    assert scores_pdf.risk.between(0, 1).all()
    assert min(len(positive_scores), len(negative_scores)) >= 20
    assert (positive_scores[:, None] > negative_scores).mean() > 0.8

    history_df = context.load_stock_history(spark, data_dir)
    history_pdf = history_df.toArrow().to_pandas()
    future_pdf = history_pdf[
        (history_pdf.polled_at > polled_at)
        & (history_pdf.polled_at <= polled_at + timedelta(hours=4))
    ]
    eligible_pdf = history_pdf[
        (history_pdf.polled_at == polled_at) & (history_pdf.stock_quantity >= 10)
    ]
    assert set(scores_pdf.product_id) == set(eligible_pdf.product_id)
    assert scores_pdf.went_low.equals(
        scores_pdf.product_id.isin(
            future_pdf.product_id[future_pdf.stock_quantity < 10]
        )
    )

    # The saved model reproduces the risk scores using only the poll at `polled_at`.
    inference_df = scoring.score_stock(spark, data_dir, output_dir, polled_at)[
        "stock_risks"
    ]
    assert rows_of(inference_df, "product_id", "risk") == rows_of(
        scores_df, "product_id", "risk"
    )


def test_clusters_recover_synthetic_weekday_patterns(spark):
    rng = random.Random(5)
    patterns = [[0, 0, 1], [2, 3, 3], [5, 6], range(7)]
    lines = [
        OrderLine(
            1000 * product_id + n,
            product_id,
            at=day(rng.choice(patterns[product_id % 4])),
        )
        for product_id in range(24)
        for n in range(150)
    ]
    profiles_df = weekday_clusters.compute_weekday_profiles(
        make_store(spark, [*lines, OrderLine(1, 99)])
    )
    labels = [
        label
        for _, label in rows_of(
            weekday_clusters.cluster_profiles(profiles_df), "product_id", "cluster_id"
        )
    ]
    assert sorted(labels[:4]) == [0, 1, 2, 3]
    assert labels == labels[:4] * 6


@pytest.mark.parametrize("weekdays", [[0, 0], [0, 3, 3], [0] * 60 + [1, 2, 3]])
def test_every_distinct_profile_can_get_its_own_cluster(spark, weekdays):
    store = make_store(
        spark, [OrderLine(i, i, at=day(weekday)) for i, weekday in enumerate(weekdays)]
    )
    clusters_df = weekday_clusters.cluster_profiles(
        weekday_clusters.compute_weekday_profiles(store, least_lines=1)
    )
    assert {row.cluster_id for row in clusters_df.collect()} == set(
        range(len(set(weekdays)))
    )


def test_products_are_assigned_to_nearest_saved_centroid(spark, sample_dir, output_dir):
    clusters_df = models.demand_pattern_clusters(
        spark, sample_dir, output_dir=output_dir
    )
    profiles_df = weekday_clusters.compute_weekday_profiles(
        context.load_recent_store(spark, sample_dir, context.AS_OF)
    )
    centroids = np.array(
        [
            row[2:]
            for row in rows_of(spark.read.parquet(f"{output_dir}/weekday_profiles"))
        ]
    )
    rows = clusters_df.join(
        profiles_df.select("product_id", "shares"), "product_id"
    ).collect()
    is_nearest = [
        np.linalg.norm(centroids - row.shares, axis=1).argmin() == row.cluster_id
        for row in rows
    ]
    assert len(centroids) == 4
    assert np.mean(is_nearest) >= 0.95
    assert all(
        row.peak_weekday == np.argmax(row.shares) + 1 and row.line_count >= 30
        for row in rows
    )


def test_injected_order_anomalies_are_flagged_with_correct_top_feature(
    spark, tmp_path, output_dir
):
    rng = random.Random(2)
    normal_lines = [
        OrderLine(
            order_id,
            product_id,
            rng.randint(1, 3),
            5.0 + product_id,
            START + timedelta(hours=order_id % 6),
        )
        for order_id in range(1500)
        for product_id in rng.sample(range(10), rng.randint(1, 4))
    ]
    anomalous_lines = [
        OrderLine(-1, product=1, quantity=1, price=0.06),
        OrderLine(-2, product=1, quantity=2, price=6.0, at=START.replace(hour=3)),
        OrderLine(-3, product=77, quantity=2, price=9.0),
        OrderLine(-4, product=1, quantity=900, price=6.0),
    ]
    training_scores_df = models.order_anomaly_model(
        spark, write_store(tmp_path / "normal", normal_lines), output_dir
    )
    assert training_scores_df.where("is_odd").isEmpty()
    mixed_dir = write_store(tmp_path / "mixed", normal_lines + anomalous_lines)
    scores_df = scoring.score_orders(spark, mixed_dir, output_dir, as_of=day(1))[
        "order_scores"
    ]
    assert scores_df.count() == 1504
    assert rows_of(scores_df.where("is_odd"), "order_id", "main_trait") == [
        (-4, "quantity"),
        (-3, "product_mix"),
        (-2, "hour"),
        (-1, "price"),
    ]


def test_orders_without_lines_are_scored(spark, odd_dir):
    scores_df = models.order_anomaly_model(spark, odd_dir)
    assert rows_of(scores_df, "order_id") == rows_of(ORDERS.read(spark, odd_dir), "id")
    empty_orders = rows_of(scores_df.where("line_count = 0"), "order_value", "oddness")
    assert empty_orders and all(
        order_value == 0 and anomaly_score > 0
        for order_value, anomaly_score in empty_orders
    )
