"""Queries that train a model, save it to the output directory and return its predictions."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyshelf.functions.dates import moment
from tallyshelf.models import order_oddness, pooled_demand, stock_risk, weekday_clusters
from tallyshelf.operators.demand import daily_units
from tallyshelf.periods import Period
from tallyshelf.plans.context import (
    AS_OF,
    resolve_output_folder,
    load_recent_store,
    load_stock_history,
)
from tallyshelf.sinks.staging import stage
from tallyshelf.store import Store


def pooled_demand_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2025, 6, 23),
    output_dir: str | None = None,
) -> DataFrame:
    """Train a pooled demand model on the days before the cutoff and predict the holdout week."""
    first_day = pooled_demand.get_training_calendar(cutoff).first
    period = Period.days(first_day, cutoff + timedelta(days=6))
    daily_units_df = stage(daily_units(Store.read(spark, data_dir).during(period)))
    model = pooled_demand.PooledDemandModel.train(daily_units_df, cutoff)
    model.save((resolve_output_folder(spark, output_dir) / pooled_demand.FOLDER).path)
    return model.predict(daily_units_df, cutoff)


def low_stock_risk_model(
    spark: SparkSession,
    data_dir: str,
    polled_at: datetime = datetime(2025, 6, 30, 16),
    output_dir: str | None = None,
) -> DataFrame:
    """Train on polls whose labels were known by `polled_at`, then score that poll's adequately stocked products."""
    store = Store.read(spark, data_dir)
    stock_history = load_stock_history(spark, data_dir)
    is_training = col("polled_at") <= moment(polled_at - stock_risk.WARNING_HORIZON)
    is_scoring = col("polled_at") == moment(polled_at)
    examples_df = stage(
        stock_risk.build_labeled_examples(store, stock_history, polled_at.date()).where(
            is_training | is_scoring
        )
    )
    model = stock_risk.StockRiskModel.train(examples_df.where(is_training))
    model.save((resolve_output_folder(spark, output_dir) / stock_risk.FOLDER).path)
    return model.score(examples_df.where(is_scoring)).drop("polled_at")


def demand_pattern_clusters(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster products by weekday sales profile and write each cluster's mean profile."""
    profiles_df = weekday_clusters.compute_weekday_profiles(
        load_recent_store(spark, data_dir, as_of)
    )
    clustered_df = weekday_clusters.cluster_profiles(profiles_df)
    table = resolve_output_folder(spark, output_dir) / "weekday_profiles"
    table.write(weekday_clusters.compute_mean_profiles(clustered_df))
    return clustered_df.drop("shares")


def order_anomaly_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train an anomaly detection model and return an anomaly score for every order."""
    model = order_oddness.OrderAnomalyModel(
        resolve_output_folder(spark, output_dir) / order_oddness.MODEL_DIR
    )
    return model.train(Store.read(spark, data_dir))
