"""Order anomaly detection using the Mahalanobis distance from the mean training order.

The distance accounts for covariance between features, so it also detects orders whose features are
normal individually but unusual in combination, such as many line items with a very low total value.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    asinh,
    avg,
    broadcast,
    col,
    count,
    element_at,
    greatest,
    hour,
    lit,
    log,
    log1p,
    sqrt,
    zeroifnull,
)

from tallyshelf.functions.money import to_amount
from tallyshelf.operators.sales import revenue_ticks
from tallyshelf.session import run_concurrently
from tallyshelf.sinks.files import Folder
from tallyshelf.sinks.staging import stage
from tallyshelf.store import Store, with_revenue

MODEL_DIR = "order_oddness_model"

FEATURE_NAMES = ("size", "value", "quantity", "price", "hour", "product_mix")

# Orders beyond this distance are flagged for review. Normally distributed features would almost never exceed it.
ANOMALY_DISTANCE_THRESHOLD = 6.0

# Added to every variance, so that a feature that was constant in training has a finite weight.
_VARIANCE_FLOOR = 1e-3


@dataclass(frozen=True)
class OrderAnomalyModel:
    """An anomaly model persisted in a folder as per-product baselines, per-hour baselines and feature moments."""

    folder: Folder

    def train(self, store: Store) -> DataFrame:
        """Fit and persist the model, and return the scores of the training orders."""
        product_baselines = store.items.groupBy("product_id").agg(
            count("*").alias("product_lines"),
            avg(_safe_log("quantity")).alias("usual_quantity"),
            avg(_safe_log("unit_price")).alias("usual_price"),
        )
        hour_baselines = store.orders.groupBy(
            hour("order_date").alias("order_hour")
        ).agg(count("*").alias("hour_orders"))
        run_concurrently(
            store.spark,
            lambda: (self.folder / "products").write(product_baselines),
            lambda: (self.folder / "hours").write(hour_baselines),
        )
        features_df = stage(self._describe(store))
        (self.folder / "traits").write(
            _aggregate_moments(features_df.where(col("line_count") > 0))
        )
        return self._scored(features_df)

    def score(self, store: Store) -> DataFrame:
        """Return each order's anomaly score (`oddness`) and the feature that contributes most to it.

        An order without line items is scored as having half a line and zero value, and its line-level
        features are imputed with the training means.
        """
        return self._scored(self._describe(store))

    def _describe(self, store: Store) -> DataFrame:
        """Build one row of features per order. Products and hours not seen in training are treated as rare."""

        def max_deviation(column: str, baseline_column: str) -> Column:
            return F.max(zeroifnull(F.abs(_safe_log(column) - col(baseline_column))))

        baselines = store.products.select("product_id").join(
            self._stored("products"), "product_id", "left"
        )
        by_order = (
            with_revenue(store.items)
            .join(stage(baselines), "product_id")
            .groupBy("order_id")
        )
        line_features = by_order.agg(
            count("*").alias("line_count"),
            revenue_ticks(),
            max_deviation("quantity", "usual_quantity").alias("quantity"),
            max_deviation("unit_price", "usual_price").alias("price"),
            avg(_rarity_score("product_lines")).alias("product_mix"),
        )
        return (
            store.orders.join(line_features, "order_id", "left")
            .fillna(0, ["line_count", "revenue_ticks"])
            .withColumn("order_hour", hour("order_date"))
            .join(
                broadcast(self._stored("hours")), "order_hour", "left"
            )  # At most 24 rows.
            .withColumn("order_value", to_amount("revenue_ticks"))
            .withColumns(
                {
                    "size": log(greatest("line_count", lit(0.5))),
                    "value": _safe_log("order_value"),
                    "hour": _rarity_score("hour_orders"),
                }
            )
            .select(
                "order_id", "order_date", "line_count", "order_value", *FEATURE_NAMES
            )
        )

    def _scored(self, features_df: DataFrame) -> DataFrame:
        [moments] = self._stored("traits").collect()
        means, second_moments = (
            np.nan_to_num(np.array(sums, dtype=float)) / max(moments.orders, 1)
            for sums in (moments.sums, moments.product_sums)
        )
        covariances = second_moments - np.outer(means, means)
        precision = np.linalg.inv(
            covariances + _VARIANCE_FLOOR * np.eye(len(FEATURE_NAMES))
        )
        deviations = [
            zeroifnull(col(feature) - mean)
            for feature, mean in zip(FEATURE_NAMES, means.tolist())
        ]
        contributions = [
            deviation
            * sum(other * weight for other, weight in zip(deviations, weights))
            for deviation, weights in zip(deviations, precision.tolist())
        ]
        squared_distance = sum(
            col("shares")[index] for index in range(len(FEATURE_NAMES))
        )
        distance = F.round(sqrt(greatest(squared_distance, lit(0.0))), 6)
        top_feature_position = array_position("shares", array_max("shares")).cast("int")
        return features_df.withColumn("shares", array(contributions)).select(
            "order_id",
            "order_date",
            "line_count",
            "order_value",
            distance.alias("oddness"),
            element_at(lit(list(FEATURE_NAMES)), top_feature_position).alias(
                "main_trait"
            ),
            (distance > ANOMALY_DISTANCE_THRESHOLD).alias("is_odd"),
        )

    def _stored(self, table_name: str) -> DataFrame:
        return self.folder.spark.read.parquet((self.folder / table_name).path)


def _aggregate_moments(features_df: DataFrame) -> DataFrame:
    """Return one row with the count and sums needed to compute the feature means and covariances.

    The features are log-scaled and small in magnitude, so naive sums of products are accurate enough.
    """
    cross_product_sums = [
        array([F.sum(col(min(a, b)) * col(max(a, b))) for b in FEATURE_NAMES])
        for a in FEATURE_NAMES
    ]
    return features_df.agg(
        count("*").alias("orders"),
        array(*map(F.sum, FEATURE_NAMES)).alias("sums"),
        array(cross_product_sums).alias("product_sums"),
    )


def _safe_log(column: str) -> Column:
    """Apply a log-like transform (asinh) that is also defined for zero and negative values."""
    return asinh(col(column).cast("double"))


def _rarity_score(count_column: str) -> Column:
    return -log1p(zeroifnull(count_column))
