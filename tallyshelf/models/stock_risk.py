"""Predict the probability that a sufficiently stocked product runs low within a few hours."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    lit,
    log,
    log1p,
    when,
    zeroifnull,
)

from tallyshelf.defaults import LOW_STOCK_THRESHOLD
from tallyshelf.operators.inventory import is_low_stock
from tallyshelf.periods import Period
from tallyshelf.sinks.staging import create_scratch_folder, scratch_scope
from tallyshelf.store import Store

FOLDER = "low_stock_risk_model"

WARNING_HORIZON = timedelta(hours=4)
SALES_VELOCITY_DAYS = 28


def build_labeled_examples(
    store: Store, history: DataFrame, day: date, threshold: int = LOW_STOCK_THRESHOLD
) -> DataFrame:
    """Return the readings that are not low on stock, with `features` and a `went_low` label for `WARNING_HORIZON`.

    To avoid data leakage, features use only the reading itself and the sales before `day`.
    """
    purchase_quantity = when(col("quantity") > 0, col("quantity"))
    sales_velocity = store.during(
        Period.days_before(day, SALES_VELOCITY_DAYS)
    ).per_product(
        [],
        count(purchase_quantity).alias("purchases"),
        avg(log(purchase_quantity)).alias("log_size"),
    )
    latest_first = Window.partitionBy("product_id").orderBy(desc("polled_at"))
    next_low_at = F.min(when(is_low_stock(threshold), col("polled_at"))).over(
        latest_first
    )
    features = _build_feature_vector(
        col("stock_quantity") - threshold,
        zeroifnull("purchases"),
        zeroifnull("log_size"),
    )
    return (
        history.withColumn("next_low", next_low_at)
        .where(~is_low_stock(threshold))
        .join(sales_velocity, "product_id", "left")
        .select(
            "product_id",
            "polled_at",
            "stock_quantity",
            (col("next_low") <= col("polled_at") + WARNING_HORIZON)
            .eqNullSafe(True)
            .alias("went_low"),
            features.alias("features"),
        )
    )


@dataclass(frozen=True)
class StockRiskModel:
    """A logistic regression on the stock above the threshold and the product's sales velocity."""

    classifier: LogisticRegressionModel

    @classmethod
    def train(cls, examples: DataFrame) -> StockRiskModel:
        # Add one synthetic example per class so that the fit stays finite when the data contains only one class.
        zero = lit(0)
        prior = examples.sparkSession.range(0, 2, 1, 1).select(
            _build_feature_vector(zero, zero, zero), "id"
        )
        training_df = examples.select(
            "features", col("went_low").cast("long").alias("label")
        )
        # Save and reload the model: a freshly fitted one references its SparkSession, which cannot be
        # serialized to tasks once any job in that session has observed a metric.
        with scratch_scope():
            path = (create_scratch_folder(examples.sparkSession) / "model").path
            LogisticRegression(regParam=1e-3, tol=1e-4).fit(
                training_df.union(prior)
            ).save(path)
            return cls.load(path)

    @classmethod
    def load(cls, path: str) -> StockRiskModel:
        return cls(LogisticRegressionModel.load(path))

    def save(self, path: str) -> None:
        self.classifier.write().overwrite().save(path)

    def score(self, readings: DataFrame) -> DataFrame:
        """Replace the `features` column with the predicted `risk`, a probability from 0 to 1."""
        risk = F.round(vector_to_array(col("probability"))[1], 6).alias("risk")
        return (
            self.classifier.transform(readings)
            .select(*readings.columns, risk)
            .drop("features")
        )


def _build_feature_vector(
    headroom: Column, purchase_count: Column, mean_log_quantity: Column
) -> Column:
    return array_to_vector(
        array(log1p(headroom), log1p(purchase_count), mean_log_quantity)
    )
