"""Cluster products by their weekday sales distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    count_if,
    lit,
    transform,
    weekday,
)

from tallyshelf.sinks.staging import stage
from tallyshelf.store import Store

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

# Initialization can miss a rare profile and leave a cluster empty, so each retry uses more init steps.
_KMEANS_INIT_STEPS = (2, 5, 10, 20)


def compute_weekday_profiles(store: Store, least_lines: int = 30) -> DataFrame:
    """Compute each product's `shares` of order lines by weekday and its `peak_weekday` (Monday = 1)."""
    weekday_counts = array(
        [count_if(weekday("sale_date") == day) for day in range(len(WEEKDAYS))]
    )
    return (
        store.per_product(
            [], F.count("*").alias("line_count"), weekday_counts.alias("lines")
        )
        .where(col("line_count") >= least_lines)
        .select(
            "product_id",
            "line_count",
            array_position("lines", array_max("lines"))
            .cast("int")
            .alias("peak_weekday"),
            transform("lines", lambda count: count / col("line_count")).alias("shares"),
        )
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Add a k-means `cluster_id`. No cluster is empty if there are at least `num_clusters` distinct profiles."""
    features_df = stage(profiles).withColumn("features", array_to_vector("shares"))
    k = min(num_clusters, features_df.select("shares").distinct().count())
    if k < 2:
        return features_df.select(*profiles.columns, lit(0).alias("cluster_id"))
    for init_steps in _KMEANS_INIT_STEPS:
        model = KMeans(
            k=k,
            initSteps=init_steps,
            seed=seed + init_steps,
            maxIter=100,
            tol=2e-3,
            predictionCol="cluster_id",
        ).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model.transform(features_df).drop("features")
    raise RuntimeError(f"k-means left one of {k} clusters empty in every try")


def compute_mean_profiles(clustered_profiles: DataFrame) -> DataFrame:
    """Compute each cluster's product count and mean share per weekday."""
    mean_shares = [
        avg(col("shares")[day]).alias(name) for day, name in enumerate(WEEKDAYS)
    ]
    return clustered_profiles.groupBy("cluster_id").agg(
        F.count("*").alias("products"), *mean_shares
    )
