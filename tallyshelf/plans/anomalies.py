"""Anomaly queries: the nightly scan, additional detectors and root-cause attribution."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyshelf.defaults import LOOKBACK_DAYS
from tallyshelf.jobs import anomalies as anomaly_runs
from tallyshelf.jobs import baselines, case_log
from tallyshelf.operators import anomalies, attribution, outliers
from tallyshelf.periods import Calendar
from tallyshelf.plans.context import (
    AS_OF,
    resolve_output_folder,
    resolve_output_path,
    load_recent_store,
)
from tallyshelf.sinks.commits import CommitLog
from tallyshelf.store import Store, read_catalog


def anomaly_job(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the nightly scan, write its output and return the union of all three categories."""
    output = anomaly_runs.run(
        spark, data_dir, resolve_output_path(spark, output_dir), as_of
    )
    datasets = anomaly_runs.DATASETS
    return anomalies.union_findings(
        {category: output[name] for category, name in datasets.items()}
    )


def anomaly_sink(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Write one dataset per category and return the row counts of the written datasets."""
    folder = resolve_output_folder(spark, output_dir) / anomaly_runs.FOLDER
    findings = anomalies.detect_anomalies(
        load_recent_store(spark, data_dir, as_of), as_of
    )
    return anomalies.summarize_findings(
        anomaly_runs.write_categories(findings, as_of.date(), folder)
    )


def anomaly_csv_sink(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the nightly scan, write its output and read back the combined CSV."""
    return anomaly_runs.run(
        spark, data_dir, resolve_output_path(spark, output_dir), as_of
    )["combined_csv"]


def anomaly_csv_export(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the findings only as a single flat CSV and read it back."""
    folder = resolve_output_folder(spark, output_dir) / anomaly_runs.FOLDER
    findings = anomalies.detect_anomalies(
        load_recent_store(spark, data_dir, as_of), as_of
    )
    return anomaly_runs.write_csv(findings, as_of.date(), folder)


def anomaly_rerun_changes(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    z_threshold: float = 2.5,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the nightly scan, rerun it with `z_threshold` and return the added and removed findings."""
    output_folder = resolve_output_folder(spark, output_dir)
    anomaly_runs.run(spark, data_dir, output_folder.path, as_of)
    initial_version = CommitLog(output_folder / anomaly_runs.FOLDER).version()
    anomaly_runs.run(
        spark, data_dir, output_folder.path, as_of, z_threshold=z_threshold
    )
    return anomaly_runs.read_changes(spark, output_folder.path, since=initial_version)


def anomaly_backfill(
    spark: SparkSession,
    data_dir: str,
    first_date: date = date(2025, 6, 24),
    last_date: date = date(2025, 6, 30),
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill the nightly findings for a date range and return the counts per run."""
    output_dir = resolve_output_path(spark, output_dir)
    return anomaly_runs.backfill(spark, data_dir, output_dir, first_date, last_date)[
        "run_counts"
    ]


def anomaly_case_log_job(
    spark: SparkSession,
    data_dir: str,
    first_date: date = date(2025, 6, 24),
    last_date: date = date(2025, 6, 30),
    output_dir: str | None = None,
) -> DataFrame:
    """Merge findings from multiple nightly runs into a log of new, open, cleared and aged-out cases."""
    return case_log.run(
        spark, data_dir, resolve_output_path(spark, output_dir), first_date, last_date
    )["cases"]


def anomaly_union(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the union of all three detectors' findings without writing them."""
    return anomalies.union_findings(
        anomalies.detect_anomalies(load_recent_store(spark, data_dir, as_of), as_of)
    )


def anomaly_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the findings per category and in total."""
    return anomalies.count_findings(load_recent_store(spark, data_dir, as_of))


def high_quantity_orders(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Detect recent order lines whose quantity is far above the product's baseline."""
    return anomalies.high_quantity_orders(load_recent_store(spark, data_dir, as_of))


def sales_spikes(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Detect recent days on which a product's revenue was far above its baseline."""
    return anomalies.detect_sales_spikes(load_recent_store(spark, data_dir, as_of))


def negative_stock(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return products whose current stock is below zero."""
    return anomalies.detect_negative_stock(read_catalog(spark, data_dir), as_of)


def product_baseline(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the mean and standard deviation of each product's line quantity and daily revenue."""
    return anomalies.compute_product_baselines(
        load_recent_store(spark, data_dir, as_of)
    )


def baseline_rollforward(
    spark: SparkSession,
    data_dir: str,
    first_date: date = date(2025, 6, 26),
    last_date: date = date(2025, 6, 29),
    output_dir: str | None = None,
) -> DataFrame:
    """Write the initial quantity baselines, update them incrementally for each day and return them all."""
    output_dir = resolve_output_path(spark, output_dir)
    return baselines.run(spark, data_dir, output_dir, first_date, last_date)[
        "baselines"
    ]


def trailing_sales_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect revenue spikes over the full history, comparing each day with the preceding 90 days only."""
    return outliers.detect_trailing_spikes(Store.read(spark, data_dir))


def two_sided_sales_deviations(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Detect both revenue dips and spikes in the 90 full days before `as_of`."""
    calendar = Calendar.before(as_of.date(), LOOKBACK_DAYS)
    return outliers.detect_two_sided_deviations(Store.read(spark, data_dir), calendar)


def robust_quantity_outliers(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Detect quantity outliers using the median, so that a data entry error cannot mask other outliers."""
    return outliers.detect_robust_quantity_outliers(
        load_recent_store(spark, data_dir, as_of)
    )


def iterative_outlier_clipping(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Detect quantity outliers iteratively, excluding previously flagged lines on each pass."""
    return outliers.clip_outliers_iteratively(load_recent_store(spark, data_dir, as_of))


def price_outliers(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Detect lines priced far from the product's typical price, such as free items or decimal errors."""
    return outliers.detect_price_outliers(load_recent_store(spark, data_dir, as_of))


def spike_attribution(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Attribute each revenue spike to either a single large order or broad demand."""
    return attribution.attribute_spikes(load_recent_store(spark, data_dir, as_of))


def anomaly_threshold_sweep(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the findings that each z-score threshold would produce."""
    return attribution.sweep_thresholds(load_recent_store(spark, data_dir, as_of))


def customer_anomaly_profile(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Profile customers with quantity outliers to distinguish bulk buyers from one-off mistakes."""
    return attribution.profile_customer_anomalies(
        load_recent_store(spark, data_dir, as_of)
    )
