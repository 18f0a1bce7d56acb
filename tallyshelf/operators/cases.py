"""Deduplicate anomalies across nightly runs into one case per order line or product-day."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, when

from tallyshelf.functions.zscore import z_score
from tallyshelf.operators.anomalies import HIGH_QUANTITY_ORDERS, SALES_SPIKES
from tallyshelf.operators.replay import FlaggedRecords, NightlyRuns
from tallyshelf.periods import Period

CASE_KEY = ("anomaly_category", "product_id", "sale_date", "line_id")


def add_nights(
    cases: DataFrame, flagged: FlaggedRecords, runs: NightlyRuns
) -> DataFrame:
    """Upsert findings from later nightly runs into the cases and set each `state` as of the latest run.

    A case flagged by the latest run is `new` or `open`. Any other case is `cleared` if that run's lookback
    window still includes its order line, or any line of its product-day, and `aged_out` otherwise.
    """
    flagged_days = flagged.days.withColumns(
        {"line_id": lit(0), "order_date": lit(None)}
    )
    merged_cases = (
        cases.drop("state")
        .unionByName(
            _to_case_records(flagged.lines, HIGH_QUANTITY_ORDERS, col("quantity"))
        )
        .unionByName(_to_case_records(flagged_days, SALES_SPIKES, col("revenue_ticks")))
        .groupBy(*CASE_KEY)
        .agg(
            F.min("first_run_date").alias("first_run_date"),
            F.max("last_run_date").alias("last_run_date"),
            F.sum("runs_flagged").cast("int").alias("runs_flagged"),
            *(
                max_by(name, "last_run_date").alias(name)
                for name in ("last_z_score", "order_date")
            ),
        )
    )
    latest_run_date = runs.dates.last
    days_in_lookback = (
        runs.with_span(flagged.profile)
        .where(col("last_run") == runs.dates.length - 1)
        .select("product_id", "sale_date", lit(True).alias("day_seen"))
        .distinct()
    )
    lookback = Period.lookback(
        datetime.combine(latest_run_date, runs.run_time), runs.lookback_days
    )
    state = (
        when(col("first_run_date") == latest_run_date, "new")
        .when(col("last_run_date") == latest_run_date, "open")
        .when(coalesce(lookback.contains(col("order_date")), "day_seen"), "cleared")
        .otherwise("aged_out")
    )
    return (
        merged_cases.join(days_in_lookback, ["product_id", "sale_date"], "left")
        .withColumn("state", state)
        .select(cases.columns)
    )


def _to_case_records(findings: DataFrame, category: str, value: Column) -> DataFrame:
    return findings.select(
        lit(category).alias("anomaly_category"),
        *CASE_KEY[1:],
        col("run_date").alias("first_run_date"),
        col("run_date").alias("last_run_date"),
        lit(1).alias("runs_flagged"),
        z_score(value).alias("last_z_score"),
        "order_date",
    )
