"""The nightly detectors: outsized order lines, negative stock and revenue spikes.

A value is judged against its own product's mean and sample deviation, itself included. Only high
values are flagged, and products without variation flag nothing.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    format_string,
    inline_outer,
    lit,
    struct,
    zeroifnull,
)

from tallyshelf.defaults import Z_THRESHOLD
from tallyshelf.functions.dates import moment
from tallyshelf.functions.money import to_amount
from tallyshelf.functions.text import format_fixed_point
from tallyshelf.functions.zscore import (
    aggregate_moments,
    with_baseline,
    z_score_exceeds,
    z_score,
)
from tallyshelf.operators.sales import revenue_ticks
from tallyshelf.sinks.staging import stage
from tallyshelf.store import PRODUCT_COLUMNS, Store

HIGH_QUANTITY_ORDERS = "High Quantity Orders"
NEGATIVE_STOCK = "Negative Stock"
SALES_SPIKES = "Sales Spikes"
TOTAL = "TOTAL"

# Column order of the combined report.
COMBINED_COLUMNS = (
    "order_id",
    "order_date",
    "product_id",
    "product_name",
    "sku",
    "quantity",
    "z_score",
    "anomaly_type",
    "detail",
    "anomaly_category",
    "stock_quantity",
    "detected_at",
    "sale_date",
    "daily_revenue",
)

# Wording of each category's `detail` column.
_QUANTITY_DETAIL_TEMPLATE = "qty=%s (μ=%s, σ=%s, z=%s)"
_STOCK_DETAIL_TEMPLATE = "stock=%s (must be ≥ 0)"
_SPIKE_DETAIL_TEMPLATE = "revenue=$%s (μ=$%s, σ=$%s, z=%s)"


def count_lines_by_quantity(store: Store) -> DataFrame:
    """The number of `lines` per product and quantity. A best seller shrinks to a few rows."""
    return store.per_product(["quantity"], F.count("*").alias("lines"))


def daily_revenue(store: Store) -> DataFrame:
    """Revenue per product and day with lines."""
    return store.per_product_and_day(revenue_ticks())


def build_sales_profile(
    store: Store, keys: Sequence[Column | str] = ("sale_date",)
) -> DataFrame:
    """Lines and revenue per product, day and quantity: one pass that serves both detectors."""
    return store.per_product(
        [*keys, "quantity"], F.count("*").alias("lines"), revenue_ticks()
    )


def aggregate_profile_revenue(profile: DataFrame) -> DataFrame:
    """Reduce a sales profile to the revenue per product and day."""
    return profile.groupBy("product_id", "sale_date").agg(revenue_ticks())


def compute_quantity_baselines(counts: DataFrame) -> DataFrame:
    """Each product's baseline of line quantity, from quantity counts or a sales profile."""
    weighted = aggregate_moments(col("quantity"), times=col("lines"))
    return with_baseline(counts.groupBy("product_id").agg(*weighted))


def compute_revenue_baselines(
    product_days: DataFrame, *aggregates: Column
) -> DataFrame:
    """Each product's baseline of daily revenue, in ticks."""
    grouped = product_days.groupBy("product_id")
    return with_baseline(
        grouped.agg(*aggregate_moments(col("revenue_ticks")), *aggregates)
    )


def with_quantity_baseline(profile: DataFrame) -> DataFrame:
    """A sales profile's `lines` per product and quantity, beside the product's baseline."""
    counts = profile.groupBy("product_id", "quantity").agg(
        F.sum("lines").alias("lines")
    )
    return counts.join(compute_quantity_baselines(counts), "product_id")


def with_revenue_baseline(product_days: DataFrame) -> DataFrame:
    """Every product-day beside its product's baseline.

    The days ride along with the aggregation, at most a calendar's length per product, so the
    baseline is worked out once per product and nothing is joined back.
    """
    days = collect_list(struct("sale_date", "revenue_ticks")).alias("days")
    baselines = compute_revenue_baselines(product_days, days)
    return baselines.select("*", inline_outer("days")).drop("days")


def compute_product_baselines(store: Store) -> DataFrame:
    """Both baselines of every product, as far as they vary."""
    profile = stage(build_sales_profile(store))

    def shown(
        baselines: DataFrame, measure: str, mean: Column, deviation: Column
    ) -> DataFrame:
        return baselines.where(col("deviation") > 0).select(
            "product_id",
            lit(measure).alias("measure"),
            "observations",
            mean.alias("mean_value"),
            deviation.alias("std_value"),
        )

    quantities = shown(
        compute_quantity_baselines(profile), "quantity", col("mean"), col("deviation")
    )
    revenues = compute_revenue_baselines(aggregate_profile_revenue(profile))
    return quantities.union(
        shown(revenues, "daily_revenue", _mean_amount(), to_amount("deviation"))
    )


def high_quantity_orders(
    store: Store, z_threshold: float = Z_THRESHOLD, counts: DataFrame | None = None
) -> DataFrame:
    """Lines whose quantity is far above what is usual. Pass `counts` if they are already at hand.

    The scan drops what no product would flag, and a narrow table of cutoffs most of the rest. Only the
    few items that remain meet their full baseline and their order.
    """
    baselines = stage(
        compute_quantity_baselines(
            count_lines_by_quantity(store) if counts is None else counts
        )
    )
    # The lowest quantity that can be flagged, with room for rounding errors.
    cutoff = ceil(col("mean") + float(z_threshold) * col("deviation") - 0.01).alias(
        "cutoff"
    )
    cutoffs = baselines.where(col("deviation") > 0).select("product_id", cutoff)
    quantity = col("quantity")
    lowest = [row.cutoff for row in cutoffs.orderBy("cutoff").take(1)]
    flagged = (
        store.items.where(quantity >= min(lowest, default=None))
        .join(cutoffs, "product_id")
        .where(quantity >= col("cutoff"))
        .join(baselines, "product_id")
        .where(z_score_exceeds(quantity, z_threshold))
    )
    return store.with_items(flagged).lines().select(quantity_report_columns())


def detect_sales_spikes(
    store: Store,
    z_threshold: float = Z_THRESHOLD,
    product_days: DataFrame | None = None,
) -> DataFrame:
    """Days on which a product earned far more than on its other days with sales."""
    days = with_revenue_baseline(
        daily_revenue(store) if product_days is None else product_days
    )
    spikes = days.where(z_score_exceeds(col("revenue_ticks"), z_threshold))
    return store.named(spikes).select(spike_report_columns())


def detect_negative_stock(catalog: DataFrame, as_of: datetime) -> DataFrame:
    """Products, sold or not, whose stock is below zero."""
    return catalog.where(_is_negative_stock()).select(
        *PRODUCT_COLUMNS,
        "stock_quantity",
        lit("Negative Stock").alias("anomaly_type"),
        format_string(_STOCK_DETAIL_TEMPLATE, "stock_quantity").alias("detail"),
        moment(as_of).alias("detected_at"),
    )


def detect_anomalies(
    store: Store, as_of: datetime, z_threshold: float = Z_THRESHOLD
) -> dict[str, DataFrame]:
    """The findings of all three detectors by category, from one join of orders and items."""
    profile = stage(build_sales_profile(store))
    return {
        HIGH_QUANTITY_ORDERS: high_quantity_orders(store, z_threshold, profile),
        NEGATIVE_STOCK: detect_negative_stock(store.products, as_of),
        SALES_SPIKES: detect_sales_spikes(
            store, z_threshold, aggregate_profile_revenue(profile)
        ),
    }


def union_findings(findings: Mapping[str, DataFrame]) -> DataFrame:
    """Stack the three categories, with nulls in the columns that a category lacks."""
    labelled = [
        rows.withColumn("anomaly_category", lit(category))
        for category, rows in findings.items()
    ]
    stacked = reduce(
        lambda top, rows: top.unionByName(rows, allowMissingColumns=True), labelled
    )
    return stacked.select(*COMBINED_COLUMNS)


def summarize_findings(findings: Mapping[str, DataFrame]) -> DataFrame:
    """The number of findings per category, zeros included, and their TOTAL."""
    return _summarize_with_total(
        {category: rows.groupBy().count() for category, rows in findings.items()}
    )


def count_findings(store: Store, z_threshold: float = Z_THRESHOLD) -> DataFrame:
    """What `summarize` gives for a scan, without going back to the lines to list them."""
    profile = stage(build_sales_profile(store))
    quantities = with_quantity_baseline(profile).where(
        z_score_exceeds(col("quantity"), z_threshold)
    )
    days = with_revenue_baseline(aggregate_profile_revenue(profile))
    return _summarize_with_total(
        {
            HIGH_QUANTITY_ORDERS: quantities.agg(zeroifnull(F.sum("lines"))),
            NEGATIVE_STOCK: store.products.agg(count_if(_is_negative_stock())),
            SALES_SPIKES: days.agg(
                count_if(z_score_exceeds(col("revenue_ticks"), z_threshold))
            ),
        }
    )


def quantity_report_columns() -> list[Column | str]:
    """The report's columns for a flagged line that stands beside its baseline."""
    score = z_score(col("quantity"))
    figures = [
        format_fixed_point(col("mean"), 1),
        format_fixed_point(col("deviation"), 1),
        format_fixed_point(score, 2),
    ]
    return [
        "order_id",
        "order_date",
        *PRODUCT_COLUMNS,
        "quantity",
        score.alias("z_score"),
        lit("High Quantity Order").alias("anomaly_type"),
        format_string(_QUANTITY_DETAIL_TEMPLATE, "quantity", *figures).alias("detail"),
    ]


def spike_report_columns() -> list[Column | str]:
    """The report's columns for a flagged product-day that stands beside its baseline."""
    revenue = to_amount("revenue_ticks")
    score = z_score(col("revenue_ticks"))
    figures = [revenue, _mean_amount(), to_amount("deviation"), score]
    return [
        "sale_date",
        *PRODUCT_COLUMNS,
        revenue.alias("daily_revenue"),
        score.alias("z_score"),
        lit("Sales Spike").alias("anomaly_type"),
        format_string(
            _SPIKE_DETAIL_TEMPLATE,
            *(format_fixed_point(figure, 2) for figure in figures),
        ).alias("detail"),
    ]


def _summarize_with_total(counts: Mapping[str, DataFrame]) -> DataFrame:
    labelled = [
        count.toDF("found").withColumn("category", lit(name))
        for name, count in counts.items()
    ]
    return (
        reduce(DataFrame.union, labelled)
        .rollup("category")
        .agg(F.sum("found").alias("anomaly_count"))
        .select(
            coalesce("category", lit(TOTAL)).alias("anomaly_category"), "anomaly_count"
        )
    )


def _is_negative_stock() -> Column:
    return col("stock_quantity") < 0


def _mean_amount() -> Column:
    return to_amount("total") / col("observations")
