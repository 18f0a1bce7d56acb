"""Additional outlier detectors for cases that the nightly z-score checks miss."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    greatest,
    inline,
    lead,
    lit,
    posexplode,
    rint,
    sequence,
    struct,
    transform,
    try_element_at,
    unix_date,
    when,
)

from tallyshelf.defaults import LOOKBACK_DAYS, Z_THRESHOLD
from tallyshelf.functions.columns import with_columns_no_pushdown
from tallyshelf.functions.money import to_amount
from tallyshelf.functions.zscore import (
    moment_terms,
    aggregate_moments,
    with_baseline,
    z_score_exceeds,
    z_score,
)
from tallyshelf.operators.anomalies import daily_revenue, count_lines_by_quantity
from tallyshelf.periods import Calendar
from tallyshelf.sinks.staging import stage
from tallyshelf.store import Store, with_revenue

# Scale factor and conventional threshold for Iglewicz and Hoaglin's modified z-score.
MODIFIED_Z_SCORE_FACTOR = 0.6745
MODIFIED_Z_SCORE_THRESHOLD = 3.5


def detect_trailing_spikes(
    store: Store,
    z_threshold: float = Z_THRESHOLD,
    baseline_days: int = LOOKBACK_DAYS,
    min_days: int = 10,
) -> DataFrame:
    """Detect revenue spikes against a trailing baseline that uses only the product's earlier sale days."""
    product_window = Window.partitionBy("product_id").orderBy("day_number")
    prior_window = product_window.rangeBetween(Window.unboundedPreceding, -1)
    expired_window = product_window.rangeBetween(
        Window.unboundedPreceding, -baseline_days - 1
    )
    revenue = col("revenue_ticks")
    # Subtract two cumulative sums: each costs one addition per row, whereas a sliding frame is recomputed per row.
    trailing_moments = {
        name: F.sum(term).over(prior_window)
        - coalesce(F.sum(term).over(expired_window), lit(0))
        for name, term in moment_terms(revenue).items()
    }
    daily_df = daily_revenue(store).withColumn("day_number", unix_date("sale_date"))
    return (
        with_baseline(daily_df.withColumns(trailing_moments))
        .where(
            (col("observations") >= min_days) & z_score_exceeds(revenue, z_threshold)
        )
        .select(
            "product_id",
            "sale_date",
            to_amount(revenue).alias("daily_revenue"),
            col("observations").cast("int").alias("baseline_days"),
            z_score(revenue).alias("z_score"),
        )
    )


def detect_two_sided_deviations(
    store: Store, calendar: Calendar, z_threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Detect revenue spikes and dips over a calendar, treating days without sales as zero revenue."""
    revenue = col("revenue_ticks")
    zero = lit(0).cast("long")
    baselines_df = with_baseline(
        daily_revenue(store.during(calendar.period))
        .groupBy("product_id")
        .agg(
            *aggregate_moments(revenue),
            collect_list(struct("sale_date", revenue)).alias("days")
        )
        .withColumn("observations", lit(calendar.length))
    )
    # Zero-fill missing days only for the few steady sellers where zero revenue is an outlier.
    all_dates = sequence(lit(calendar.first), lit(calendar.last))
    zero_sales_days = transform(
        array_except(all_dates, "days.sale_date"),
        lambda day: struct(day.alias("sale_date"), zero.alias("revenue_ticks")),
    )

    def is_outlier(value: Column) -> Column:
        return z_score_exceeds(value, z_threshold, two_sided=True)

    candidate_days = when(is_outlier(zero), concat("days", zero_sales_days)).otherwise(
        col("days")
    )
    return (
        baselines_df.select("*", inline(candidate_days))
        .where(is_outlier(revenue))
        .select(
            "product_id",
            "sale_date",
            to_amount(revenue).alias("daily_revenue"),
            z_score(revenue).alias("z_score"),
            when(revenue > col("mean"), "spike").otherwise("dip").alias("direction"),
        )
    )


def detect_robust_quantity_outliers(
    store: Store, threshold: float = MODIFIED_Z_SCORE_THRESHOLD
) -> DataFrame:
    """Detect quantity outliers using the median and median absolute deviation, which are robust to extreme values."""
    quantity = col("quantity")
    medians_df = _with_weighted_median(
        count_lines_by_quantity(store), quantity, "median_quantity"
    )
    abs_deviation = F.abs(quantity - col("median_quantity"))
    baselines_df = _with_weighted_median(medians_df, abs_deviation, "median_deviation")
    baselines_df = stage(
        baselines_df.select(
            "product_id", "median_quantity", "median_deviation"
        ).distinct()
    )

    scale = greatest("median_deviation", lit(1.0))
    score = MODIFIED_Z_SCORE_FACTOR * (quantity - col("median_quantity")) / scale
    outliers_df = store.items.join(baselines_df, "product_id").where(score > threshold)
    return store.with_orders(outliers_df).select(
        "line_id",
        "order_id",
        "product_id",
        "quantity",
        "median_quantity",
        "median_deviation",
        score.alias("score"),
    )


def detect_price_outliers(store: Store, factor: int = 2) -> DataFrame:
    """Detect line items priced above `factor` times the product's median price, or below 1/`factor` of it."""
    price = col("price_ticks")
    median = col("median_ticks")
    price_counts_df = store.per_product(["price_ticks"], count("*").alias("lines"))
    medians_df = _with_weighted_median(price_counts_df, price, "median_ticks").select(
        "product_id", median
    )
    medians_df = stage(medians_df.where(median > 0).distinct())

    direction = when(price > factor * median, "high").when(
        factor * price < median, "low"
    )
    outliers_df = (
        with_revenue(store.items)
        .join(medians_df, "product_id")
        .where(direction.isNotNull())
    )
    return store.with_orders(outliers_df).select(
        "line_id",
        "product_id",
        to_amount(price).alias("unit_price"),
        to_amount(median).alias("median_price"),
        direction.alias("direction"),
        to_amount(col("quantity") * (price - median)).alias("revenue_effect"),
    )


def clip_outliers_iteratively(
    store: Store, z_threshold: float = Z_THRESHOLD, max_iterations: int = 10
) -> DataFrame:
    """Detect quantity outliers by sigma clipping: repeat the z-score test, excluding lines already flagged.

    Only the largest quantities are removed, so the remaining lines are always those up to some bound `top`.
    Cumulative moments give the baseline and `cutoff` for every possible bound at once, so each iteration
    only looks up the highest bound below the previous cutoff. Line items are scanned twice in total.
    """
    quantity = col("quantity")
    quantity_window = Window.partitionBy("product_id").orderBy("quantity")
    running_moments = {
        name: F.sum(term).over(quantity_window)
        for name, term in moment_terms(quantity, col("lines")).items()
    }
    counts_df = count_lines_by_quantity(store).withColumns(
        {**running_moments, "above": lead("quantity").over(quantity_window)}
    )
    rounded_limit = rint(col("mean") + z_threshold * col("deviation")).cast("long")
    cutoff = when(z_score_exceeds(rounded_limit, z_threshold), rounded_limit).otherwise(
        rounded_limit + 1
    )
    upper_bounds = collect_list(
        struct(quantity.alias("top"), "above", "cutoff", "mean", "deviation")
    )

    def append_next_iteration(acc: Column, _: Column) -> Column:
        last_cutoff = try_element_at(acc, lit(-1))["cutoff"]
        return concat(
            acc,
            F.filter(
                "tops",
                lambda bound: (bound["top"] < last_cutoff)
                & (last_cutoff <= bound["above"]),
            ),
        )

    first_iteration = F.filter("tops", lambda bound: bound["above"].isNull())
    all_iterations = aggregate(
        array_repeat(lit(0), max_iterations - 1), first_iteration, append_next_iteration
    )
    cutoffs_df = (
        with_columns_no_pushdown(with_baseline(counts_df), cutoff=cutoff)
        .where(quantity >= col("cutoff"))
        .groupBy("product_id")
        .agg(upper_bounds.alias("tops"))
        .select("product_id", posexplode(all_iterations).alias("index", "pass"))
        .select("product_id", (col("index") + 1).alias("found_in_round"), "pass.*")
    )
    outliers_df = store.items.join(stage(cutoffs_df), "product_id").where(
        quantity.between(col("cutoff"), col("top"))
    )
    return store.with_orders(outliers_df).select(
        "line_id",
        "product_id",
        "quantity",
        "found_in_round",
        z_score(quantity).alias("z_score"),
    )


def _with_weighted_median(
    counts_df: DataFrame, value: Column, output_col: str
) -> DataFrame:
    """Add the exact median of `value` per product, weighting each row by its `lines` count."""
    product_window = Window.partitionBy("product_id")
    running_window = product_window.orderBy("_value").rowsBetween(
        Window.unboundedPreceding, 0
    )
    weight_balance = 2 * F.sum("lines").over(running_window) - F.sum("lines").over(
        product_window
    )
    lower_median = F.min(when(col("_balance") >= 0, col("_value"))).over(product_window)
    upper_median = F.min(when(col("_balance") > 0, col("_value"))).over(product_window)
    return (
        counts_df.withColumn("_value", value.cast("double"))
        .withColumn("_balance", weight_balance)
        .select(
            *counts_df.columns, ((lower_median + upper_median) / 2).alias(output_col)
        )
    )
