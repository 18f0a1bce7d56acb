"""Price elasticity of demand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log, min_by, regr_slope, struct

from tallyshelf.functions.dates import week_start
from tallyshelf.functions.money import to_amount, to_ticks
from tallyshelf.operators.sales import units_sold
from tallyshelf.store import Store


def estimate_elasticity(store: Store, min_weeks: int = 8) -> DataFrame:
    """Estimate elasticity by regressing log weekly units on log weekly price, for products whose price has varied.

    Excludes returns and free items. The weekly price is the mode across line items; ties go to the lowest price.
    """
    paid_items_df = store.items.where(
        (col("quantity") > 0) & (to_ticks(col("unit_price")) > 0)
    )
    week = week_start(col("sale_date")).alias("week")
    modal_price = min_by("price_ticks", struct(-col("lines"), "price_ticks"))
    slope = regr_slope(log("units"), log("price"))
    return (
        store.with_items(paid_items_df)
        .per_product([week, "price_ticks"], count("*").alias("lines"), units_sold())
        .groupBy("product_id", "week")
        .agg(F.sum("units_sold").alias("units"), to_amount(modal_price).alias("price"))
        .groupBy("product_id")
        .agg(
            count("*").cast("int").alias("week_count"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.round(slope, 6).alias("elasticity"),
        )
        .where((col("week_count") >= min_weeks) & (col("min_price") < col("max_price")))
    )
