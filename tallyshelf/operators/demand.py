"""Daily demand time series per product, used as the input to all forecasts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    get,
    least,
    lit,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    transform,
)

from tallyshelf.defaults import AVERAGE_DAYS
from tallyshelf.functions.trend import TrendSeries, validate_window
from tallyshelf.functions.zscore import aggregate_moments, with_baseline
from tallyshelf.operators.sales import units_sold
from tallyshelf.periods import Calendar
from tallyshelf.sinks.staging import stage
from tallyshelf.store import PRODUCT_COLUMNS, Store

_EMPTY_CALENDAR = Calendar(date(1970, 1, 1), 0)


@dataclass(frozen=True)
class DemandSeries:
    """Zero-filled time series on a shared calendar spanning the first to the last sale of any product.

    `daily` holds `product_id`, `day_index` and `units_sold`, with at most one row per product and day.
    Missing days are treated as 0. The length of a product's series is therefore bounded by the calendar,
    regardless of its number of order lines.
    """

    daily: DataFrame
    calendar: Calendar

    @classmethod
    def of(cls, store: Store) -> DemandSeries:
        return cls.from_daily_units(stage(daily_units(store)))

    @classmethod
    def from_daily_units(cls, daily_units: DataFrame) -> DemandSeries:
        """Build the series from materialized rows of `product_id`, `sale_date` and `units_sold`."""
        calendar = get_sales_calendar(daily_units)
        return cls(
            daily_units.withColumn("day_index", calendar.index_of(col("sale_date"))),
            calendar,
        )

    def series(self, window: int = AVERAGE_DAYS, name: str = "sums") -> TrendSeries:
        return TrendSeries(lit(self.calendar.length), window, name)

    def summed(self, series: TrendSeries, *aggregates: Column) -> DataFrame:
        """Return one row per product with the sums required by `series` and any additional aggregates."""
        sums = series.summed(col("day_index"), col("units_sold"))
        return self.daily.groupBy("product_id").agg(sums, *aggregates)

    def with_levels(self, series: TrendSeries) -> DataFrame:
        """Return the output of `summed` with the `mean` and `deviation` of units sold over all calendar days."""
        product_sums = self.summed(series, *aggregate_moments(col("units_sold")))
        return with_baseline(product_sums.withColumn("observations", series.length))

    def sale_days(self) -> DataFrame:
        """Return one row per product with `sales`, an array of (`day_index`, `units_sold`) sorted by date."""
        sales = sort_array(collect_list(struct("day_index", "units_sold")))
        return self.daily.groupBy("product_id").agg(sales.alias("sales"))

    def vectors(self) -> DataFrame:
        """Return one row per product with `units`, a dense array with a value for every calendar day."""
        sales = col("sales")

        def zeros(count: Column) -> Column:
            return array_repeat(lit(0).cast("long"), count)

        def pad_to_next_sale(sale: Column, position: Column) -> Column:
            end_index = coalesce(
                get(sales, position + 1)["day_index"], lit(self.calendar.length)
            )
            return concat(
                array(sale["units_sold"]), zeros(end_index - sale["day_index"] - 1)
            )

        dense_units = concat(
            zeros(sales[0]["day_index"]), flatten(transform(sales, pad_to_next_sale))
        )
        return self.sale_days().select("product_id", dense_units.alias("units"))

    def by_day(self, vectors: DataFrame) -> DataFrame:
        """Explode the output of `vectors()` into one row per product and day, keeping any added columns."""
        day_columns = posexplode_outer("units").alias("day_index", "units_sold")
        exploded_df = vectors.select("*", day_columns).drop("units")
        return exploded_df.withColumn(
            "sale_date", self.calendar.day_at(col("day_index"))
        )


def get_sales_calendar(df: DataFrame) -> Calendar:
    """Return the calendar spanning the first to the last `sale_date`."""
    [(first_date, last_date)] = df.agg(F.min("sale_date"), F.max("sale_date")).collect()
    return (
        _EMPTY_CALENDAR
        if first_date is None
        else Calendar.spanning(first_date, last_date)
    )


def build_date_spine(df: DataFrame) -> DataFrame:
    """Return one row per day from the first to the last `sale_date`."""
    date_range = df.agg(sequence(F.min("sale_date"), F.max("sale_date")).alias("days"))
    return date_range.select(explode("days").alias("sale_date"))


def daily_units(store: Store) -> DataFrame:
    """Sum quantity per product and day, omitting days without order lines."""
    return store.per_product_and_day(units_sold())


def get_sold_products(store: Store) -> DataFrame:
    """Return the products that have at least one order line."""
    sold_product_ids = store.dated_items().select("product_id").distinct()
    return store.named(sold_product_ids).select(*PRODUCT_COLUMNS)


def build_demand_grid(store: Store, demand: DemandSeries) -> DataFrame:
    """Return one row per sold product and calendar day, exploding a date sequence to avoid a cross join."""
    dates = sequence(lit(demand.calendar.first), lit(demand.calendar.last))
    sold_products = store.named(demand.daily.select("product_id").distinct())
    return sold_products.select(explode(dates).alias("sale_date"), *PRODUCT_COLUMNS)


def build_daily_demand(store: Store, demand: DemandSeries) -> DataFrame:
    """Return the zero-filled series as daily rows. Names are joined once per product, before exploding."""
    return demand.by_day(store.named(demand.vectors())).select(
        "sale_date", *PRODUCT_COLUMNS, "day_index", "units_sold"
    )


def compute_rolling_average(
    demand: DemandSeries, window: int = AVERAGE_DAYS
) -> DataFrame:
    """Compute the trailing mean over `window` days, using a partial window at the start of the series."""
    validate_window(window)
    trailing_window = (
        Window.partitionBy("product_id").orderBy("day_index").rowsBetween(1 - window, 0)
    )
    days_used = least(col("day_index") + 1, lit(window))
    return demand.by_day(demand.vectors()).select(
        "product_id",
        "sale_date",
        "units_sold",
        days_used.alias("days_used"),
        (F.sum("units_sold").over(trailing_window) / days_used).alias("moving_average"),
    )
