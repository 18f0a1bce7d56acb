"""Streaming jobs that ingest the order feed and compute sales metrics and forecasts."""

from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from tallyshelf.defaults import HORIZON_DAYS, LOOKBACK_DAYS, REPORT_DELAY
from tallyshelf.functions.money import to_amount
from tallyshelf.operators import feed, sales
from tallyshelf.operators.demand import DemandSeries, daily_units
from tallyshelf.operators.forecast import forecast_reorders
from tallyshelf.periods import DAY, Period, start_of_day
from tallyshelf.session import run_concurrently
from tallyshelf.sinks.dated import DatePartitionedTable
from tallyshelf.sinks.ledger import Ledger, create_full_line_ledger, create_line_ledger
from tallyshelf.sinks.packing import BATCH_ID_COLUMN
from tallyshelf.sinks.snapshot import SnapshotTable
from tallyshelf.sinks.staging import persisted, stage
from tallyshelf.sinks.totals import DailyTotals
from tallyshelf.sources.tables import ORDER_FEED
from tallyshelf.store import PRODUCT_COLUMNS, Store, with_measures
from tallyshelf.streaming.backlog import Backlog
from tallyshelf.streaming.base import StreamingJob, foreach_batch


@dataclass(frozen=True)
class FeedIngest(StreamingJob):
    """Deduplicate feed lines, store valid ones by sale date, and quarantine the rest with the rejection reason."""

    name = "order_feed"

    @property
    def accepted(self) -> Ledger:
        return create_full_line_ledger(self.folder / "accepted")

    @property
    def quarantine(self) -> Ledger:
        schema = f"{ORDER_FEED.schema.toDDL()}, outcome string, received_date date"
        return Ledger(
            DatePartitionedTable(self.folder / "quarantine", "received_date"),
            schema,
            locator="received_at",
        )

    def writer(self) -> DataStreamWriter:
        return foreach_batch(self.source(ORDER_FEED), self.apply)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        derived_columns = {
            "line_total": to_amount("revenue_ticks"),
            "received_date": col("received_at").cast("date"),
        }
        # The catalog may change between duplicates of a line, so keep the first validation outcome.
        with persisted(
            with_measures(batch_df).withColumns(derived_columns)
        ) as enriched_lines:
            new_lines = self.accepted.unseen(enriched_lines, batch_id)
            if self.quarantine.table.folder.exists():
                new_lines = new_lines.join(
                    self.quarantine.unseen(enriched_lines, batch_id),
                    "line_id",
                    "left_semi",
                )
            validated_lines = stage(
                feed.with_validation_outcome(new_lines, self.catalog())
            )
        is_valid = col("outcome") == feed.ACCEPTED
        run_concurrently(
            self.spark,
            lambda: self.accepted.store(validated_lines.where(is_valid), batch_id),
            lambda: self.quarantine.store(validated_lines.where(~is_valid), batch_id),
        )

    def result(self) -> DataFrame:
        accepted = self.accepted.read().withColumn("outcome", lit(feed.ACCEPTED))
        return accepted.unionByName(
            self.quarantine.read(), allowMissingColumns=True
        ).select("line_id", "received_at", "outcome", "sale_date", "line_total")


@dataclass(frozen=True)
class ClosedDaySales(StreamingJob):
    """Append each product's daily sales once the day closes, 23 hours after it ends.

    Lines received after that cutoff are dropped. Days are published only once the backlog is fully
    processed, and are never revised. A line received on time whose file lands after publication is
    written to `set_aside`. Each batch is validated against the catalog as of processing time.
    """

    name = "closed_day_sales"

    def writer(self) -> DataStreamWriter:
        feed_df = self.source(ORDER_FEED, with_file=True)
        return foreach_batch(
            feed_df, partial(self.apply, backlog=self.backlog(ORDER_FEED))
        )

    def apply(self, batch_df: DataFrame, batch_id: int, backlog: Backlog) -> None:
        # Don't revalidate a replayed batch against a newer catalog, as its lines may already be published.
        commit_markers = self.folder / "_recorded"
        if not commit_markers.is_marked(str(batch_id)):
            self._record(batch_df, batch_id)
            commit_markers.mark(str(batch_id))
        if backlog.ends_with(batch_df, batch_id):
            self._publish_closed_days()

    def result(self) -> DataFrame:
        schema = "sale_date date, product_id bigint, product_name string, sku string, units_sold bigint, revenue double"
        return self._product_days.read(schema)

    def set_aside(self) -> DataFrame:
        """Return lines that were received on time but first landed after their sale date was published."""
        return (
            (self.folder / "set_aside").read(self._lines.schema).drop(BATCH_ID_COLUMN)
        )

    @property
    def _lines(self) -> Ledger:
        schema = f"{ORDER_FEED.schema.toDDL()}, revenue_ticks bigint, sale_date date"
        return Ledger(
            DatePartitionedTable(self.folder / "lines", "sale_date"),
            schema,
            locator="received_at",
        )

    @property
    def _product_days(self) -> DatePartitionedTable:
        return DatePartitionedTable(self.folder / "product_days", "sale_date")

    def _days(self, state: str) -> set[date]:
        return set(map(date.fromisoformat, (self.folder / "_days").values(state)))

    def _mark_day(self, state: str, day: date) -> None:
        (self.folder / "_days").mark(f"{state}={day}")

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_dates = self._lines.append(
            feed.filter_valid_lines(batch_df, self.catalog()).where(feed.is_on_time()),
            batch_id,
        )
        if late_dates := self._days("published").intersection(affected_dates):
            (self.folder / "set_aside" / f"{BATCH_ID_COLUMN}={batch_id}").write(
                self._lines.read_batch(sorted(late_dates), batch_id)
            )
        if (
            max_order_date := self._lines.read_batch(affected_dates, batch_id)
            .agg(F.max("order_date"))
            .first()[0]
        ):
            self._mark_day(
                "closed_through", (max_order_date - REPORT_DELAY - DAY).date()
            )

    def _publish_closed_days(self) -> None:
        last_closed_date = max(self._days("closed_through"), default=date.min)
        pending_dates = sorted(
            {day for day in self._lines.table.dates() if day <= last_closed_date}
            - self._days("published")
        )
        if not pending_dates:
            return
        # Left join so that lines still count if their product has since been removed from the catalog.
        product_sales = sales.product_totals(
            self._lines.read(pending_dates), ["sale_date"]
        ).join(self.catalog(), "product_id", "left")
        self._product_days.replace(
            product_sales.select(
                "sale_date",
                *PRODUCT_COLUMNS,
                "units_sold",
                to_amount("revenue_ticks").alias("revenue"),
            ),
            pending_dates,
        )
        for day in pending_dates:
            self._mark_day("published", day)


@dataclass(frozen=True)
class LiveSalesReport(StreamingJob):
    """Maintain each day's sales summary and top product, updating past days when late lines arrive."""

    name = "live_sales_report"

    def writer(self) -> DataStreamWriter:
        return foreach_batch(self.source(ORDER_FEED).drop("customer_name"), self.apply)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        ledger = create_line_ledger(self.folder / "lines")
        affected_dates = ledger.append(
            feed.filter_valid_lines(batch_df, self.catalog()), batch_id
        )
        new_lines = ledger.read_batch(affected_dates, batch_id)
        # Count each order ID once per day. The count is stored in that day's row with a null `product_id`.
        new_orders = self._orders.read_batch(
            self._orders.append(new_lines, batch_id), batch_id
        )
        increments = new_lines.unionByName(
            new_orders.withColumn("total_orders", lit(1)), allowMissingColumns=True
        )
        totals = DailyTotals(
            self.folder / "totals", ["revenue_ticks", "total_orders"]
        ).add(increments, affected_dates, batch_id)

        totals = totals.withColumnRenamed("sale_date", "report_date")
        order_count = F.sum("total_orders").alias("total_orders")
        summaries = totals.groupBy("report_date").agg(
            sales.revenue_ticks(), order_count
        )
        top_products = sales.leaders(totals.dropna(subset="product_id"), 1)
        self._summary.replace(
            sales.with_top_product(
                sales.compute_summary_metrics(summaries), top_products
            ),
            affected_dates,
        )

    def result(self) -> DataFrame:
        return self._summary.read(
            """report_date date, total_revenue double, total_orders bigint, avg_order_value double,
            top_product_id bigint"""
        )

    @property
    def _orders(self) -> Ledger:
        table = DatePartitionedTable(self.folder / "orders", "sale_date")
        return Ledger(
            table,
            "order_id bigint, sale_date date",
            key=("sale_date", "order_id"),
            locator="order_id",
        )

    @property
    def _summary(self) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.folder / "summary", "report_date", few_rows=True
        )


@dataclass(frozen=True, kw_only=True)
class LiveForecast(StreamingJob):
    """Maintain the forecast for `as_of` from stored history and the feed since `feed_start`.

    The initial forecast uses only the history. Each batch increments demand for its own sale dates.
    The forecast is then recomputed for all products, because a new date extends every product's series.
    """

    name = "live_forecast"

    as_of: datetime
    feed_start: date
    lookback_days: int = LOOKBACK_DAYS
    horizon: int = HORIZON_DAYS

    def writer(self) -> DataStreamWriter:
        lookback = Period.lookback(
            self.as_of, self.lookback_days, until=start_of_day(self.feed_start)
        )
        in_live_period = Period(max(lookback.start, lookback.end)).contains(
            col("order_date")
        )
        feed_df = self.source(ORDER_FEED).drop("customer_name").where(in_live_period)
        history = self.stored_once(
            "history",
            lambda: daily_units(
                Store.read(self.spark, self.data_dir, verify=True).during(lookback)
            ),
        )
        if self._forecast.version() is None:
            self._refresh(history, batches=0)
        return foreach_batch(feed_df, partial(self.apply, history=history))

    def apply(self, batch_df: DataFrame, batch_id: int, history: DataFrame) -> None:
        if self._forecast.includes(batch_id + 1):
            return
        ledger = create_line_ledger(self.folder / "lines")
        demand = DailyTotals(self.folder / "demand", ["units_sold"])
        affected_dates = ledger.append(
            feed.filter_valid_lines(batch_df, self.catalog()), batch_id
        )
        demand.add(
            ledger.read_batch(affected_dates, batch_id).withColumnRenamed(
                "quantity", "units_sold"
            ),
            affected_dates,
            batch_id,
        )
        self._refresh(history.unionByName(demand.read()), batches=batch_id + 1)

    def result(self) -> DataFrame:
        return self._forecast.read()

    @property
    def _forecast(self) -> SnapshotTable:
        return SnapshotTable(
            self.folder / "forecast",
            """product_id bigint, forecast_date date, sma_forecast_units double,
            lr_forecast_units double, recommended_reorder double""",
        )

    def _refresh(self, daily_units: DataFrame, batches: int) -> None:
        demand = DemandSeries.from_daily_units(daily_units)
        self._forecast.replace(
            forecast_reorders(demand, self.as_of.date(), self.horizon), batches
        )
