"""Streaming jobs that detect anomalies in the order feed, using baselines from before the feed started."""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tallyshelf.defaults import LOOKBACK_DAYS, Z_THRESHOLD
from tallyshelf.functions.money import to_amount
from tallyshelf.functions.zscore import z_score_exceeds, z_score
from tallyshelf.operators import anomalies, feed
from tallyshelf.periods import Period
from tallyshelf.sinks.dated import DatePartitionedTable
from tallyshelf.sinks.ledger import Ledger, create_line_ledger
from tallyshelf.sinks.packing import BATCH_ID_COLUMN
from tallyshelf.sinks.totals import DailyTotals
from tallyshelf.sources.tables import ORDER_FEED
from tallyshelf.store import Store
from tallyshelf.streaming.base import StreamingJob, foreach_batch


@dataclass(frozen=True, kw_only=True)
class _StreamingDetector(StreamingJob):
    """Base class for detectors. Baselines cover catalog products only and are written once, on the first run."""

    feed_start: date
    lookback_days: int = LOOKBACK_DAYS
    z_threshold: float = Z_THRESHOLD

    def history(self) -> Store:
        store = Store.read(self.spark, self.data_dir, verify=True)
        return store.during(Period.days_before(self.feed_start, self.lookback_days))

    def lines(self) -> DataFrame:
        return feed.filter_complete_lines(self.source(ORDER_FEED).drop("customer_name"))


@dataclass(frozen=True, kw_only=True)
class HighQuantityStream(_StreamingDetector):
    """Flag order lines with unusually high quantities as they arrive."""

    name = "live_high_quantities"

    def writer(self) -> DataStreamWriter:
        lines = self.lines()
        baselines = self.stored_once(
            "baselines",
            lambda: anomalies.compute_quantity_baselines(
                anomalies.count_lines_by_quantity(self.history())
            ),
        )
        flagged_lines = lines.join(baselines, "product_id").where(
            z_score_exceeds(col("quantity"), self.z_threshold)
        )
        return foreach_batch(
            flagged_lines.withColumn("z_score", z_score(col("quantity"))), self.apply
        )

    def apply(self, flagged_lines: DataFrame, batch_id: int) -> None:
        self._flagged.append(flagged_lines, batch_id)

    def result(self) -> DataFrame:
        return self._flagged.read().drop("received_at", "sale_date", BATCH_ID_COLUMN)

    @property
    def _flagged(self) -> Ledger:
        schema = """line_id bigint, order_id bigint, order_date timestamp_ntz, product_id bigint,
            quantity int, z_score double, received_at timestamp_ntz, sale_date date"""
        return Ledger(
            DatePartitionedTable(self.folder / "flagged_lines", "sale_date"),
            schema,
            locator="received_at",
        )


@dataclass(frozen=True, kw_only=True)
class SalesSpikeStream(_StreamingDetector):
    """Maintain a table of revenue spikes from running daily totals. A spike offset by returns is removed."""

    name = "live_sales_spikes"

    def writer(self) -> DataStreamWriter:
        lines = self.lines()
        baselines = self.stored_once(
            "baselines",
            lambda: anomalies.compute_revenue_baselines(
                anomalies.daily_revenue(self.history())
            ),
        )
        return foreach_batch(lines, partial(self.apply, baselines=baselines))

    def apply(self, lines: DataFrame, batch_id: int, baselines: DataFrame) -> None:
        ledger = create_line_ledger(self.folder / "lines")
        revenue = col("revenue_ticks")
        affected_dates = ledger.append(lines, batch_id)
        spikes = (
            DailyTotals(self.folder / "totals", ["revenue_ticks"])
            .add(ledger.read_batch(affected_dates, batch_id), affected_dates, batch_id)
            .join(baselines, "product_id")
            .where(z_score_exceeds(revenue, self.z_threshold))
            .select(
                "sale_date",
                "product_id",
                to_amount(revenue).alias("daily_revenue"),
                z_score(revenue).alias("z_score"),
            )
        )
        self._spikes.replace(spikes, affected_dates)

    def result(self) -> DataFrame:
        return self._spikes.read(
            "sale_date date, product_id bigint, daily_revenue double, z_score double"
        )

    @property
    def _spikes(self) -> DatePartitionedTable:
        return DatePartitionedTable(self.folder / "spikes", "sale_date")
