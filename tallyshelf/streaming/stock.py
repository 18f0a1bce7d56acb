"""Streaming jobs that process poll responses from the inventory service."""

from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, substring_index
from pyspark.sql.streaming import DataStreamWriter

from tallyshelf.defaults import LOW_STOCK_THRESHOLD
from tallyshelf.functions.dates import epoch_seconds, moment, format_path_timestamp
from tallyshelf.operators import inventory, stock
from tallyshelf.periods import DAY
from tallyshelf.ranges import RangeCover
from tallyshelf.session import run_concurrently
from tallyshelf.sinks.dated import DatePartitionedTable, TimestampPartitionedTable
from tallyshelf.sinks.files import Folder
from tallyshelf.sinks.ledger import Ledger
from tallyshelf.sinks.packing import BATCH_ID_COLUMN
from tallyshelf.sinks.snapshot import SnapshotTable
from tallyshelf.sinks.staging import persisted, stage
from tallyshelf.sources.tables import INVENTORY_POLLS, ORDER_FEED
from tallyshelf.store import with_sale_date
from tallyshelf.streaming.backlog import Backlog
from tallyshelf.streaming.base import StreamingJob, foreach_batch

POLL_INTERVAL = timedelta(minutes=30)

_READING_SCHEMA = """product_id bigint, polled_at timestamp_ntz, response_id bigint, position int,
    stock_quantity double"""
_TRANSITION_SCHEMA = "product_id bigint, polled_at timestamp_ntz, transition string, stock_quantity double, response_id bigint"
_PERIOD_SCHEMA = """product_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, stock_quantity double,
    previous_stock double"""


@dataclass(frozen=True, kw_only=True)
class _InventoryPollStream(StreamingJob):
    threshold: int = LOW_STOCK_THRESHOLD

    def entries(self) -> DataFrame:
        return inventory.normalize_responses(self.source(INVENTORY_POLLS))


@dataclass(frozen=True, kw_only=True)
class LowStockAlerts(_InventoryPollStream):
    """Append an alert for each low-stock record as its response arrives. Invalid responses produce no alerts."""

    name = "live_low_stock"

    def writer(self) -> DataStreamWriter:
        alerts = inventory.build_alerts(self.entries(), self.threshold).drop("message")
        return alerts.writeStream.format("parquet").option(
            "path", (self.folder / "alerts").path
        )

    def result(self) -> DataFrame:
        return (self.folder / "alerts").read(
            """response_id bigint, position int, id bigint, name string, sku string,
            stock_quantity double, threshold int, detected_at timestamp_ntz"""
        )


@dataclass(frozen=True, kw_only=True)
class CurrentStock(_InventoryPollStream):
    """Maintain each product's latest stock level. A late response never overwrites a newer reading."""

    name = "current_stock"

    def writer(self) -> DataStreamWriter:
        return foreach_batch(stock.usable_records(self.entries()), self.apply)

    def apply(self, records: DataFrame, batch_id: int) -> None:
        if not self._table.includes(batch_id):
            latest_readings = stock.latest_readings(
                records.unionByName(self._table.read().drop("is_low"))
            )
            self._table.replace(
                latest_readings.withColumn(
                    "is_low", inventory.is_low_stock(self.threshold)
                ),
                batch_id,
            )

    def result(self) -> DataFrame:
        return self._table.read().select(
            "product_id", "stock_quantity", "polled_at", "response_id", "is_low"
        )

    @property
    def _table(self) -> SnapshotTable:
        return SnapshotTable(
            self.folder / "stock", f"{_READING_SCHEMA}, is_low boolean"
        )


@dataclass(frozen=True, kw_only=True)
class StockTransitions(_InventoryPollStream):
    """Alert only when a product's stock becomes low or recovers.

    Records are stored on arrival and applied in response ID order once the backlog is fully processed.
    If a response with a lower ID arrives later, its products are recomputed: missing transitions are
    appended, and those that are no longer valid are recorded as retractions under `withdrawn`.
    """

    name = "stock_transitions"

    def writer(self) -> DataStreamWriter:
        responses = self.source(INVENTORY_POLLS, with_file=True)
        return foreach_batch(
            responses, partial(self.apply, backlog=self.backlog(INVENTORY_POLLS))
        )

    def apply(self, responses: DataFrame, batch_id: int, backlog: Backlog) -> None:
        if self._state.includes(batch_id):
            return
        records = stock.first_of_each_poll(
            stock.usable_records(inventory.normalize_responses(responses))
        )
        (self.folder / "records" / f"{BATCH_ID_COLUMN}={batch_id}").write(records)
        if backlog.ends_with(responses, batch_id):
            self._advance(batch_id)

    def result(self) -> DataFrame:
        return self._in_force(lit(True))

    @property
    def _state(self) -> SnapshotTable:
        """Snapshot table holding the last accepted record for each product."""
        return SnapshotTable(self.folder / "last_accepted", _READING_SCHEMA)

    def _advance(self, batch_id: int) -> None:
        """Apply the pending batches. Output is partitioned by the first pending batch ID, so retries overwrite it."""
        last_applied_id = self._state.version()
        previous_state = self._state.read()
        records_dir = self.folder / "records"
        first_pending_id = 0 if last_applied_id is None else last_applied_id + 1
        pending_paths = [
            (records_dir / f"{BATCH_ID_COLUMN}={pending_id}").path
            for pending_id in range(first_pending_id, batch_id + 1)
        ]
        records = self.spark.read.schema(_READING_SCHEMA).parquet(*pending_paths)

        emitted_transitions = None
        if (
            first_pending_id
            and not (
                products_to_recompute := stage(
                    stock.overtaken_products(records, previous_state)
                )
            ).isEmpty()
        ):
            records = (
                records_dir.read(_READING_SCHEMA)
                .drop(BATCH_ID_COLUMN)
                .join(products_to_recompute, "product_id", "left_semi")
                .union(records)
            )
            previous_state = previous_state.join(
                products_to_recompute, "product_id", "left_anti"
            )
            emitted_transitions = stage(
                self._in_force(col(BATCH_ID_COLUMN) < first_pending_id).join(
                    products_to_recompute, "product_id", "left_semi"
                )
            )

        accepted_records = stage(stock.accept_in_order(records, previous_state))
        transitions = stock.transitions(accepted_records, self.threshold)
        if emitted_transitions is not None:
            (self.folder / "withdrawn" / f"{BATCH_ID_COLUMN}={first_pending_id}").write(
                emitted_transitions.exceptAll(transitions)
            )
            transitions = transitions.exceptAll(emitted_transitions)
        (self.folder / "transitions" / f"{BATCH_ID_COLUMN}={first_pending_id}").write(
            transitions
        )
        self._state.replace(stock.latest_readings(accepted_records), batch_id)

    def _in_force(self, batch_filter: Column) -> DataFrame:
        def read_table(name: str) -> DataFrame:
            return (
                (self.folder / name)
                .read(f"{_TRANSITION_SCHEMA}, {BATCH_ID_COLUMN} bigint")
                .where(batch_filter)
                .drop(BATCH_ID_COLUMN)
            )

        emitted_transitions = read_table("transitions")
        return (
            emitted_transitions.exceptAll(read_table("withdrawn"))
            if (self.folder / "withdrawn").exists()
            else emitted_transitions
        )


@dataclass(frozen=True)
class StockHistory(StreamingJob):
    """Maintain each product's stock history as validity periods (SCD Type 2), correcting for late responses.

    Closed periods are partitioned by end hour, and open periods share one partition. Each batch recomputes
    only the time range since its earliest poll, using the stored readings for that range.
    """

    name = "stock_history"

    def writer(self) -> DataStreamWriter:
        return foreach_batch(
            stock.usable_records(
                inventory.normalize_responses(self.source(INVENTORY_POLLS))
            ),
            self.apply,
        )

    def apply(self, records: DataFrame, batch_id: int) -> None:
        ledger = _create_readings_ledger(self.folder / "readings")
        affected_dates = ledger.append(_with_poll_date(records), batch_id)
        new_readings = ledger.read_batch(affected_dates, batch_id)
        min_polled_at = F.min("polled_at")
        start_time, start_epoch_seconds, start_hour = new_readings.agg(
            min_polled_at, epoch_seconds(min_polled_at), _format_hour(min_polled_at)
        ).first()
        if start_time is None:
            return

        # Write the recomputed periods to a snapshot first, because they overwrite the partitions they derive from.
        staging_table = SnapshotTable(self.folder / "_redone", _PERIOD_SCHEMA)
        if not staging_table.includes(batch_id):
            recent_periods = self._periods.read(
                _PERIOD_SCHEMA,
                [hour for hour in self._periods.dates() if hour >= start_hour],
            )
            dates_to_read = [
                day for day in ledger.table.dates() if day >= start_time.date()
            ]
            affected_products = new_readings.select("product_id").distinct()
            readings = ledger.read(
                dates_to_read, RangeCover.since(start_epoch_seconds)
            ).join(affected_products, "product_id", "left_semi")
            recomputed_periods = stock.periods_since(
                recent_periods.join(affected_products, "product_id", "left_semi"),
                readings,
                moment(start_time),
            )
            staging_table.replace(
                recent_periods.join(
                    affected_products, "product_id", "left_anti"
                ).unionByName(recomputed_periods),
                batch_id,
            )
        end_hour = coalesce(_format_hour(col("valid_to")), lit("open"))
        self._periods.replace_where(
            staging_table.read().withColumn("ended", end_hour),
            lambda hour: hour >= start_hour,
        )

    def result(self) -> DataFrame:
        return self._periods.read(_PERIOD_SCHEMA)

    @property
    def _periods(self) -> TimestampPartitionedTable:
        return TimestampPartitionedTable(self.folder / "periods", "ended")


@dataclass(frozen=True, kw_only=True)
class LowStockSales(_InventoryPollStream):
    """Join order lines to the low-stock alerts raised for their product in the preceding poll interval.

    Either side can arrive arbitrarily late, so a stream-stream join could never evict state. Instead, both
    sides are stored by date, and each batch is joined to the stored rows in the adjacent time ranges.
    """

    name = "sales_of_low_stock"

    def writer(self) -> DataStreamWriter:
        alerts = stock.usable_records(self.entries()).where(
            inventory.is_low_stock(self.threshold)
        )
        lines = (
            self.source(ORDER_FEED)
            .select("line_id", "product_id", "order_date", "quantity")
            .dropna()
            .where(col("quantity") > 0)
        )
        return foreach_batch(
            alerts.unionByName(lines, allowMissingColumns=True), self.apply
        )

    def apply(self, events: DataFrame, batch_id: int) -> None:
        with persisted(events):
            alerts = _with_poll_date(events.dropna(subset="response_id"))
            lines = with_sale_date(events.dropna(subset="line_id"))
            alert_dates, line_dates = run_concurrently(
                self.spark,
                lambda: self._alerts.append(alerts, batch_id),
                lambda: self._lines.append(lines, batch_id),
            )
        alerts, lines = self._alerts.read_batch(
            alert_dates, batch_id
        ), self._lines.read_batch(line_dates, batch_id)
        poll_time_ranges, order_time_ranges = run_concurrently(
            self.spark,
            lambda: self._alerts.cover(alerts),
            lambda: self._lines.cover(lines),
        )

        # Each match is emitted by the batch in which its second side arrives. An interval may cross midnight.
        interval_seconds = int(POLL_INTERVAL.total_seconds())
        candidate_line_dates = [*alert_dates, *(day + DAY for day in alert_dates)]
        candidate_alert_dates = [*line_dates, *(day - DAY for day in line_dates)]
        candidate_lines = self._lines.read(
            candidate_line_dates, poll_time_ranges.widened(after=interval_seconds)
        )
        candidate_alerts = self._alerts.read(
            candidate_alert_dates, order_time_ranges.widened(before=interval_seconds)
        )
        matches = stock.sales_after(alerts, candidate_lines, POLL_INTERVAL).union(
            stock.sales_after(
                candidate_alerts.where(col(BATCH_ID_COLUMN) != batch_id),
                lines,
                POLL_INTERVAL,
            )
        )
        (self.folder / "matches" / f"{BATCH_ID_COLUMN}={batch_id}").write(matches)

    def result(self) -> DataFrame:
        schema = """line_id bigint, response_id bigint, position int, product_id bigint,
            polled_at timestamp_ntz, stock_quantity double, order_date timestamp_ntz, quantity int"""
        return (self.folder / "matches").read(schema).drop(BATCH_ID_COLUMN)

    @property
    def _alerts(self) -> Ledger:
        return _create_readings_ledger(self.folder / "alerts")

    @property
    def _lines(self) -> Ledger:
        schema = "line_id bigint, product_id bigint, order_date timestamp_ntz, quantity int, sale_date date"
        return Ledger(
            DatePartitionedTable(self.folder / "lines", "sale_date"),
            schema,
            locator="order_date",
        )


def _create_readings_ledger(folder: Folder) -> Ledger:
    table = DatePartitionedTable(folder, "poll_date")
    return Ledger(
        table,
        f"{_READING_SCHEMA}, poll_date date",
        key=("response_id", "position"),
        locator="polled_at",
    )


def _with_poll_date(records: DataFrame) -> DataFrame:
    return records.withColumn("poll_date", col("polled_at").cast("date"))


def _format_hour(timestamp: Column) -> Column:
    return substring_index(format_path_timestamp(timestamp), "-", 3)
