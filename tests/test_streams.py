"""Tests for streaming jobs across multiple micro-batches, failures and restarts."""

import os
from concurrent.futures import wait
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest

from tallyshelf.plans.context import AS_OF, FEED_START
from tallyshelf.sinks.dated import DatePartitionedTable
from tallyshelf.sinks.ledger import Ledger
from tallyshelf.sources.tables import (
    INVENTORY_POLLS,
    ORDER_FEED,
    ORDER_ITEMS,
    PRODUCTS,
    SchemaMismatch,
)
from tallyshelf.streaming import anomalies, sales, stock
from tests.building import (
    START,
    OrderLine,
    make_daily_lines,
    day,
    make_feed_row,
    list_data_files,
    land,
    product,
    make_poll_row,
    rows_of,
    rows_scanned,
    make_stock_records,
    fail_on_call,
    write_store,
)
from tests.comparing import assert_matches_sql

STREAMS = {
    "order_feed_ingest_stream": sales.FeedIngest,
    "daily_sales_stream": sales.ClosedDaySales,
    "sales_report_stream": sales.LiveSalesReport,
    "forecast_refresh_stream": partial(
        sales.LiveForecast, as_of=AS_OF, feed_start=FEED_START
    ),
    "high_quantity_stream": partial(
        anomalies.HighQuantityStream, feed_start=FEED_START
    ),
    "sales_spike_stream": partial(anomalies.SalesSpikeStream, feed_start=FEED_START),
    "low_stock_stream": stock.LowStockAlerts,
    "current_stock_upsert_stream": stock.CurrentStock,
    "low_stock_transitions_stream": stock.StockTransitions,
    "stock_history_stream": stock.StockHistory,
    "low_stock_sales_stream": stock.LowStockSales,
}


def remove_last_checkpoint_commit(stream):
    """Delete the latest checkpoint commit to simulate a crash between a batch's writes and its commit."""
    commits_dir = Path(stream.folder.path, "_checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def busy_days(start_cases, spark, tmp_path_factory):
    """Run each stream over one day of data in five batches of 100 new order lines.

    Return one future per stream, resolving to the maximum number of rows scanned by a single ledger lookup.
    """
    root = tmp_path_factory.mktemp("busy")
    scan_counts = []
    original_read = Ledger.read

    def instrumented_read(ledger, days=None, within=None):
        if days is not None:
            scan_counts.append(
                (
                    ledger.table.folder.path,
                    rows_scanned(original_read(ledger, days, within)),
                )
            )
        return original_read(ledger, days, within)

    def run_stream(name):
        data_dir = str(root / name / "data")
        history = [OrderLine(1, 1, at=AS_OF - timedelta(days=40))]
        write_store(
            data_dir, history, feed=make_feed_batch(0), polls=make_poll_batch(0)
        )
        for batch_id in range(1, 5):
            land(
                data_dir, ORDER_FEED, make_feed_batch(batch_id) + make_feed_batch(0)[:1]
            )
            land(data_dir, INVENTORY_POLLS, make_poll_batch(batch_id))
        stream = STREAMS[name](
            spark, data_dir, str(root / name / "output"), files_per_batch=1
        )
        assert_matches_sql(stream.catch_up(), name, data_dir)
        return max(
            row_count
            for path, row_count in scan_counts
            if path.startswith(stream.folder.path)
        )

    def make_feed_batch(batch_id):
        timestamps = (
            AS_OF.replace(hour=2 * batch_id) + timedelta(seconds=second)
            for second in range(100)
        )
        return [
            make_feed_row(n, OrderLine(n, 1, at=ts))
            for n, ts in enumerate(timestamps, 1000 * batch_id)
        ]

    def make_poll_batch(batch_id):
        return [
            make_poll_row(
                batch_id, make_stock_records(p1=3), AS_OF.replace(hour=2 * batch_id)
            )
        ]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Ledger, "read", instrumented_read)
        futures = start_cases(
            test_a_batch_reads_no_more_stored_lines_as_its_day_fills_up, run_stream
        )
        wait(futures.values())
    return futures


@pytest.mark.parametrize(
    "name",
    [
        "order_feed_ingest_stream",
        "sales_report_stream",
        "sales_spike_stream",
        "forecast_refresh_stream",
        "low_stock_sales_stream",
    ],
)
def test_a_batch_reads_no_more_stored_lines_as_its_day_fills_up(busy_days, name):
    assert busy_days[frozenset({name})].result() == 100


def test_publishes_daily_sales_once_at_deadline(spark, tmp_path, output_dir):
    deadline = day(1).replace(hour=23)
    epsilon = timedelta(microseconds=1)
    first_row = make_feed_row(1, OrderLine(1, 1, 2))
    feed = [
        first_row,
        make_feed_row(2, OrderLine(2, 1, at=deadline - epsilon)),
        make_feed_row(3, OrderLine(3, 99, at=day(9))),
    ]
    data_dir = write_store(tmp_path / "data", products=[product(1)], feed=feed)
    stream = sales.ClosedDaySales(spark, data_dir, output_dir)
    assert stream.catch_up().isEmpty()

    on_time_row = make_feed_row(4, OrderLine(4, 1, 3), delay=deadline - START - epsilon)
    late_row = make_feed_row(5, OrderLine(5, 1, 100), delay=deadline - START)
    land(
        data_dir,
        ORDER_FEED,
        [
            first_row,
            on_time_row,
            late_row,
            make_feed_row(6, OrderLine(6, 1, at=deadline)),
        ],
    )
    assert rows_of(stream.catch_up(), "sale_date", "units_sold") == [(START.date(), 5)]
    published_files = list_data_files(
        f"{stream.folder.path}/product_days/sale_date={START.date()}"
    )
    land(
        data_dir,
        ORDER_FEED,
        [first_row, late_row, make_feed_row(7, OrderLine(7, 1, 40))],
    )
    assert rows_of(stream.catch_up(), "sale_date", "units_sold") == [(START.date(), 5)]
    assert rows_of(stream.set_aside(), "line_id", "quantity") == [(7, 40)]
    assert published_files and published_files < list_data_files(output_dir)


def test_defers_daily_close_until_last_file_even_if_empty(spark, tmp_path, output_dir):
    feed = [
        make_feed_row(1, OrderLine(1, 1, 2)),
        make_feed_row(2, OrderLine(2, 1, at=day(5))),
    ]
    data_dir = write_store(tmp_path / "data", products=[product(1)], feed=feed)
    land(data_dir, ORDER_FEED, [make_feed_row(3, OrderLine(3, 1, 5))])
    land(data_dir, ORDER_FEED, [])
    stream = sales.ClosedDaySales(spark, data_dir, output_dir, files_per_batch=1)
    assert rows_of(stream.catch_up(), "sale_date", "units_sold") == [(START.date(), 7)]


def test_ingests_new_file_with_old_modification_time(spark, tmp_path, output_dir):
    data_dir = write_store(
        tmp_path / "data", polls=[make_poll_row(1, make_stock_records(p1=5))]
    )
    stream = stock.LowStockAlerts(spark, data_dir, output_dir)
    stream.catch_up()
    land(data_dir, INVENTORY_POLLS, [make_poll_row(2, make_stock_records(p1=5))])
    os.utime(max(list_data_files(INVENTORY_POLLS.path(data_dir))), (10**9, 10**9))
    assert stream.catch_up().count() == 2


def test_includes_product_added_while_stream_is_running(spark, tmp_path, output_dir):
    data_dir = write_store(
        tmp_path / "data",
        products=[product(1)],
        feed=[make_feed_row(1, OrderLine(1, 1, 2))],
    )
    stream = sales.ClosedDaySales(spark, data_dir, output_dir)
    query = stream.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        land(data_dir, PRODUCTS, [product(2)])
        land(
            data_dir,
            ORDER_FEED,
            [
                make_feed_row(2, OrderLine(2, 2, 9)),
                make_feed_row(3, OrderLine(3, 1, at=day(5))),
            ],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(stream.result(), "product_name", "units_sold") == [
        ("Widget 1", 2),
        ("Widget 2", 9),
    ]


def test_builds_initial_forecast_without_feed_files(spark, tmp_path, output_dir):
    data_dir = write_store(tmp_path / "data", make_daily_lines([4, 4]))
    for file in list_data_files(ORDER_FEED.path(data_dir)):
        file.unlink()
    stream = sales.LiveForecast(
        spark, data_dir, output_dir, as_of=day(2), feed_start=day(2).date()
    )
    assert rows_of(stream.catch_up(), "sma_forecast_units") == [(4.0,)] * 7
    land(data_dir, ORDER_FEED, [make_feed_row(9, OrderLine(9, 1, 1, at=day(2)))])
    assert rows_of(stream.catch_up(), "sma_forecast_units") == [(3.0,)] * 7


@pytest.mark.parametrize(
    "table", [ORDER_ITEMS, ORDER_FEED], ids=lambda table: table.name
)
@pytest.mark.parametrize("name", ["high_quantity_stream", "forecast_refresh_stream"])
def test_missing_column_raises_schema_mismatch_before_writing(
    spark, tmp_path, output_dir, name, table
):
    data_dir = write_store(tmp_path / "data")
    spark.range(1).write.mode("overwrite").parquet(table.path(data_dir))
    with pytest.raises(SchemaMismatch, match="quantity"):
        STREAMS[name](spark, data_dir, output_dir).catch_up()
    assert not list_data_files(output_dir)


def test_retracts_sales_spike_offset_by_return(spark, tmp_path, output_dir):
    data_dir = write_store(
        tmp_path / "data",
        make_daily_lines([1, 2, 1]),
        feed=[make_feed_row(1, OrderLine(1, 1, 50, at=day(3)))],
    )
    stream = anomalies.SalesSpikeStream(
        spark, data_dir, output_dir, feed_start=day(3).date()
    )
    assert rows_of(stream.catch_up(), "daily_revenue") == [(500.0,)]
    land(
        data_dir,
        ORDER_FEED,
        [
            make_feed_row(2, OrderLine(2, 1, -49, at=day(3))),
            make_feed_row(3, OrderLine(3, 1, 9, at=day(4))),
        ],
    )
    assert rows_of(stream.catch_up(), "sale_date", "daily_revenue") == [
        (day(4).date(), 90.0)
    ]


def test_duplicate_line_keeps_original_outcome_after_catalog_update(
    spark, tmp_path, output_dir
):
    feed = [make_feed_row(1, OrderLine(1, 7))]
    data_dir = write_store(tmp_path / "data", feed=feed)
    stream = sales.FeedIngest(spark, data_dir, output_dir)
    stream.catch_up()
    land(data_dir, PRODUCTS, [product(7)])
    land(data_dir, ORDER_FEED, [*feed, make_feed_row(2, OrderLine(1, 7))])
    assert rows_of(stream.catch_up(), "line_id", "outcome") == [
        (1, "unknown_product"),
        (2, "accepted"),
    ]
    assert rows_of(stream.quarantine.read(), *ORDER_FEED.schema.names) == feed


def test_batch_replay_after_catalog_update_writes_no_duplicates(
    spark, tmp_path, output_dir
):
    data_dir = write_store(tmp_path / "data", feed=[make_feed_row(1, OrderLine(1, 7))])
    stream = sales.FeedIngest(spark, data_dir, output_dir)
    stream.catch_up()
    remove_last_checkpoint_commit(stream)
    land(data_dir, PRODUCTS, [product(7)])
    assert rows_of(stream.catch_up(), "line_id", "outcome") == [(1, "accepted")]


def test_current_stock_ignores_late_and_replayed_responses(spark, tmp_path, output_dir):
    polls = [make_poll_row(1, make_stock_records(p1=5, p2=40), day(1))]
    data_dir = write_store(tmp_path / "data", polls=polls)
    stream = stock.CurrentStock(spark, data_dir, output_dir)
    initial_rows = rows_of(stream.catch_up())
    land(
        data_dir,
        INVENTORY_POLLS,
        [
            *polls,
            make_poll_row(2, make_stock_records(p1=99)),
            make_poll_row(3, make_stock_records(p2=None), day(2)),
        ],
    )
    assert (
        rows_of(stream.catch_up())
        == initial_rows
        == [(1, 5.0, day(1), 1, True), (2, 40.0, day(1), 1, False)]
    )


def test_restart_after_failed_state_write_does_not_duplicate_transitions(
    spark, tmp_path, output_dir
):
    data_dir = write_store(
        tmp_path / "data", polls=[make_poll_row(1, make_stock_records(p1=5))]
    )
    stream = stock.StockTransitions(spark, data_dir, output_dir)
    stream.catch_up()
    land(
        data_dir,
        INVENTORY_POLLS,
        [
            make_poll_row(n, make_stock_records(p1=units), day(n))
            for n, units in ((2, 4), (3, 30))
        ],
    )
    with fail_on_call(stock.SnapshotTable, "replace", 1), pytest.raises(
        Exception, match="Stopped"
    ):
        stream.catch_up()
    assert rows_of(stream.catch_up(), "response_id", "transition") == [
        (1, "went_low"),
        (3, "recovered"),
    ]


def test_out_of_order_response_recomputes_transitions_for_affected_products(
    spark, tmp_path, output_dir
):
    data_dir = write_store(
        tmp_path / "data",
        polls=[make_poll_row(5, make_stock_records(p1=30, p2=1, p3=1), day(5))],
    )
    stream = stock.StockTransitions(spark, data_dir, output_dir)
    stream.catch_up()
    land(
        data_dir,
        INVENTORY_POLLS,
        [make_poll_row(4, make_stock_records(p1=2, p2=2), day(4))],
    )
    with fail_on_call(stock.stock, "latest_readings", 1), pytest.raises(
        Exception, match="Stopped"
    ):
        stream.catch_up()
    land(
        data_dir, INVENTORY_POLLS, [make_poll_row(6, make_stock_records(p3=30), day(6))]
    )
    assert rows_of(stream.catch_up(), "product_id", "response_id", "transition") == [
        (1, 4, "went_low"),
        (1, 5, "recovered"),
        (2, 4, "went_low"),
        (3, 5, "went_low"),
        (3, 6, "recovered"),
    ]


def test_late_responses_split_and_merge_stock_history_periods(
    spark, tmp_path, output_dir
):
    polls = [
        make_poll_row(n, make_stock_records(p1=units, p2=1), day(n))
        for n, units in {0: 9, 1: 7, 3: "7.0", 4: 5, 5: 7}.items()
    ]
    data_dir = write_store(tmp_path / "data", polls=polls)
    stream = stock.StockHistory(spark, data_dir, output_dir)
    assert stream.catch_up().count() == 5
    unaffected_files = list_data_files(
        f"{stream.folder.path}/periods/ended=2024-01-02T12"
    )

    late_polls = [
        make_poll_row(6, make_stock_records(p1=2), day(2)),
        make_poll_row(7, make_stock_records(p1=7), day(4)),
    ]
    land(data_dir, INVENTORY_POLLS, [polls[0], *late_polls])
    with fail_on_call(DatePartitionedTable, "replace", 1), pytest.raises(
        Exception, match="Stopped"
    ):
        stream.catch_up()
    assert rows_of(stream.catch_up()) == [
        (1, day(0), day(1), 9.0, None),
        (1, day(1), day(2), 7.0, 9.0),
        (1, day(2), day(3), 2.0, 7.0),
        (1, day(3), None, 7.0, 2.0),
        (2, day(0), None, 1.0, None),
    ]
    assert unaffected_files and unaffected_files < list_data_files(output_dir)


def test_processing_time_trigger_picks_up_new_files(spark, tmp_path, output_dir):
    data_dir = write_store(
        tmp_path / "data",
        polls=[make_poll_row(1, "<html>"), make_poll_row(2, make_stock_records(p1=5))],
    )
    stream = stock.LowStockAlerts(spark, data_dir, output_dir, threshold=6)
    query = stream.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        land(
            data_dir,
            INVENTORY_POLLS,
            [make_poll_row(3, make_stock_records(p1=5, p2=6))],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(stream.result(), "response_id", "id") == [(2, 1), (3, 1)]


def test_missing_data_directory_raises_path_not_found(spark, tmp_path, output_dir):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        sales.FeedIngest(spark, str(tmp_path / "nowhere"), output_dir).catch_up()
