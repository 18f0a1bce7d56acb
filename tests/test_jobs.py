"""Tests for batch job outputs, reruns and recovery from interruptions or failures."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import expr
from tallyshelf.jobs import (
    anomalies,
    baselines,
    case_log,
    daily_sales,
    forecast,
    nightly,
    sales_report,
)
from tallyshelf.periods import Calendar
from tallyshelf.sinks.files import Folder
from tallyshelf.sources.tables import ORDER_FEED, ORDERS
from tests.building import (
    START,
    OrderLine,
    Stopped,
    make_daily_lines,
    day,
    make_feed_row,
    list_data_files,
    make_table_df,
    land,
    make_store,
    product,
    make_poll_row,
    rows_of,
    make_stock_records,
    fail_on_call,
    write_store,
)

AS_OF = day(30)


@pytest.fixture
def data_dir(tmp_path):
    """Write 30 days of one product's sales ending in an outlier, a negative-stock product and a low-stock record."""
    polls = [
        make_poll_row(1, make_stock_records(p1=3, p2=50, p3=None)),
        make_poll_row(2, None, status=None),
    ]
    products = [product(1), product(2, stock=-1)]
    return write_store(
        tmp_path / "data", make_daily_lines([1] * 29 + [100]), products, polls=polls
    )


def stored(spark, output_dir, dataset, *columns):
    return rows_of(spark.read.parquet(f"{output_dir}/{dataset}"), *columns)


def test_sales_report_overwrites_only_its_date_partition(
    spark, data_dir, empty_dir, output_dir
):
    output = sales_report.run(spark, data_dir, output_dir, AS_OF)
    assert output.figures == {
        "total_revenue": 1000.0,
        "total_orders": 1,
        "avg_order_value": 1000.0,
    }
    sales_report.run(spark, data_dir, output_dir, AS_OF, report_date=date(2024, 1, 5))
    assert sales_report.run(spark, empty_dir, output_dir, AS_OF)[
        "top_products"
    ].isEmpty()

    summaries = stored(
        spark,
        output_dir,
        "sales_report/summary",
        "report_date",
        "total_revenue",
        "generated_at",
    )
    assert summaries == [
        (date(2024, 1, 5), 10.0, AS_OF),
        (date(2024, 1, 30), 0.0, AS_OF),
    ]
    for dataset in ("top_products", "raw_lines"):
        assert stored(spark, output_dir, f"sales_report/{dataset}", "report_date") == [
            (date(2024, 1, 5),)
        ]


def test_forecast_overwrites_only_its_date_partition(
    spark, data_dir, empty_dir, output_dir
):
    output = forecast.run(spark, data_dir, output_dir, AS_OF, horizon=3)
    assert (output.figures["products_forecast"], output["detail"].count()) == (1, 3)
    forecast.run(spark, data_dir, output_dir, day(31), horizon=1)
    assert forecast.run(spark, empty_dir, output_dir, AS_OF).figures == {
        "products_forecast": 0
    }
    assert stored(spark, output_dir, "forecast/detail", "run_date") == [
        (day(31).date(),)
    ]
    with pytest.raises(ValueError, match="horizon"):
        forecast.run(spark, data_dir, output_dir, AS_OF, horizon=0)


def test_scan_without_anomalies_clears_its_date_partition_and_csv(
    spark, data_dir, empty_dir, output_dir
):
    output = anomalies.run(spark, data_dir, output_dir, AS_OF)
    assert output.figures == {
        "High Quantity Orders": 1,
        "Negative Stock": 1,
        "Sales Spikes": 1,
        "TOTAL": 3,
    }
    assert (
        anomalies.run(spark, data_dir, output_dir, day(31), z_threshold=6).figures[
            "TOTAL"
        ]
        == 1
    )
    assert all(
        df.isEmpty()
        for df in anomalies.run(spark, empty_dir, output_dir, AS_OF).datasets.values()
    )
    combined_df = spark.read.csv(f"{output_dir}/anomalies/combined_csv", header=True)
    assert rows_of(combined_df, "run_date", "anomaly_category") == [
        (day(31).date(), "Negative Stock")
    ]


@pytest.mark.parametrize(
    ("job", "step", "dataset", "rows_per_date", "options"),
    [
        (sales_report, "write_reports", "sales_report/summary", 1, {"as_of": AS_OF}),
        (forecast, "past_forecasts", "past_forecasts/detail", 7, {}),
        (anomalies, "past_scans", "past_anomalies/run_counts", 1, {}),
    ],
)
def test_resumed_backfill_processes_only_missing_dates(
    spark, data_dir, output_dir, job, step, dataset, rows_per_date, options
):
    dates = Calendar(date(2024, 1, 29), 3)
    table_path = f"{output_dir}/{dataset}"

    def run_backfill():
        return job.backfill(
            spark,
            data_dir,
            output_dir,
            dates.first,
            dates.last,
            days_per_step=2,
            **options,
        )

    with fail_on_call(job, step, 2), pytest.raises(Stopped):
        run_backfill()
    committed_files = list_data_files(table_path)
    assert committed_files
    actual_dates = [row[0] for row in rows_of(run_backfill()[dataset.split("/")[1]])]
    assert actual_dates == sorted(dates.days * rows_per_date)
    assert committed_files < list_data_files(table_path)


def test_backfill_rerun_overwrites_only_its_date_range(
    spark, data_dir, empty_dir, output_dir
):
    sales_report.run(spark, data_dir, output_dir, AS_OF)
    for source_dir in (data_dir, empty_dir):
        sales_report.backfill(
            spark, source_dir, output_dir, date(2024, 1, 1), date(2024, 1, 2), AS_OF
        )
    assert stored(spark, output_dir, "sales_report/summary", "total_revenue") == [
        (0.0,),
        (0.0,),
        (1000.0,),
    ]
    assert stored(spark, output_dir, "sales_report/raw_lines", "quantity") == [(100,)]


def test_nightly_run_forwards_settings_and_writes_email(spark, data_dir, output_dir):
    # The recipient is a placeholder. The outlier's z-score is 3.3 over 13 values and 5.3 over all 30.
    settings = {
        "threshold": 60,
        "z_threshold": 3.5,
        "lookback_days": 13,
        "recipient": "boss@example.com",
    }
    outcomes_df = nightly.run(spark, data_dir, output_dir, AS_OF, **settings)[
        "outcomes"
    ]
    counts = dict(rows_of(outcomes_df, "dataset", "row_count"))
    assert (counts["alerts"], counts["high_quantity_orders"], counts["email"]) == (
        2,
        0,
        1,
    )
    [email] = spark.read.parquet(f"{output_dir}/sales_report/email").collect()
    assert (email.report_date, email.recipient) == (
        date(2024, 1, 30),
        "boss@example.com",
    )
    assert "$1,000.00" in email.body
    assert [spark.read.parquet(path).count() for path in email.attachments] == [1, 1, 1]


def test_case_log_rejects_changed_settings(spark, data_dir, output_dir):
    run_date = AS_OF.date()
    cases = rows_of(
        case_log.run(spark, data_dir, output_dir, run_date, run_date)["cases"]
    )
    with pytest.raises(ValueError, match="other settings"):
        case_log.run(spark, data_dir, output_dir, run_date, run_date, z_threshold=2)
    assert (
        rows_of(
            case_log.run(
                spark, data_dir, output_dir, run_date, run_date, z_threshold=3
            )["cases"]
        )
        == cases
    )


def test_nightly_run_rejects_unknown_jobs(spark, data_dir, output_dir):
    with pytest.raises(ValueError, match="payroll"):
        nightly.run(spark, data_dir, output_dir, AS_OF, jobs=["payroll"])


def test_timezone_aware_order_dates_are_read_as_utc(spark, data_dir, output_dir):
    order_df = make_table_df(spark, ORDERS, [(1029, None, 0.0, None, None)])
    tz_aware_df = order_df.withColumn(
        "order_date", expr("TIMESTAMP '2024-01-30 01:00:00Z'")
    )
    tz_aware_df.write.mode("overwrite").parquet(ORDERS.path(data_dir))
    raw_lines_df = sales_report.run(spark, data_dir, output_dir, AS_OF)["raw_lines"]
    assert rows_of(raw_lines_df, "order_date") == [(datetime(2024, 1, 30, 1),)]


def test_merge_is_idempotent_with_overlapping_and_out_of_order_batches(
    spark, output_dir
):
    store = make_store(spark, make_daily_lines([4, 999]))
    table = daily_sales.DailySales(Folder(spark, output_dir), feed_start=day(1).date())
    first_row, late_row, next_day_row = (
        make_feed_row(n, OrderLine(n, 1, n, at=day(1 + n // 3))) for n in (1, 2, 3)
    )
    batches = {
        7: [late_row, next_day_row, make_feed_row(9, OrderLine(9, 1))],
        3: [first_row, late_row, late_row],
    }
    table.start(store)
    table.merge(make_table_df(spark, ORDER_FEED, batches[7]), store.products, 7)
    unaffected_files = list_data_files(
        f"{output_dir}/product_days/sale_date={day(2).date()}"
    )
    for _ in range(2):
        table.merge(make_table_df(spark, ORDER_FEED, batches[3]), store.products, 3)
        assert rows_of(table.read(), "sale_date", "line_count", "units_sold") == [
            (day(0).date(), 1, 4),
            (day(1).date(), 2, 3),
            (day(2).date(), 1, 3),
        ]
    assert (
        list_data_files(f"{output_dir}/product_days/sale_date={day(2).date()}")
        == unaffected_files
    )


def test_merge_resumes_after_mid_batch_failure(spark, tmp_path, output_dir):
    feed = [
        make_feed_row(week, OrderLine(week, 1), delay=timedelta(weeks=week))
        for week in range(3)
    ]
    data_dir = write_store(tmp_path / "data", products=[product(1)], feed=feed)
    with fail_on_call(daily_sales.sales, "product_totals", 2), pytest.raises(Stopped):
        daily_sales.run(spark, data_dir, output_dir, START.date())
    first_batch_files = list_data_files(
        f"{output_dir}/daily_sales/merged_lines/sale_date=2024-01-01/batch_id=20240101"
    )
    output = daily_sales.run(spark, data_dir, output_dir, START.date())
    assert rows_of(output["product_days"]) == [(START.date(), 1, 3, 3, 30.0)]
    assert first_batch_files and first_batch_files < list_data_files(output_dir)


def test_files_arriving_after_interrupted_merge_go_to_next_delivery(
    spark, tmp_path, output_dir
):
    data_dir = write_store(
        tmp_path / "the data",
        products=[product(1)],
        feed=[make_feed_row(1, OrderLine(1, 1))],
    )
    with fail_on_call(daily_sales.sales, "product_totals", 1), pytest.raises(Stopped):
        daily_sales.run(spark, data_dir, output_dir, START.date())
    land(data_dir, ORDER_FEED, [make_feed_row(2, OrderLine(2, 1, 5))])
    assert rows_of(
        daily_sales.run(spark, data_dir, output_dir, START.date())["product_days"],
        "units_sold",
    ) == [(6,)]
    assert stored(spark, output_dir, "daily_sales/_manifest/files", "delivery") == [
        (1,),
        (2,),
    ]


def test_incremental_merge_rewrites_only_partitions_with_new_lines(
    spark, tmp_path, output_dir
):
    feed = [make_feed_row(i, OrderLine(i, 1, at=day(i))) for i in (1, 2, 3)]
    data_dir = write_store(tmp_path / "data", make_daily_lines([4]), feed=feed)
    table_path = f"{output_dir}/daily_sales/product_days"

    def merge_and_list_changed_partitions():
        files_before = list_data_files(table_path)
        daily_sales.run(spark, data_dir, output_dir, day(1).date())
        return sorted(
            {file.parent.name for file in files_before ^ list_data_files(table_path)}
        )

    assert len(merge_and_list_changed_partitions()) == 4
    assert merge_and_list_changed_partitions() == []
    land(
        data_dir,
        ORDER_FEED,
        [
            *feed,
            make_feed_row(9, OrderLine(9, 1, 5, at=day(2)), delay=timedelta(days=2)),
        ],
    )
    assert merge_and_list_changed_partitions() == ["sale_date=2024-01-03"]
    assert rows_of(spark.read.parquet(table_path), "units_sold") == [
        (1,),
        (1,),
        (4,),
        (6,),
    ]
    with pytest.raises(ValueError, match="2024-01-02"):
        daily_sales.run(spark, data_dir, output_dir, day(2).date())


def test_baselines_update_incrementally_from_stored_state(spark, tmp_path, output_dir):
    lines = make_daily_lines([1, 2, 6, 4, 8]) + make_daily_lines([5], product=2)
    initial_dir = write_store(tmp_path / "early", lines)
    incremental_dir = write_store(
        tmp_path / "new", [line for line in lines if line.at >= datetime(2024, 1, 4)]
    )
    start_date = date(2024, 1, 3)
    end_date = date(2024, 1, 5)
    baselines.run(
        spark, initial_dir, output_dir, start_date, start_date, lookback_days=3
    )
    baselines_df = baselines.run(
        spark, incremental_dir, output_dir, start_date, end_date, lookback_days=3
    )["baselines"]
    assert rows_of(baselines_df) == [
        (start_date, 1, 3, 3.0, 7**0.5),
        (start_date, 2, 1, 5.0, None),
        (date(2024, 1, 4), 1, 3, 4.0, 2.0),
        (end_date, 1, 3, 6.0, 2.0),
    ]
    committed_files = list_data_files(output_dir)
    baselines.run(
        spark, incremental_dir, output_dir, end_date, end_date, lookback_days=3
    )
    assert list_data_files(output_dir) == committed_files
