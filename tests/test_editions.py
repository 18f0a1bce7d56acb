from datetime import date, datetime, timedelta

import pytest

from tallyshelf.jobs import editions, sales_report
from tallyshelf.sinks.files import Folder
from tallyshelf.sources.tables import ORDER_FEED, PRODUCTS
from tests.building import (
    OrderLine,
    Stopped,
    day,
    make_feed_row,
    list_data_files,
    land,
    product,
    rows_of,
    fail_on_call,
    write_store,
)

FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 2)
LINES = [OrderLine(1, 1, 2), OrderLine(2, 2, 1, at=day(1)), OrderLine(3, 2, 5)]
# The first day's last order line arrives late, on 4 January.
FEED = [
    make_feed_row(1, LINES[0]),
    make_feed_row(2, LINES[1]),
    make_feed_row(3, LINES[2], timedelta(days=3)),
]


def nightly_cutoff(run_day):
    return datetime(2024, 1, run_day, 23)


@pytest.fixture
def data_dir(tmp_path):
    return write_store(tmp_path / "data", LINES, feed=FEED)


@pytest.fixture
def issued(spark, output_dir):
    return editions.ReportEditions(Folder(spark, output_dir) / editions.FOLDER)


@pytest.fixture
def issue(spark, data_dir, output_dir):
    return lambda run_day: editions.run(
        spark, data_dir, output_dir, nightly_cutoff(run_day)
    ).figures["editions_issued"]


def collect_revenues(summary_df):
    return rows_of(summary_df, "report_date", "edition", "total_revenue")


def test_late_arriving_line_creates_new_edition_and_retains_previous(
    spark, data_dir, output_dir, issue, issued
):
    assert issue(3) == 2
    files_before = list_data_files(output_dir)
    assert issue(4) == 1
    assert files_before < list_data_files(output_dir)
    assert collect_revenues(issued.read("summary")) == [
        (FIRST, 2, 70.0),
        (SECOND, 1, 10.0),
    ]
    assert collect_revenues(issued.read("summary", at=nightly_cutoff(3))) == [
        (FIRST, 1, 20.0),
        (SECOND, 1, 10.0),
    ]
    assert issued.read("raw_lines", at=nightly_cutoff(2)).isEmpty()
    line_history = rows_of(
        issued.history("raw_lines"), "line_id", "edition", "is_current"
    )
    assert line_history == [(1, 1, False), (1, 2, True), (2, 1, True), (3, 2, True)]

    for dataset, df in sales_report.run(
        spark, data_dir, output_dir, nightly_cutoff(4), FIRST
    ).datasets.items():
        assert rows_of(issued.read(dataset, days=[FIRST]), *df.columns) == rows_of(df)


def test_new_product_creates_edition_but_reruns_older_runs_and_redeliveries_do_not(
    data_dir, issue, issued
):
    assert (issue(4), issue(4), issue(3)) == (2, 0, 0)
    land(data_dir, ORDER_FEED, [*FEED, make_feed_row(4, OrderLine(4, 9))])
    assert issue(5) == 0
    land(data_dir, PRODUCTS, [product(9)])
    assert issue(6) == 1
    assert collect_revenues(issued.history("summary")) == [
        (FIRST, 1, 70.0),
        (FIRST, 2, 80.0),
        (SECOND, 1, 10.0),
    ]


@pytest.mark.parametrize("rename", [1, 3])
def test_interrupted_run_publishes_no_editions_and_retry_creates_no_duplicates(
    issue, issued, rename
):
    issue(2)
    with fail_on_call(Folder, "move_to", rename), pytest.raises(Stopped):
        issue(4)
    for dataset in sales_report.SCHEMAS:
        assert rows_of(issued.read(dataset), "report_date", "edition") == [(FIRST, 1)]
    issue(4)
    assert collect_revenues(issued.history("summary")) == [
        (FIRST, 1, 20.0),
        (FIRST, 2, 70.0),
        (SECOND, 1, 10.0),
    ]
