import shutil
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pytest

from tallyshelf.jobs import compaction
from tallyshelf.plans.tables import stored_lines_compaction_job
from tallyshelf.sinks.files import Folder
from tallyshelf.sinks.ledger import create_full_line_ledger
from tallyshelf.sinks.packing import CompactedTable
from tallyshelf.sources.tables import ORDER_FEED
from tallyshelf.streaming.sales import FeedIngest
from tests.building import (
    OrderLine,
    Stopped,
    day,
    make_feed_row,
    list_data_files,
    make_table_df,
    rows_of,
    fail_on_call,
    write_store,
)

FIRST_DATE = date(2024, 1, 1)
SECOND_DEADLINE = datetime(2024, 1, 3, 23)
# Three sale dates, each with lines that arrive zero, one and two days late.
FEED = [
    make_feed_row(
        10 * sale_day + delay,
        OrderLine(sale_day, 1, delay + 1, 2.5, day(sale_day)),
        timedelta(days=delay),
    )
    for sale_day in range(3)
    for delay in range(3)
]


@pytest.fixture
def ingest(spark, tmp_path, output_dir):
    stream = FeedIngest(
        spark,
        write_store(tmp_path / "data", [OrderLine(1, 1)], feed=[*FEED, FEED[0]]),
        output_dir,
    )
    compaction.ingest_landed_feed(
        spark, stream.data_dir, stream.accepted.table.folder.path
    )
    return stream


def compact(ingest, as_of=SECOND_DEADLINE, **options):
    table_dir = ingest.accepted.table.folder.path
    return compaction.run(ingest.spark, table_dir, ingest.output_dir, as_of, **options)[
        "compaction"
    ]


def get_file_counts(report_df):
    return [
        row[1:]
        for row in rows_of(report_df, "sale_date", "files_before", "files_after")
    ]


def make_late_feed_row(line_id):
    return make_feed_row(line_id, OrderLine(0, 1, at=day(0)), timedelta(days=9))


def test_partition_is_compacted_only_once_at_or_after_its_deadline(ingest):
    expected = rows_of(ingest.accepted.read())
    assert get_file_counts(
        compact(ingest, SECOND_DEADLINE - timedelta(microseconds=1))
    ) == [(3, 1), (3, 3), (3, 3)]
    assert get_file_counts(compact(ingest)) == [(1, 1), (3, 1), (3, 3)]
    files = list_data_files(ingest.accepted.table.folder.path)
    assert get_file_counts(compact(ingest)) == [(1, 1), (1, 1), (3, 3)]
    assert list_data_files(ingest.accepted.table.folder.path) == files
    assert rows_of(ingest.accepted.read()) == expected and len(expected) == 9


def test_stream_can_append_to_compacted_partition_and_replay_compacted_batch(
    spark, ingest
):
    compact(ingest)
    ingest.apply(make_table_df(spark, ORDER_FEED, [FEED[0], make_late_feed_row(7)]), 0)
    assert get_file_counts(compact(ingest)) == [(2, 1), (1, 1), (3, 3)]
    assert rows_of(ingest.accepted.read([FIRST_DATE]), "line_id") == [
        (0,),
        (1,),
        (2,),
        (7,),
    ]
    ingest.apply(
        make_table_df(
            spark, ORDER_FEED, [make_late_feed_row(7), make_late_feed_row(8)]
        ),
        0,
    )
    assert rows_of(ingest.accepted.read([FIRST_DATE]), "line_id") == [
        (0,),
        (1,),
        (2,),
        (7,),
        (8,),
    ]


def test_interrupted_compaction_resumes_without_data_loss_or_duplicates(ingest):
    expected = rows_of(ingest.accepted.read())
    with fail_on_call(Folder, "write_text", 2), pytest.raises(Stopped):
        compact(ingest)
    assert rows_of(ingest.accepted.read()) == expected
    assert get_file_counts(compact(ingest)) == [(1, 1), (3, 1), (3, 3)]
    assert rows_of(ingest.accepted.read()) == expected


def test_rejects_compacted_copy_that_differs_from_source(ingest):
    expected = rows_of(ingest.accepted.read())
    original_write = CompactedTable._write

    # Inject a synthetic fault: the copy has the same row count but different customer names.
    def write_corrupted(table, df, *args):
        original_write(table, df.replace("Ann Example", "Bo Example"), *args)

    with mock.patch.object(CompactedTable, "_write", write_corrupted), pytest.raises(
        RuntimeError, match="differs"
    ):
        compact(ingest)
    assert rows_of(ingest.accepted.read()) == expected


def test_table_is_complete_without_superseded_files(spark, ingest, tmp_path):
    expected = rows_of(ingest.accepted.read())
    report_df = compact(
        ingest,
        target_bytes=sum(ingest.accepted.stored.files(FIRST_DATE).loose.values())
        * 2
        // 3,
    )
    assert all(
        1 <= files_after <= 2 for _, files_after in get_file_counts(report_df)[:2]
    )
    superseded = {
        Path(path.removeprefix("file:"))
        for row in report_df.collect()
        for path in row.superseded_files
    }
    assert len(superseded) == 6 and all(path.exists() for path in superseded)

    def ignore_superseded(folder, names):
        return [name for name in names if Path(folder, name) in superseded]

    copy_dir = shutil.copytree(
        ingest.accepted.table.folder.path, tmp_path / "copy", ignore=ignore_superseded
    )
    assert (
        rows_of(create_full_line_ledger(Folder(spark, str(copy_dir))).read())
        == expected
    )
    with pytest.raises(Exception, match="CONFLICTING_PARTITION_COLUMN_NAMES"):
        spark.read.parquet(str(copy_dir))


def test_report_counts_files_remaining_on_disk(ingest):
    assert rows_of(compact(ingest), "files_after", "files_on_disk") == [
        (1, 4),
        (1, 4),
        (3, 3),
    ]
    assert len(list_data_files(ingest.accepted.table.folder.path)) == 11


def test_compaction_preserves_sample_feed_aggregates(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    expected = duckdb.sql(f"""
        SELECT order_date::DATE AS sale_date, sale_date <= DATE '2025-06-29', count(*),
               count(DISTINCT received_at::DATE), sum(quantity * unit_price::DECIMAL(19, 4))::DOUBLE
        FROM (SELECT DISTINCT * FROM '{data_dir}/order_line_feed.parquet')
        WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND quantity * unit_price IS NOT NULL
          AND product_id IN (SELECT id FROM '{data_dir}/products.parquet')
        GROUP BY 1 ORDER BY 1""").fetchall()
    report_rows = sorted(stored_lines_compaction_job(spark, data_dir).collect())
    assert [row[:5] for row in report_rows] == expected
    assert all(row.files_before >= row.delivery_days for row in report_rows)
    assert all(
        row.files_after == (1 if row.is_closed else row.files_before)
        for row in report_rows
    )


def test_empty_feed_produces_empty_report(spark, empty_dir):
    assert stored_lines_compaction_job(spark, empty_dir).isEmpty()
