"""Tests for the file manifest a stream uses to detect that it has drained its backlog."""

import os
from pathlib import Path
from unittest import mock

import pytest

from tallyshelf.sinks.files import Folder
from tallyshelf.sources.landing import LandingZone
from tallyshelf.sources.tables import ORDER_FEED, with_source_file
from tallyshelf.streaming.backlog import FILES_PER_PAGE, Backlog
from tests.building import (
    OrderLine,
    make_feed_row,
    count_spark_jobs,
    land,
    rows_scanned,
)


class ManualFeed:
    """A landing folder that lets tests build micro-batches for a backlog by file index."""

    def __init__(self, spark, root):
        self.spark = spark
        self.data_dir = str(root / "data")
        self.files = []
        self.folder = Folder(spark, str(root / "stream"))

    def land(self, *row_counts):
        for count in row_counts:
            land(self.data_dir, ORDER_FEED, [make_feed_row(1, OrderLine(1, 1))] * count)
        self.files = sorted(Path(ORDER_FEED.path(self.data_dir)).glob("part-*"))

    def start(self, are_limited=True):
        return Backlog(ORDER_FEED, self.data_dir, self.folder, are_limited)

    def batch(self, *file_indices):
        paths = [str(self.files[index]) for index in file_indices]
        return with_source_file(
            self.spark.read.schema(ORDER_FEED.schema).parquet(*paths)
        )


@pytest.fixture
def feed(spark, tmp_path):
    return ManualFeed(spark, tmp_path)


def test_backlog_drains_at_last_non_empty_file_and_later_files_start_new_backlog(feed):
    feed.land(1, 0, 2, 0)
    backlog = feed.start()
    feed.land(1, 1, 1)
    drained = [
        backlog.ends_with(feed.batch(batch_id), batch_id) for batch_id in range(7)
    ]
    assert drained == [False, False, True, True, False, False, True]


def test_restart_counts_replayed_batch_once_and_waits_for_backdated_file(feed):
    feed.land(1, 1, 1)
    assert not feed.start().ends_with(feed.batch(0, 1), 0)
    feed.land(1)
    os.utime(feed.files[3], (1, 1))
    backlog = feed.start()
    drained = [
        backlog.ends_with(feed.batch(*files), batch_id)
        for batch_id, files in enumerate([(0, 1), (3,), (2,)])
    ]
    assert drained == [False, False, True]


def test_unread_file_blocks_only_its_own_backlog(feed):
    feed.land(1, 1)
    backlog = feed.start()
    feed.land(1)
    assert [
        backlog.ends_with(feed.batch(file), batch_id)
        for batch_id, file in enumerate([0, 2])
    ] == [False, True]


def test_unlimited_batches_drain_backlog_without_listing_unless_replayed(feed):
    feed.land(1, 1)
    backlog = feed.start(are_limited=False)
    feed.land(1, 1)
    with mock.patch.object(LandingZone, "files", side_effect=AssertionError):
        drained = [
            backlog.ends_with(feed.batch(*files), batch_id)
            for batch_id, files in enumerate([(0,), (1, 2), (3,)])
        ]
    assert drained == [False, True, True]


def test_batch_cost_is_independent_of_landed_file_count(spark, tmp_path):
    def measure_batch_cost(file_count):
        feed = ManualFeed(spark, tmp_path / str(file_count))
        pending_dfs = []
        original_waiting = Backlog.waiting
        feed.land(*[1] * file_count)
        backlog = feed.start()
        backlog.ends_with(feed.batch(*range(file_count // 20)), 0)

        def waiting_spy(*args):
            pending_dfs.append(original_waiting(*args))
            return original_waiting(*args)

        batch_df = feed.batch(file_count // 2 + 1)
        with mock.patch.object(LandingZone, "files") as files_mock, mock.patch.object(
            Backlog, "waiting", waiting_spy
        ):
            job_count = count_spark_jobs(spark, lambda: backlog.ends_with(batch_df, 1))
        rows_written = spark.read.parquet(
            f"{feed.folder.path}/_manifest/read/batch_id=1"
        ).count()
        return (
            files_mock.call_count,
            rows_written,
            sum(map(rows_scanned, pending_dfs)),
            job_count,
        )

    small_feed_cost = measure_batch_cost(FILES_PER_PAGE)
    large_feed_cost = measure_batch_cost(6 * FILES_PER_PAGE)
    assert small_feed_cost == large_feed_cost
    assert large_feed_cost[:3] == (0, 1, FILES_PER_PAGE)
