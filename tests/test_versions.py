"""Test time travel: committed table versions stay readable and unchanged whether later commits succeed or fail."""

from datetime import date
from random import Random
from unittest import mock

import pytest

from tallyshelf.jobs import anomalies, sales_report
from tallyshelf.sinks.commits import CommitLog
from tallyshelf.sinks.dated import DatePartitionedCsv, DatePartitionedTable
from tallyshelf.sinks.files import Folder
from tallyshelf.sinks.versions import TableVersion, VersionExpired
from tests.building import (
    Stopped,
    make_daily_lines,
    day,
    product,
    rows_of,
    fail_on_call,
    write_store,
)

SCHEMA = "units int, day date"


@pytest.fixture
def root(spark, output_dir):
    return Folder(spark, output_dir)


def table(root):
    return DatePartitionedCsv(root / "units", "day")


def january(number):
    return date(2024, 1, number)


def commit_units(root, units_by_day):
    with CommitLog(root).transaction() as transaction:
        staged_table = transaction.dates_of(
            table(root), list(map(january, units_by_day))
        )
        for number, units in units_by_day.items():
            if units:
                staged_table.partition(january(number)).write_text(
                    "rows.csv", "\n".join(map(str, ["units", *units]))
                )


def read(root, number=None, days=None):
    return rows_of(TableVersion.of(root, number).read(table(root), SCHEMA, days))


def as_rows(units_by_day):
    return sorted(
        (value, january(number))
        for number, units in units_by_day.items()
        for value in units
    )


def test_each_version_matches_replayed_commit_history(root):
    rng, states = Random(5), [{}]
    for _ in range(6):
        updates = {
            number: rng.choices(range(4), k=rng.randrange(3))
            for number in rng.sample(range(1, 5), 2)
        }
        commit_units(root, updates)
        states.append(states[-1] | updates)
    assert [read(root, version) for version in range(7)] == list(map(as_rows, states))
    assert read(root, 3, [january(2), january(9)]) == as_rows({2: states[3].get(2, [])})


@pytest.mark.parametrize("rename", range(1, 6))
def test_commit_failing_at_any_rename_is_not_visible(root, rename):
    initial_units = {1: [1], 2: [2], 4: [4]}
    commit_units(root, initial_units)
    with fail_on_call(Folder, "move_to", rename), pytest.raises(Stopped):
        commit_units(root, {3: [30], 1: [10], 2: []})
    assert read(root) == as_rows(initial_units)


def test_read_is_isolated_from_commit_during_file_listing(root):
    commit_units(root, {1: [1]})
    pending_commits = [{1: [10]}]
    original_read_folders = DatePartitionedTable.read_folders

    def commit_and_read(*args):
        if pending_commits:
            commit_units(root, pending_commits.pop())
        return original_read_folders(*args)

    with mock.patch.object(DatePartitionedTable, "read_folders", commit_and_read):
        assert read(root) == as_rows({1: [1]})


def test_reading_unknown_or_expired_version_raises(root):
    commit_units(root, {1: [1], 2: [2]})
    with mock.patch.object(CommitLog, "replaced_by", lambda *_: root / "_archive"):
        commit_units(root, {1: [10]})
    with pytest.raises(VersionExpired):
        read(root, 1)
    with pytest.raises(ValueError, match="0 to 2"):
        read(root, 3)
    assert read(root, 1, [january(2)]) == as_rows({2: [2]})


def test_changes_since_counts_duplicates_and_reads_only_modified_partitions(root):
    commit_units(root, {1: [1, 1, 1, 2], 2: [5], 3: [7]})
    commit_units(root, {1: [1, 2, 3], 2: []})
    changes_df = TableVersion.of(root).changes_since(
        TableVersion.of(root, 1), table(root), SCHEMA
    )
    assert rows_of(changes_df) == [
        (1, january(1), -2),
        (3, january(1), 1),
        (5, january(2), -1),
    ]
    assert table(root).dates_in(changes_df.inputFiles()) == [january(1), january(2)]
    assert (
        TableVersion.of(root)
        .changes_since(TableVersion.of(root), table(root), SCHEMA)
        .isEmpty()
    )


def test_report_datasets_stay_consistent_after_partial_commit(
    spark, tmp_path, output_dir
):
    first_dir, second_dir = (
        write_store(tmp_path / str(units), make_daily_lines([units] * 2))
        for units in (1, 2)
    )
    expected = {
        name: rows_of(df)
        for name, df in sales_report.run(
            spark, first_dir, output_dir, day(2)
        ).datasets.items()
    }
    with fail_on_call(Folder, "move_to", 5), pytest.raises(Stopped):
        sales_report.run(spark, second_dir, output_dir, day(2))
    assert all(expected.values())
    assert {
        name: rows_of(df)
        for name, df in sales_report.read(spark, output_dir).datasets.items()
    } == expected


def test_read_changes_returns_added_and_removed_anomalies_after_rerun(
    spark, tmp_path, output_dir
):
    first_dir = write_store(tmp_path / "first", make_daily_lines([1] * 29 + [100]))
    second_dir = write_store(
        tmp_path / "second", make_daily_lines([1] * 30), [product(1, stock=-1)]
    )
    for data_dir in (first_dir, second_dir):
        anomalies.run(spark, data_dir, output_dir, day(30))
    assert rows_of(
        anomalies.read_changes(spark, output_dir, since=1), "anomaly_category", "change"
    ) == [
        ("High Quantity Orders", -1),
        ("Negative Stock", 1),
        ("Sales Spikes", -1),
    ]
