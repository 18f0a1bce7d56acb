"""Tests that all datasets of a run are committed atomically."""

from pathlib import Path

import pytest

from tallyshelf.jobs import anomalies, forecast, sales_report
from tallyshelf.sinks.commits import CommitConflict, CommitLog
from tallyshelf.sinks.dated import DatePartitionedTable
from tallyshelf.sinks.files import Folder
from tallyshelf.sinks.metering import ObservedRows
from tallyshelf.sinks.staging import IterativeStaging, scratch_scope, stage
from tests.building import (
    Stopped,
    make_daily_lines,
    day,
    list_data_files,
    count_spark_jobs,
    product,
    rows_of,
    fail_on_call,
    write_store,
)

AS_OF = day(30)


@pytest.fixture
def log(spark, output_dir):
    return CommitLog(Folder(spark, output_dir))


def commit_texts(log, **texts):
    with log.transaction() as txn:
        txn.notes["last"] = sorted(texts)
        for name, text in texts.items():
            folder = txn.instead_of(log.root / name)
            if text:
                folder.write_text("text", text)


def read_texts(folder):
    return {
        path.parent.name: path.read_text()
        for path in Path(folder.path).glob("[!_]*/text")
    }


def test_commit_replaces_clears_and_adds_folders_and_archives_old_contents(log):
    commit_texts(log, a="old", b="old", c="old")
    commit_texts(log, a="new", b=None, d="new")
    assert read_texts(log.root) == {"a": "new", "c": "old", "d": "new"}
    assert read_texts(log.root / "_replaced" / "commit=2") == {"a": "old", "b": "old"}
    assert (log.version(), log.notes(1), log.notes()) == (
        2,
        {"last": ["a", "b", "c"]},
        {"last": ["a", "b", "d"]},
    )


@pytest.mark.parametrize("rename", range(1, 7))
def test_crash_at_any_rename_recovers_to_old_or_new_state(log, rename):
    commit_texts(log, a="old", b="old", c="old")
    with fail_on_call(Folder, "move_to", rename), pytest.raises(Stopped):
        commit_texts(log, a="new", b=None, c="new")
    assert log.version() == 1
    # The first rename publishes the commit record.
    expected = (
        (1, dict.fromkeys("abc", "old"))
        if rename == 1
        else (2, dict.fromkeys("ac", "new"))
    )
    assert (log.recover(), read_texts(log.root)) == expected


def test_slower_concurrent_transaction_raises_commit_conflict(log):
    with pytest.raises(CommitConflict), log.transaction() as txn:
        txn.instead_of(log.root / "a").write_text("text", "slow")
        commit_texts(log, a="fast")
    assert read_texts(log.root) == {"a": "fast"}


def test_empty_transaction_does_not_increment_version(log):
    for version in range(1, 12):
        commit_texts(log, a=str(version))
        with log.transaction():
            pass
        assert log.version() == version


def test_transaction_rejects_folders_outside_root(spark, log, tmp_path):
    with pytest.raises(ValueError, match="below"), log.transaction() as txn:
        txn.instead_of(Folder(spark, str(tmp_path / "elsewhere")))


@pytest.mark.parametrize(
    ("job", "datasets"), [(sales_report, 3), (forecast, 2), (anomalies, 4)]
)
def test_rerun_failing_on_last_dataset_preserves_previous_output(
    spark, tmp_path, output_dir, job, datasets
):
    first_dir = write_store(
        tmp_path / "first", make_daily_lines([1] * 29 + [100]), [product(1, stock=-1)]
    )
    second_dir = write_store(tmp_path / "second", make_daily_lines([2] * 30))
    first_outputs = job.run(spark, first_dir, output_dir, AS_OF).datasets
    rows = {name: rows_of(df) for name, df in first_outputs.items()}
    files = list_data_files(output_dir)
    assert all(rows.values())

    with fail_on_call(DatePartitionedTable, "replace", datasets), pytest.raises(
        Stopped
    ):
        job.run(spark, second_dir, output_dir, AS_OF)
    assert list_data_files(output_dir) == files
    assert {name: rows_of(df) for name, df in first_outputs.items()} == rows
    second_outputs = job.run(spark, second_dir, output_dir, AS_OF).datasets
    assert all(rows_of(second_outputs[name]) != rows[name] for name in rows)


@pytest.mark.parametrize("job", [forecast, anomalies])
def test_metrics_trigger_no_spark_jobs_after_writes(
    spark, tmp_path, output_dir, monkeypatch, job
):
    data_dir = write_store(tmp_path / "data", make_daily_lines([1] * 29 + [100]))
    original_publish = CommitLog._put_in_place
    sc = spark.sparkContext

    def run_with_job_group_set_at_commit():
        job_group = sc.getLocalProperty("spark.jobGroup.id")

        def restore_job_group_and_publish(*args):
            sc.setLocalProperty("spark.jobGroup.id", job_group)
            original_publish(*args)

        sc.setLocalProperty("spark.jobGroup.id", None)
        monkeypatch.setattr(CommitLog, "_put_in_place", restore_job_group_and_publish)
        assert any(job.run(spark, data_dir, output_dir, AS_OF).figures.values())

    assert count_spark_jobs(spark, run_with_job_group_set_at_commit) == 0


@pytest.mark.parametrize("condition", ["id < 4", "id < 0", "false"])
def test_observed_rows_are_counted_during_write(spark, condition):
    df = spark.range(9).where(condition).join(spark.range(9).distinct(), "id")
    observed = ObservedRows(df)
    assert stage(observed.rows).count() == observed["count"] == df.count()


def test_iterative_staging_retains_only_latest_table(spark):
    def exists_on_disk(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    with scratch_scope():
        staging = IterativeStaging()
        first_df = staging.stage(spark.range(3))
        second_df = staging.stage(first_df.where("id > 0"))
        assert (exists_on_disk(first_df), rows_of(second_df)) == (False, [(1,), (2,)])
    assert not exists_on_disk(second_df)
