import csv
from datetime import date, datetime
from itertools import product
from pathlib import Path
from unittest import mock

import pytest

from tallyshelf.session import run_concurrently
from tallyshelf.sinks.dated import DatePartitionedCsv, DatePartitionedTable
from tallyshelf.sinks.files import Folder
from tallyshelf.sinks.journal import RunJournal
from tallyshelf.sinks.ledger import Ledger
from tallyshelf.sinks.snapshot import SnapshotTable
from tallyshelf.sinks.staging import create_scratch_folder, scratch_scope, stage
from tallyshelf.sinks.totals import DailyTotals
from tests.building import rows_of, make_df

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day_of_month) for day_of_month in (1, 2, 3))
SCHEMA = "day date, line_id bigint"


@pytest.fixture
def folder(spark, output_dir):
    return Folder(spark, output_dir)


@pytest.mark.parametrize("kind", [DatePartitionedTable, DatePartitionedCsv])
@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_replace_overwrites_target_partitions_even_with_empty_input(
    spark, folder, settings, kind, session_mode
):
    settings({"spark.sql.sources.partitionOverwriteMode": session_mode})
    table = kind(folder, "day")
    table.replace(
        make_df(spark, SCHEMA, [(MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 3)]),
        [MONDAY, TUESDAY, WEDNESDAY],
    )
    table.replace(make_df(spark, SCHEMA, [(MONDAY, 4)]), [MONDAY, TUESDAY])
    assert rows_of(table.read(SCHEMA)) == [(MONDAY, 4), (WEDNESDAY, 3)]
    table.replace(make_df(spark, SCHEMA, []), [MONDAY])
    assert rows_of(table.read(SCHEMA)) == [(WEDNESDAY, 3)]
    assert rows_of(table.read(SCHEMA, [MONDAY, date(2030, 1, 1)])) == []


def test_csv_round_trips_values_and_parses_with_standard_reader(spark, folder):
    # Synthetic text: every short combination of the characters that CSV writers and readers often mishandle.
    special_chars = ['"', ",", "\\", "\n", "\r", " ", "a"]
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in product(special_chars, repeat=length)
    ]
    texts += [None, "NULL", "null", "007", "#1", "\ufeffcrème 🍮", "\t", "a\0b", "\0"]
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 123456)
    rows = [
        (index, text, 0.1 + 0.2, timestamp, text) for index, text in enumerate(texts)
    ] + [(None,) * 5]
    input_df = make_df(
        spark, "n bigint, text string, x double, at timestamp_ntz, last string", rows
    )
    assert rows_of(
        DatePartitionedCsv(folder, "day").publish_date(input_df, MONDAY)
    ) == rows_of(input_df)

    records = []
    for path in Path(folder.path).rglob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    assert {record["n"]: record["text"] for record in records} == {
        "": "",
        **{str(index): text or "" for index, text in enumerate(texts)},
    }


def test_empty_csv_includes_header(spark, folder):
    DatePartitionedCsv(folder, "run").publish_date(make_df(spark, SCHEMA, []), MONDAY)
    assert [path.read_text() for path in Path(folder.path).rglob("*.csv")] == [
        "day,line_id\n"
    ]


def test_ledger_deduplicates_rows_regardless_of_batch_order(spark, folder):
    ledger = Ledger(DatePartitionedTable(folder, "day"), SCHEMA)
    batches = {
        5: [(MONDAY, 1), (MONDAY, 1), (TUESDAY, 2)],
        2: [(MONDAY, 1), (WEDNESDAY, 3)],
        9: [],
    }
    dates = [
        ledger.append(make_df(spark, SCHEMA, batches[batch_id]), batch_id)
        for batch_id in (9, 5, 2, 5, 9)
    ]
    assert dates == [[], [MONDAY, TUESDAY], [WEDNESDAY], [MONDAY, TUESDAY], []]
    assert rows_of(ledger.read()) == [
        (MONDAY, 1, 5),
        (TUESDAY, 2, 5),
        (WEDNESDAY, 3, 2),
    ]


def test_totals_count_replayed_batch_once_even_if_rows_differ(spark, folder):
    totals = DailyTotals(folder, ["units"])

    def add_batch(batch_id, days, *rows):
        totals.add(
            make_df(spark, "sale_date date, product_id bigint, units bigint", rows),
            days,
            batch_id,
        )
        return rows_of(totals.read())

    add_batch(0, [MONDAY], (MONDAY, 1, 2), (MONDAY, 1, 3))
    assert add_batch(1, [MONDAY, TUESDAY], (MONDAY, 1, 10), (TUESDAY, 2, 1)) == [
        (MONDAY, 1, 15),
        (TUESDAY, 2, 1),
    ]
    assert (
        add_batch(1, [MONDAY, TUESDAY], (MONDAY, 1, 20))
        == add_batch(2, [])
        == [(MONDAY, 1, 25)]
    )
    assert add_batch(3, [MONDAY], (MONDAY, 1, -25)) == [(MONDAY, 1, 0)]


def test_scratch_scope_deletes_only_data_staged_within_it(spark):
    outer_df = stage(spark.range(1))
    with scratch_scope():
        [inner_folder] = run_concurrently(spark, lambda: create_scratch_folder(spark))
        assert inner_folder.exists()
    assert not inner_folder.exists() and outer_df.count() == 1


def test_snapshot_is_unchanged_after_failed_write(spark, folder):
    table = SnapshotTable(folder, "id bigint")
    assert table.read().isEmpty()
    for batch_id in range(3):
        table.replace(table.read().union(spark.range(1)), batch_id)
    with pytest.raises(Exception, match="lost"):
        table.replace(spark.range(1).where("raise_error('lost') IS NULL"), 3)
    assert table.read().count() == 3
    assert table.includes(2) and not table.includes(3)
    with pytest.raises(RuntimeError, match="checkpoint"):
        table.includes(0)


def test_journal_resumes_open_attempt_and_resets_after_close(folder):
    RunJournal(folder).finish("first")
    assert RunJournal(folder).is_finished("first")
    RunJournal(folder).close()
    assert not RunJournal(folder).is_finished("first")


def test_stage_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(
        "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
    )
    checkpoint_location = Folder(spark, checkpoint_dir).location()
    files = stage(spark.range(3)).inputFiles()
    assert files and all(
        Folder(spark, file).location().startswith(checkpoint_location) for file in files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(session)
