"""Small-file compaction for the feed line table, where each delivery adds a file per affected sale date."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tallyshelf.defaults import REPORT_DELAY, TARGET_FILE_BYTES
from tallyshelf.functions.money import to_amount
from tallyshelf.jobs.output import JobOutput, report_job_output
from tallyshelf.operators import feed
from tallyshelf.periods import DAY, start_of_day
from tallyshelf.sinks.files import Folder
from tallyshelf.sinks.ledger import create_full_line_ledger
from tallyshelf.sources.tables import ORDER_FEED
from tallyshelf.store import read_catalog, with_revenue

_REPORT_SCHEMA = """sale_date date, is_closed boolean, files_before bigint, files_after bigint, files_on_disk bigint,
    superseded_files array<string>"""


def run(
    spark: SparkSession,
    table_dir: str,
    output_dir: str,
    as_of: datetime,
    target_bytes: int = TARGET_FILE_BYTES,
) -> JobOutput:
    """Compact small files in the closed sale date partitions of the feed line table.

    A partition closes at its report deadline. Open and already compacted partitions are skipped, so a
    rerun only processes those that received late data or that an interrupted run did not finish. The
    `compaction` report lists each partition's file count before and after, and its `superseded_files`.
    These are no longer read, but count toward `files_on_disk` until the table owner deletes them.
    """
    ledger = create_full_line_ledger(Folder(spark, table_dir))
    files_before = [ledger.stored.files(day) for day in ledger.stored.dates()]
    closed_partitions = {
        files.day: files
        for files in files_before
        if start_of_day(files.day) + DAY + REPORT_DELAY <= as_of
    }
    compacted_days = ledger.compact(list(closed_partitions.values()), target_bytes)
    files_after = [
        ledger.stored.files(files.day) if files.day in compacted_days else files
        for files in files_before
    ]
    report_rows = [
        (
            old.day,
            old.day in closed_partitions,
            old.count,
            new.count,
            new.count + len(superseded),
            superseded,
        )
        for old, new, superseded in zip(
            files_before, files_after, map(ledger.stored.superseded, files_after)
        )
    ]
    report_df = (Folder(spark, output_dir) / "compaction").write(
        spark.createDataFrame(report_rows, _REPORT_SCHEMA).coalesce(1)
    )
    return report_job_output(
        "compaction",
        {"compaction": report_df},
        {"days": len(report_rows), "compacted_days": len(compacted_days)},
    )


def ingest_landed_feed(spark: SparkSession, data_dir: str, table_dir: str) -> None:
    """Ingest the deduplicated valid feed lines in a single pass, with one batch per arrival date."""
    valid_lines_df = feed.filter_valid_lines(
        ORDER_FEED.read(spark, data_dir), read_catalog(spark, data_dir)
    )
    create_full_line_ledger(Folder(spark, table_dir)).store_history(
        valid_lines_df.withColumn("line_total", to_amount("revenue_ticks")),
        col("received_at").cast("date"),
    )


def summarize_stored_days(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the line count, number of distinct arrival dates and revenue for each stored sale date."""
    return (
        with_revenue(create_full_line_ledger(Folder(spark, table_dir)).read())
        .groupBy("sale_date")
        .agg(
            count("*").alias("line_count"),
            count_distinct(col("received_at").cast("date"))
            .cast("int")
            .alias("delivery_days"),
            to_amount(F.sum("revenue_ticks")).alias("revenue"),
        )
    )
