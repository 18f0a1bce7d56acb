"""Versioned sales reports from the live feed. Late-arriving lines produce a new, immutable edition."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, xxhash64

from tallyshelf.functions.dates import moment
from tallyshelf.functions.exact import to_wide_decimal
from tallyshelf.jobs import sales_report
from tallyshelf.jobs.output import JobOutput, report_job_output
from tallyshelf.operators import feed, sales
from tallyshelf.periods import Period, start_of_day
from tallyshelf.sinks.commits import CommitLog, PendingCommit
from tallyshelf.sinks.dated import DatePartitionedTable
from tallyshelf.sinks.files import Folder
from tallyshelf.sinks.staging import scratch_scope, stage
from tallyshelf.sources.tables import ORDER_FEED
from tallyshelf.store import PRODUCT_COLUMNS, read_catalog, with_revenue

FOLDER = "report_editions"

_SCHEMAS = sales_report.SCHEMAS | {
    "raw_lines": f"{sales_report.SCHEMAS['raw_lines']}, line_id bigint"
}


def run(
    spark: SparkSession, data_dir: str, output_dir: str, as_of: datetime
) -> JobOutput:
    """Publish a new sales report edition for every past date that has new feed lines.

    Only lines received before `as_of` are included. All editions of a run are committed atomically.
    Nothing is published if there are no new lines, or if `as_of` precedes that of a previous run.
    Returns the current edition of every date.
    """
    editions = ReportEditions(Folder(spark, output_dir) / FOLDER)
    catalog_df = read_catalog(spark, data_dir, verify=True)
    issued_days = editions.issue(
        ORDER_FEED.read(spark, data_dir, verify=True), catalog_df, as_of
    )
    datasets = {dataset: editions.read(dataset) for dataset in _SCHEMAS}
    return report_job_output(
        f"report editions of {as_of}", datasets, {"editions_issued": len(issued_days)}
    )


@dataclass(frozen=True)
class ReportEditions:
    """Versioned reports, with each edition's three datasets under `reports/report_date=<date>/edition=<number>`."""

    folder: Folder

    def issue(
        self, deliveries_df: DataFrame, catalog_df: DataFrame, as_of: datetime
    ) -> list[date]:
        """Publish a new edition for each date with new lines, and return those dates."""
        with scratch_scope(), CommitLog(self.folder).transaction() as txn:
            if as_of < datetime.fromisoformat(
                txn.notes.setdefault("as_of", as_of.isoformat())
            ):
                return []
            is_visible = (col("received_at") < moment(as_of)) & (
                col("order_date") < moment(start_of_day(as_of.date()))
            )
            valid_df = feed.filter_valid_lines(
                deliveries_df.where(is_visible), catalog_df
            ).withColumnRenamed("sale_date", "report_date")
            # Comparing lines requires a shuffle, so limit it to dates whose delivery checksums have changed.
            previous_checksums = txn.notes.get("checksums", {})
            checksums = _checksums(valid_df)
            changed_days = [
                date.fromisoformat(day)
                for day, checksum in checksums.items()
                if previous_checksums.get(day) != checksum
            ]
            txn.notes.update(as_of=as_of.isoformat(), checksums=checksums)
            if not changed_days:
                return []
            in_range_df = valid_df.where(
                Period.days(min(changed_days), max(changed_days)).contains(
                    col("order_date")
                )
            )
            lines_df = stage(
                in_range_df.where(col("report_date").isin(changed_days)).dropDuplicates(
                    ["line_id"]
                )
            )
            unpublished_df = lines_df.join(
                self.read("raw_lines", days=changed_days), "line_id", "left_anti"
            )
            days = sorted(
                day
                for (day,) in unpublished_df.select("report_date").distinct().collect()
            )
            if days:
                self._draft_editions(
                    txn,
                    lines_df.where(col("report_date").isin(days)),
                    catalog_df,
                    days,
                    as_of,
                )
            return days

    def read(
        self, dataset: str, at: datetime | None = None, days: list[date] | None = None
    ) -> DataFrame:
        """Read a dataset from each date's latest edition, optionally as of time `at` or limited to `days`."""
        edition_counts = {
            day: sum(issued_at <= (at or datetime.max) for issued_at in times)
            for day, times in self._issued().items()
        }
        selected_days = edition_counts if days is None else days
        return self._read(
            dataset,
            [
                (day, edition_counts[day])
                for day in selected_days
                if edition_counts.get(day)
            ],
        )

    def history(self, dataset: str) -> DataFrame:
        """Read a dataset across all editions, with `is_current` flagging each date's latest edition."""
        edition_counts = {day: len(times) for day, times in self._issued().items()}
        superseded_df = self._read(
            dataset,
            [
                (day, number)
                for day, count in edition_counts.items()
                for number in range(1, count)
            ],
        )
        current_df = self._read(dataset, list(edition_counts.items()))
        return superseded_df.withColumn("is_current", lit(False)).union(
            current_df.withColumn("is_current", lit(True))
        )

    @property
    def _reports(self) -> DatePartitionedTable:
        return DatePartitionedTable(self.folder / "reports", "report_date")

    def _edition(self, day: date, number: int) -> Folder:
        return self._reports.partition(day) / f"edition={number}"

    def _issued(self) -> Mapping[date, list[datetime]]:
        """Return the publication timestamps of each date's editions, in chronological order."""
        issue_times = CommitLog(self.folder).notes().get("issued", {})
        return {
            date.fromisoformat(day): list(map(datetime.fromisoformat, times))
            for day, times in issue_times.items()
        }

    def _read(self, dataset: str, editions: list[tuple[date, int]]) -> DataFrame:
        folders = [
            self._edition(*edition) / f"dataset={dataset}" for edition in editions
        ]
        return self._reports.read_folders(f"edition int, {_SCHEMAS[dataset]}", folders)

    def _draft_editions(
        self,
        txn: PendingCommit,
        lines_df: DataFrame,
        catalog_df: DataFrame,
        days: list[date],
        as_of: datetime,
    ) -> None:
        edition_numbers = []
        for day in days:
            issue_times = txn.notes.setdefault("issued", {}).setdefault(str(day), [])
            issue_times.append(as_of.isoformat())
            edition_numbers.append(len(issue_times))
            txn.instead_of(self._edition(day, len(issue_times)))
        edition = lit(edition_numbers)[
            array_position(lit(days), col("report_date")) - 1
        ]

        enriched_df = lines_df.join(catalog_df.select(*PRODUCT_COLUMNS), "product_id")
        raw_lines_df = stage(
            enriched_df.select("report_date", "line_id", *sales.line_detail_columns())
        )
        revenue_df = with_revenue(raw_lines_df)
        product_days_df = revenue_df.groupBy("report_date", *PRODUCT_COLUMNS).agg(
            sales.units_sold(), sales.revenue_ticks()
        )
        datasets = {
            "raw_lines": raw_lines_df,
            "summary": sales.totals(revenue_df, ["report_date"]).withColumn(
                "generated_at", moment(as_of)
            ),
            "top_products": sales.format_top_products(sales.leaders(product_days_df)),
        }
        for name, df in datasets.items():
            output_df = df.withColumns({"edition": edition, "dataset": lit(name)}).hint(
                "rebalance", "report_date"
            )
            writer = output_df.write.mode("append").partitionBy(
                "report_date", "edition", "dataset"
            )
            writer.parquet(txn.mirror(self._reports.folder).path)


def _checksums(lines_df: DataFrame) -> dict[str, str]:
    """Return a checksum of line IDs per report date, which changes with any delivery for that date."""
    checksums_df = lines_df.groupBy("report_date").agg(
        F.sum(to_wide_decimal(xxhash64("line_id")))
    )
    return {str(day): str(checksum) for day, checksum in checksums_df.collect()}
