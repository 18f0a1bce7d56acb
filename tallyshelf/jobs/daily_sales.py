"""A daily product sales table, updated incrementally by merging batches of feed lines."""

from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tallyshelf.functions.dates import week_start
from tallyshelf.functions.money import to_amount
from tallyshelf.jobs.output import JobOutput
from tallyshelf.operators import feed, sales
from tallyshelf.periods import DAY, Period, start_of_day
from tallyshelf.sinks.commits import CommitLog
from tallyshelf.sinks.dated import DatePartitionedTable
from tallyshelf.sinks.files import Folder
from tallyshelf.sinks.ledger import create_line_ledger
from tallyshelf.sinks.staging import scratch_scope, stage
from tallyshelf.sources.landing import FILE_LIST_SCHEMA, LandingZone
from tallyshelf.sources.tables import ORDER_FEED, SOURCE_FILE
from tallyshelf.store import Store

_SCHEMA = "sale_date date, product_id bigint, line_count bigint, units_sold bigint, daily_revenue double"


@dataclass(frozen=True)
class DailySales:
    """Daily product sales, sourced from the database tables before `feed_start` and from the feed from then on."""

    folder: Folder
    feed_start: date

    def start(self, store: Store) -> None:
        """Run the initial load of all dates before `feed_start`."""
        history_df = store.during(
            Period(end=start_of_day(self.feed_start))
        ).per_product_and_day(
            count("*").alias("line_count"), sales.units_sold(), sales.revenue_ticks()
        )
        self._table.replace_where(
            _to_storage_schema(history_df), lambda day: day < self.feed_start
        )

    def merge(
        self, deliveries_df: DataFrame, catalog_df: DataFrame, batch_id: int
    ) -> None:
        """Append lines not ingested by another batch, and overwrite only the affected sale date partitions.

        Partitions are recomputed from the ledger rather than incremented, so the merge is idempotent:
        a repeated or interrupted batch never double-counts a line.
        """
        is_in_feed_period = Period(start_of_day(self.feed_start)).contains(
            col("order_date")
        )
        ledger = create_line_ledger(self.folder / "merged_lines")
        affected_days = ledger.append(
            feed.filter_valid_lines(deliveries_df.where(is_in_feed_period), catalog_df),
            batch_id,
        )
        self._table.replace(
            _to_storage_schema(
                sales.product_totals(ledger.read(affected_days), ["sale_date"])
            ),
            affected_days,
        )

    def read(self) -> DataFrame:
        return self._table.read(_SCHEMA)

    @property
    def _table(self) -> DatePartitionedTable:
        return DatePartitionedTable(self.folder / "product_days", "sale_date")


def run(
    spark: SparkSession, data_dir: str, output_dir: str, feed_start: date
) -> JobOutput:
    """Initialize the daily sales table if needed, then merge new feed files in one batch per arrival week.

    The new or modified files found by a run form a delivery, which is appended to a manifest table before it
    is merged. Any interrupted run is completed first.
    """
    table = DailySales(Folder(spark, output_dir) / "daily_sales", feed_start)
    progress = table.folder / "_progress"
    store = Store.read(spark, data_dir, verify=True)
    saved_start_dates = progress.values("start")
    if saved_start_dates and saved_start_dates != [str(feed_start)]:
        raise ValueError(
            f"{table.folder.path} was started for a feed that began on {saved_start_dates[0]}"
        )
    if not saved_start_dates:
        table.start(store)
        progress.mark(f"start={feed_start}")

    landing = LandingZone(spark, ORDER_FEED, data_dir)
    commit_log = CommitLog(table.folder / "_manifest")
    manifest = commit_log.root / "files"

    def merge_delivery(delivery_id: int) -> None:
        if delivery_id and not progress.is_marked(f"delivery={delivery_id}"):
            deliveries_df = landing.rows_of(
                (manifest / f"delivery={delivery_id}").read(FILE_LIST_SCHEMA)
            )
            _merge_by_week(
                table,
                deliveries_df.select(ORDER_FEED.schema.names),
                store.products,
                progress,
                delivery_id,
            )
            progress.mark(f"delivery={delivery_id}")

    merge_delivery(commit_log.recover())
    with scratch_scope(), commit_log.transaction() as txn:
        new_files_df = stage(
            landing.files().subtract(
                manifest.read(f"{FILE_LIST_SCHEMA}, length bigint").drop("delivery")
            )
        )
        if sample_file := new_files_df.first():
            ORDER_FEED.verify(
                spark.read.parquet(unquote(sample_file[SOURCE_FILE])).schema
            )
            txn.instead_of(manifest / f"delivery={txn.number}").write(new_files_df)
    merge_delivery(commit_log.version())
    return JobOutput({"product_days": table.read()})


def _merge_by_week(
    table: DailySales,
    df: DataFrame,
    catalog_df: DataFrame,
    progress: Folder,
    delivery_id: int,
) -> None:
    received_at = col("received_at")
    for (monday,) in sorted(
        df.select(week_start(received_at.cast("date"))).distinct().collect()
    ):
        merged_deliveries = progress.values(str(monday))
        if str(delivery_id) not in merged_deliveries:
            # A week's batch ID advances with each completed batch, so only an incomplete batch is ever overwritten.
            batch_df = df.where(
                Period.days(monday, monday + 6 * DAY).contains(received_at)
            )
            table.merge(
                batch_df,
                catalog_df,
                batch_id=int(f"{len(merged_deliveries)}{monday:%Y%m%d}"),
            )
            progress.mark(f"{monday}={delivery_id}")


def _to_storage_schema(product_days_df: DataFrame) -> DataFrame:
    return product_days_df.withColumn("daily_revenue", to_amount("revenue_ticks")).drop(
        "revenue_ticks"
    )
