"""The daily sales report: summary, top products and raw lines, partitioned by report date."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyshelf.defaults import REPORT_SENDER
from tallyshelf.jobs.output import JobOutput, backfill_in_batches, report_job_output
from tallyshelf.operators import sales
from tallyshelf.periods import DAY, Calendar
from tallyshelf.session import run_concurrently
from tallyshelf.sinks.commits import CommitLog, PendingCommit
from tallyshelf.sinks.dated import DatePartitionedTable
from tallyshelf.sinks.files import Folder
from tallyshelf.sinks.versions import TableVersion
from tallyshelf.store import Store, with_revenue

FOLDER = "sales_report"
RUN_TIME = time(23, 0)

SCHEMAS = {
    "summary": """report_date date, total_revenue double, total_orders bigint, avg_order_value double,
        generated_at timestamp_ntz, line_count bigint""",
    "top_products": """report_date date, rank int, product_id bigint, product_name string, sku string,
        units_sold bigint, revenue double""",
    "raw_lines": """report_date date, order_id bigint, order_date timestamp_ntz, customer_name string,
        product_id bigint, product_name string, sku string, quantity int, unit_price double, line_total double""",
}


def run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    as_of: datetime,
    report_date: date | None = None,
    sender: str = REPORT_SENDER,
    recipient: str | None = None,
) -> JobOutput:
    """Write the sales report for `report_date`, which defaults to the day before `as_of`.

    If `recipient` is set, the report email is also written to an outbox; it is not sent.
    All datasets are committed atomically, so a failed rerun leaves the previous report intact.
    """
    dates = Calendar(report_date or as_of.date() - DAY, 1)
    folder = Folder(spark, output_dir) / FOLDER
    store = Store.read(spark, data_dir, verify=True)
    schemas = dict(SCHEMAS)
    with CommitLog(folder).transaction() as txn:
        summary_table = write_reports(store, dates, as_of, txn)
        if recipient:
            attachments = [
                _table(folder, dataset).partition(dates.first).location()
                for dataset in SCHEMAS
            ]
            email_columns = {
                "sender": lit(sender),
                "recipient": lit(recipient),
                "attachments": lit(attachments),
            }
            email_df = sales.build_report_emails(
                summary_table.read(SCHEMAS["summary"])
            ).withColumns(email_columns)
            txn.dates_of(_table(folder, "email"), dates.days).replace(
                email_df, dates.days
            )
            schemas["email"] = email_df.schema.toDDL()
    datasets = _read(folder, schemas, dates)
    metrics = datasets["summary"].select(*sales.SUMMARY_METRICS).first().asDict()
    return report_job_output(f"sales report of {dates.first}", datasets, metrics)


def backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    first_date: date,
    last_date: date,
    as_of: datetime,
    days_per_step: int = 92,
) -> JobOutput:
    """Backfill the sales report for every date in a range, including dates with no sales."""
    dates = Calendar.spanning(first_date, last_date)
    folder = Folder(spark, output_dir) / FOLDER
    store = Store.read(spark, data_dir, verify=True)

    def process_batch(batch: Calendar) -> None:
        with CommitLog(folder).transaction() as txn:
            write_reports(store, batch, as_of, txn)

    backfill_in_batches(folder, dates, days_per_step, process_batch)
    return JobOutput(
        _read(
            folder,
            {dataset: SCHEMAS[dataset] for dataset in ("summary", "top_products")},
            dates,
        )
    )


def read(
    spark: SparkSession,
    output_dir: str,
    days: Sequence[date] | None = None,
    version: int | None = None,
) -> JobOutput:
    """Read all three report datasets from a single commit (the latest by default), optionally limited to `days`."""
    folder = Folder(spark, output_dir) / FOLDER
    snapshot = TableVersion.of(folder, version)
    return JobOutput(
        {
            dataset: snapshot.read(_table(folder, dataset), schema, days)
            for dataset, schema in SCHEMAS.items()
        }
    )


def write_reports(
    store: Store, dates: Calendar, generated_at: datetime, draft: PendingCommit
) -> DatePartitionedTable:
    """Stage the three datasets for `dates`, aggregating from the written raw lines, and return the summary table."""
    tables = {
        dataset: draft.dates_of(_table(draft.root, dataset), dates.days)
        for dataset in SCHEMAS
    }
    lines_df = (
        store.during(dates.period)
        .lines()
        .select(col("sale_date").alias("report_date"), *sales.line_detail_columns())
    )
    revenue_df = with_revenue(tables["raw_lines"].publish(lines_df, dates.days))
    summary_df = sales.build_daily_summaries(revenue_df, dates, generated_at)
    top_products_df = sales.top_products(
        store, sales.product_totals(revenue_df, ["report_date"])
    )
    run_concurrently(
        store.spark,
        lambda: tables["summary"].replace(summary_df, dates.days),
        lambda: tables["top_products"].replace(top_products_df, dates.days),
    )
    return tables["summary"]


def _read(
    folder: Folder, schemas: Mapping[str, str], dates: Calendar
) -> dict[str, DataFrame]:
    read_tasks = [
        partial(_table(folder, dataset).read, schema, dates.days)
        for dataset, schema in schemas.items()
    ]
    return dict(zip(schemas, run_concurrently(folder.spark, *read_tasks)))


def _table(folder: Folder, dataset: str) -> DatePartitionedTable:
    return DatePartitionedTable(
        folder / dataset, "report_date", few_rows=dataset != "raw_lines"
    )
