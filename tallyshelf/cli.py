"""Run a batch job, streaming job or query. Exits non-zero on failure, so any scheduler can call it."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from tallyshelf.jobs import (
    anomalies,
    baselines,
    case_log,
    compaction,
    daily_sales,
    editions,
    forecast,
    load,
    low_stock,
    nightly,
    sales_report,
    schedule,
    scoring,
)
from tallyshelf.jobs.output import JobOutput
from tallyshelf.periods import Period
from tallyshelf.plans.registry import QUERIES
from tallyshelf.session import build_session
from tallyshelf.sinks.files import Folder
from tallyshelf.sources.database import Database
from tallyshelf.streaming.anomalies import HighQuantityStream, SalesSpikeStream
from tallyshelf.streaming.base import StreamingJob
from tallyshelf.streaming.sales import (
    ClosedDaySales,
    FeedIngest,
    LiveForecast,
    LiveSalesReport,
)
from tallyshelf.streaming.stock import (
    CurrentStock,
    LowStockAlerts,
    LowStockSales,
    StockHistory,
    StockTransitions,
)


def extract(
    spark: SparkSession,
    connection_file: Path,
    output_dir: str,
    start: datetime | None = None,
    until: datetime | None = None,
) -> JobOutput:
    """Extract products, orders and order items from the store's database into a data directory."""
    return load.extract(
        spark,
        Database(**json.loads(connection_file.read_text())),
        output_dir,
        Period(start, until),
    )


JOBS: dict[str, Callable[..., JobOutput]] = {
    "extract": extract,
    "load": load.load,
    "order-lines": load.flatten,
    "nightly": nightly.run,
    "catch-up": schedule.catch_up,
    "sales-report": sales_report.run,
    "report-editions": editions.run,
    "forecast": forecast.run,
    "low-stock": low_stock.run,
    "check-stock": low_stock.check,
    "anomalies": anomalies.run,
    "backfill-sales-report": sales_report.backfill,
    "backfill-forecast": forecast.backfill,
    "backfill-anomalies": anomalies.backfill,
    "log-anomaly-cases": case_log.run,
    "merge-daily-sales": daily_sales.run,
    "compact-lines": compaction.run,
    "roll-baselines": baselines.run,
    "predict-demand": scoring.predict_demand,
    "score-stock": scoring.score_stock,
    "score-orders": scoring.score_orders,
}

STREAMS: dict[str, type[StreamingJob]] = {
    "stream-feed-ingest": FeedIngest,
    "stream-closed-days": ClosedDaySales,
    "stream-sales-report": LiveSalesReport,
    "stream-forecast": LiveForecast,
    "stream-high-quantities": HighQuantityStream,
    "stream-sales-spikes": SalesSpikeStream,
    "stream-low-stock": LowStockAlerts,
    "stream-current-stock": CurrentStock,
    "stream-stock-transitions": StockTransitions,
    "stream-stock-history": StockHistory,
    "stream-low-stock-sales": LowStockSales,
}

# Each command's options and their defaults are derived from the signature of its job, stream or query.
OPTIONS = {
    "data_dir": {"help": "folder with the input tables"},
    "output_dir": {"help": "folder to write to"},
    "table_dir": {
        "help": "folder of the stored feed lines: order_feed/accepted under the ingest's output"
    },
    "target_bytes": {
        "type": int,
        "help": "size that a written file should have (default %(default)s)",
    },
    "connection_file": {
        "type": Path,
        "help": 'JSON file with the JDBC "url" and "properties"',
    },
    "as_of": {
        "type": datetime.fromisoformat,
        "help": "moment of the run in UTC; now if left out",
    },
    "start": {
        "type": datetime.fromisoformat,
        "help": "first moment to include, in UTC",
    },
    "until": {
        "type": datetime.fromisoformat,
        "help": "first moment to leave out, in UTC",
    },
    "sender": {"help": "sender of the report's covering email (default %(default)s)"},
    "recipient": {
        "help": "recipient of the report's covering email; without one it is not written"
    },
    "report_date": {
        "type": date.fromisoformat,
        "help": "day to report; yesterday if left out",
    },
    "first_date": {"type": date.fromisoformat, "help": "first date of the range"},
    "last_date": {
        "type": date.fromisoformat,
        "help": "last date of the range, included",
    },
    "feed_start": {
        "type": date.fromisoformat,
        "help": "first sale day that the feed covers",
    },
    "cutoff": {
        "type": date.fromisoformat,
        "help": "first day that is predicted instead of learned",
    },
    "polled_at": {"type": datetime.fromisoformat, "help": "time of the poll to score"},
    "weeks": {"type": int, "help": "past weeks to test on (default %(default)s)"},
    "jobs": {
        "nargs": "+",
        "choices": list(nightly.JOBS),
        "help": "jobs to run; all if left out",
    },
    "lookback_days": {
        "type": int,
        "help": "days of history to use (default %(default)s)",
    },
    "horizon": {"type": int, "help": "days to forecast (default %(default)s)"},
    "threshold": {
        "type": int,
        "help": "stock under which to alert (default %(default)s)",
    },
    "z_threshold": {
        "type": float,
        "help": "z-score above which to flag (default %(default)s)",
    },
    "days_per_step": {
        "type": int,
        "help": "dates rebuilt in one pass (default %(default)s)",
    },
    "files_per_batch": {"type": int, "help": "most input files in one micro-batch"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyshelf", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        _add_command(subparsers.add_parser, name, job)
    for name, stream_cls in STREAMS.items():
        trigger_group = _add_command(
            subparsers.add_parser, name, stream_cls
        ).add_mutually_exclusive_group()
        trigger_group.add_argument(
            "--every", default="30 minutes", help="interval (default %(default)s)"
        )
        trigger_group.add_argument(
            "--once",
            dest="every",
            action="store_const",
            const=None,
            help="catch up, then stop",
        )
    query_parser = subparsers.add_parser(
        "query", help="Write a ready-made query's result to results/NAME."
    )
    query_subparsers = query_parser.add_subparsers(
        dest="name", required=True, metavar="NAME"
    )
    for name, query_fn in QUERIES.items():
        command_parser = _add_command(query_subparsers.add_parser, name, query_fn)
        if not _accepts_output_dir(query_fn):
            command_parser.add_argument(
                "--output-dir", required=True, **OPTIONS["output_dir"]
            )
    return parser


def execute(spark: SparkSession, command: str, **options: object) -> None:
    if command in JOBS:
        JOBS[command](spark, **options)
    elif command in STREAMS:
        trigger_interval = options.pop("every")
        STREAMS[command](spark, **options).start(trigger_interval).awaitTermination()
    else:
        _write_query_result(spark, **options)


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyshelf").setLevel(logging.INFO)
    execute(build_session(), **options)


def _write_query_result(
    spark: SparkSession, name: str, output_dir: str, **options: object
) -> None:
    if _accepts_output_dir(QUERIES[name]):
        options["output_dir"] = output_dir
    (Folder(spark, output_dir) / "results" / name).write(
        QUERIES[name](spark, **options)
    )


def _accepts_output_dir(query_fn: Callable) -> bool:
    return "output_dir" in inspect.signature(query_fn).parameters


def _add_command(
    add_parser: Callable[..., argparse.ArgumentParser], name: str, target: Callable
) -> argparse.ArgumentParser:
    description = inspect.getdoc(target)
    command_parser = add_parser(
        name, help=description.splitlines()[0], description=description
    )
    now = datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    for parameter in inspect.signature(target).parameters.values():
        if parameter.name == "spark":
            continue
        default = now if parameter.name == "as_of" else parameter.default
        command_parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=default is parameter.empty or parameter.name == "output_dir",
            default=default,
            **OPTIONS[parameter.name],
        )
    return command_parser
