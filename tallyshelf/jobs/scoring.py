"""Batch scoring of new data with the models that the training queries saved to the output folder."""

from datetime import date, datetime

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from tallyshelf.defaults import LOOKBACK_DAYS
from tallyshelf.functions.dates import moment
from tallyshelf.jobs.output import JobOutput
from tallyshelf.models import order_oddness, pooled_demand, stock_risk
from tallyshelf.operators import inventory, stock
from tallyshelf.operators.demand import daily_units
from tallyshelf.periods import DAY, Period
from tallyshelf.sinks.dated import DatePartitionedTable
from tallyshelf.sinks.files import Folder
from tallyshelf.sinks.staging import stage
from tallyshelf.sources.tables import INVENTORY_POLLS
from tallyshelf.store import Store


def predict_demand(
    spark: SparkSession, data_dir: str, output_dir: str, as_of: datetime
) -> JobOutput:
    """Predict demand for the week starting on the `as_of` date, using the saved demand model."""
    folder = Folder(spark, output_dir)
    forecast_origin = as_of.date()
    model = pooled_demand.PooledDemandModel.load((folder / pooled_demand.FOLDER).path)
    store = Store.read(spark, data_dir, verify=True).during(
        Period.days_before(forecast_origin, LOOKBACK_DAYS)
    )
    predictions_df = model.predict(stage(daily_units(store)), forecast_origin).drop(
        "actual_units"
    )
    table = DatePartitionedTable(folder / "predicted_demand", "run_date")
    return JobOutput(
        {"predicted_demand": table.publish_date(predictions_df, forecast_origin)}
    )


def score_stock(
    spark: SparkSession, data_dir: str, output_dir: str, polled_at: datetime
) -> JobOutput:
    """Score the low-stock risk of each adequately stocked product in one poll, using the saved risk model."""
    folder = Folder(spark, output_dir)
    model = stock_risk.StockRiskModel.load((folder / stock_risk.FOLDER).path)
    responses_df = INVENTORY_POLLS.read(spark, data_dir, verify=True).where(
        col("polled_at") == moment(polled_at)
    )
    readings_df = stock.readings(
        stock.usable_records(inventory.normalize_responses(responses_df))
    )
    examples_df = stock_risk.build_labeled_examples(
        Store.read(spark, data_dir, verify=True), readings_df, polled_at.date()
    )
    partition = folder / "stock_risks" / f"poll={polled_at:%Y%m%dT%H%M%S}"
    return JobOutput(
        {"stock_risks": partition.write(model.score(examples_df).drop("went_low"))}
    )


def score_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    as_of: datetime,
    report_date: date | None = None,
) -> JobOutput:
    """Score the orders of `report_date` (by default the day before `as_of`), using the saved anomaly model."""
    folder = Folder(spark, output_dir)
    day = report_date or as_of.date() - DAY
    model = order_oddness.OrderAnomalyModel(folder / order_oddness.MODEL_DIR)
    scores_df = model.score(
        Store.read(spark, data_dir, verify=True).during(Period.days(day, day))
    )
    return JobOutput(
        {
            "order_scores": DatePartitionedTable(
                folder / "order_scores", "report_date"
            ).publish_date(scores_df, day)
        }
    )
