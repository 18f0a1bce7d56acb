"""Transform raw stock service responses into records, rejects, alerts and chat digests.

All transformations up to and including alerts are row-level, so they work on both batch and streaming input.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    format_string,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    substring_index,
    to_json,
    transform,
    when,
    zeroifnull,
)

from tallyshelf.defaults import LOW_STOCK_THRESHOLD
from tallyshelf.functions import payloads
from tallyshelf.functions.columns import with_columns_no_pushdown
from tallyshelf.functions.exact import divide_truncating
from tallyshelf.functions.text import format_nullable
from tallyshelf.operators.ranking import rank_within

FAILED_REQUEST = "failed_request"
BAD_PAYLOAD = "bad_payload"
MISSING_STOCK = "missing_stock"
INVALID_STOCK = "invalid_stock"

# Chat services limit the number of blocks per message; this page size leaves room for the header.
DIGEST_PAGE_SIZE = 40
AMOUNT_DECIMAL_TYPE = "decimal(38,4)"

# Message templates for alerts and digests.
_ALERT_TEMPLATE = "LOW STOCK — '%s' (SKU: %s) | Stock: %s | Threshold: %s"
_DIGEST_TITLE = "⚠️  Low Stock Alert"
_DIGEST_INTRO_TEMPLATE = "*%s product(s)* are below the reorder threshold as of %s."
_DIGEST_FIELD_TEMPLATES = (
    "*Product:*\n%s",
    "*SKU:*\n%s",
    "*Current Stock:*\n%s units",
    "*Threshold:*\n%s units",
)


def decode(responses_df: DataFrame) -> DataFrame:
    """Parse responses into one row per product record, with all its keys and a 1-based `position`.

    `record` maps each key to its raw text, and `values` maps it to its typed VARIANT value.
    A response without records keeps one row at position 0 so that it can still be counted. `failure`
    gives the reason, or is null if the array was simply empty. `record_count` covers the whole response.
    """
    record = col("record")
    exploded_df = _explode_records(
        responses_df, payloads.parse_raw_records(col("payload"))
    )
    return exploded_df.withColumns(
        {
            "record": payloads.to_string_map(record),
            "values": payloads.to_variant_map(record),
        }
    )


def profile_field_types(decoded_df: DataFrame) -> DataFrame:
    """Return the record count, first and last seen times, and numeric range per field and JSON type."""
    value = col("value")
    numeric_value = payloads.variant_to_decimal(value, AMOUNT_DECIMAL_TYPE)
    return (
        decoded_df.select("polled_at", explode("values").alias("field", "value"))
        .groupBy("field", payloads.json_type(value).alias("json_type"))
        .agg(
            count("*").alias("records"),
            F.min("polled_at").alias("first_seen"),
            F.max("polled_at").alias("last_seen"),
            F.min(numeric_value).cast("double").alias("lowest"),
            F.max(numeric_value).cast("double").alias("highest"),
        )
    )


def _explode_records(responses_df: DataFrame, parsed_records: Column) -> DataFrame:
    is_success = coalesce(col("http_status") < 400, lit(False))
    parsed_df = responses_df.withColumn("records", when(is_success, parsed_records))
    failure = when(~is_success, FAILED_REQUEST).when(
        col("records").isNull(), BAD_PAYLOAD
    )
    return (
        parsed_df.select(
            "response_id", "polled_at", failure.alias("failure"), "records"
        )
        .withColumn("record_count", array_size("records"))
        .select("*", posexplode_outer("records").alias("index", "record"))
        .select(
            "response_id",
            coalesce(col("index") + 1, lit(0)).alias("position"),
            "polled_at",
            "failure",
            "record",
            "record_count",
        )
    )


def normalize_responses(responses_df: DataFrame) -> DataFrame:
    """Parse responses into rows with typed fields and a reject `reason` for rows that cannot be checked."""
    get_field = partial(payloads.field, col("record"), col("keys"))
    fields = {
        "id": get_field("id").try_cast("long"),
        "name": get_field("name", "Unknown"),
        "sku": get_field("sku", "N/A"),
        "stock_text": get_field("stockQuantity", get_field("stock_quantity")),
    }
    reject_reason = (
        when(col("position") == 0, col("failure"))
        .when(col("stock_text").isNull(), MISSING_STOCK)
        .when(col("stock_quantity").isNull(), INVALID_STOCK)
    )
    exploded_df = _explode_records(responses_df, payloads.parse_records(col("payload")))
    keyed_df = exploded_df.withColumn("keys", payloads.reversed_keys(col("record")))
    entries_df = with_columns_no_pushdown(
        keyed_df.withColumns(fields), stock_quantity=payloads.number(col("stock_text"))
    )
    return entries_df.withColumn("reason", reject_reason).drop(
        "record", "keys", "failure"
    )


def get_product_records(entries_df: DataFrame) -> DataFrame:
    """Return the product records from normalized rows, including those with missing or invalid stock."""
    return entries_df.where(col("position") > 0).select(
        "response_id", "position", "polled_at", "id", "name", "sku", "stock_quantity"
    )


def get_rejects(entries_df: DataFrame) -> DataFrame:
    """Return responses and records that could not be checked, so they are not mistaken for healthy stock."""
    return entries_df.where(col("reason").isNotNull()).select(
        "response_id", "position", "polled_at", "id", "reason"
    )


def is_low_stock(threshold: int) -> Column:
    return col("stock_quantity") < threshold


def filter_reportable_entries(
    entries_df: DataFrame, threshold: int = LOW_STOCK_THRESHOLD
) -> DataFrame:
    """Keep low-stock rows, rejected rows and the first row of each response.

    These are the only rows needed for alerts, rejects, digests and run counts.
    """
    return entries_df.where(
        is_low_stock(threshold) | col("reason").isNotNull() | (col("position") <= 1)
    )


def build_alerts(
    entries_df: DataFrame, threshold: int = LOW_STOCK_THRESHOLD
) -> DataFrame:
    """Build one alert per record below the threshold. This is stateless, so alerts repeat across polls."""
    stock = col("stock_quantity")
    formatted_stock = coalesce(
        stock.try_cast("long").cast("string"), format_string("%.0f", stock)
    )
    message = format_string(
        _ALERT_TEMPLATE,
        format_nullable("name"),
        format_nullable("sku"),
        formatted_stock,
        lit(threshold),
    )
    return entries_df.where(is_low_stock(threshold)).select(
        "response_id",
        "position",
        "id",
        "name",
        "sku",
        "stock_quantity",
        lit(threshold).alias("threshold"),
        col("polled_at").alias("detected_at"),
        message.alias("message"),
    )


def get_low_stock_records(
    entries_df: DataFrame, threshold: int = LOW_STOCK_THRESHOLD
) -> DataFrame:
    """Return records below the threshold, with only the columns the digest needs."""
    return entries_df.where(is_low_stock(threshold)).select(
        "polled_at", "response_id", "position", "name", "sku", "stock_text"
    )


def digest(
    low_stock_df: DataFrame,
    threshold: int = LOW_STOCK_THRESHOLD,
    page_size: int = DIGEST_PAGE_SIZE,
) -> DataFrame:
    """Paginate each poll's low-stock records into chat messages of at most `page_size` alerts.

    Ranking scans the input twice, so pass a materialized DataFrame to avoid parsing it again.
    """
    page = (divide_truncating(col("rank") - 1, page_size) + 1).cast("int").alias("page")
    alert_struct = struct(
        "rank",
        format_nullable("name").alias("name"),
        format_nullable("sku").alias("sku"),
        "stock_text",
    )
    pages_df = (
        rank_within(low_stock_df, ["polled_at"], ["response_id", "position"])
        .groupBy("polled_at", page)
        .agg(sort_array(collect_list(alert_struct)).alias("alerts"))
    )
    poll_totals_df = low_stock_df.groupBy("polled_at").agg(
        count("*").alias("alert_count")
    )
    return pages_df.join(poll_totals_df, "polled_at").select(
        "polled_at",
        "page",
        "alert_count",
        size("alerts").alias("page_alerts"),
        _build_digest_payload(threshold).alias("payload"),
    )


def compute_poll_counts(
    entries_df: DataFrame, threshold: int = LOW_STOCK_THRESHOLD
) -> DataFrame:
    """Compute health metrics per poll: counts of responses, failures, records and alerts."""
    position = col("position")
    reason = col("reason")
    return entries_df.groupBy("polled_at").agg(
        # Every response has exactly one row at position 0 or 1.
        count_if(position <= 1).alias("responses"),
        count_if(reason == FAILED_REQUEST).alias("failed_requests"),
        count_if(reason == BAD_PAYLOAD).alias("bad_payloads"),
        count_if(position > 0).alias("products_fetched"),
        count_if(reason.isin(MISSING_STOCK, INVALID_STOCK)).alias("records_skipped"),
        count_if(is_low_stock(threshold)).alias("alerts_raised"),
    )


def run_metric_aggregates(threshold: int = LOW_STOCK_THRESHOLD) -> dict[str, Column]:
    """Return aggregate expressions for records fetched and alerts raised. Only reportable entries are needed."""
    products_fetched = zeroifnull(
        F.sum(when(col("position") == 1, col("record_count")))
    )
    return {
        "products_fetched": products_fetched,
        "alerts_raised": count_if(is_low_stock(threshold)),
    }


def compute_run_counts(
    entries_df: DataFrame, threshold: int = LOW_STOCK_THRESHOLD
) -> DataFrame:
    """Return a single row with the total records fetched and alerts raised across all polls."""
    return entries_df.agg(
        *(
            metric.alias(name)
            for name, metric in run_metric_aggregates(threshold).items()
        )
    )


def compute_check_counts(
    entries_df: DataFrame, threshold: int = LOW_STOCK_THRESHOLD
) -> DataFrame:
    """Count responses, records, rejects, alerts and digest pages per poll from the reportable entries."""
    products_fetched, alerts_raised = run_metric_aggregates(threshold).values()
    return entries_df.groupBy("polled_at").agg(
        count_if(col("position") <= 1).alias("responses"),
        products_fetched.alias("products_fetched"),
        count("reason").alias("rejects"),
        alerts_raised.alias("alerts_raised"),
        divide_truncating(alerts_raised + DIGEST_PAGE_SIZE - 1, DIGEST_PAGE_SIZE).alias(
            "digest_pages"
        ),
    )


def _build_digest_payload(threshold: int) -> Column:
    def build_block(block_type: str, **fields: Column) -> Column:
        return struct(
            lit(block_type).alias("type"),
            *(value.alias(key) for key, value in fields.items())
        )

    def build_markdown(template: str, *values: Column) -> Column:
        return build_block("mrkdwn", text=format_string(template, *values))

    def build_section(alert: Column) -> Column:
        values = (alert["name"], alert["sku"], alert["stock_text"], lit(threshold))
        return to_json(
            build_block(
                "section",
                fields=array(*map(build_markdown, _DIGEST_FIELD_TEMPLATES, values)),
            )
        )

    # A TIMESTAMP_NTZ cast to string starts with yyyy-MM-dd HH:mm regardless of the session time zone.
    poll_minute = substring_index(col("polled_at").cast("string"), ":", 2)
    header_blocks = [
        build_block(
            "header",
            text=build_block("plain_text", text=lit(_DIGEST_TITLE), emoji=lit(True)),
        ),
        build_block(
            "section",
            text=build_markdown(
                _DIGEST_INTRO_TEMPLATE, col("alert_count"), poll_minute
            ),
        ),
        build_block("divider"),
    ]
    # Blocks have different schemas and cannot share an array type, so each is serialized separately.
    blocks = concat_ws(
        ",", *map(to_json, header_blocks), transform("alerts", build_section)
    )
    return concat(lit('{"blocks":['), blocks, lit("]}"))
