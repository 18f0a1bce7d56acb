"""String expressions for formatting report messages and matching free-text fields."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, lit, lower, trim, when


def format_fixed_point(number: Column, decimal_places: int) -> Column:
    """Format a double with a fixed number of decimal places and no thousands separators.

    `format_number` rounds the binary value, whereas `%.2f` would format 2.675 as 2.68.
    """
    return call_function("format_number", number, lit("0." + "0" * decimal_places))


def format_nullable(text: Column | str) -> Column:
    """Format a string for alert messages, rendering null as "None"."""
    return coalesce(text, lit("None"))


def normalize_match_key(text: Column | str) -> Column:
    """Trim and lowercase free text. Return null if the result is empty."""
    return when(trim(text) != "", lower(trim(text)))
