"""Strict parsing of the stock service's JSON payloads using Spark's built-in parser."""

import secrets
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    btrim,
    coalesce,
    concat,
    element_at,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    lower,
    ltrim,
    map_contains_key,
    map_entries,
    map_from_arrays,
    map_keys,
    map_values,
    regexp_replace,
    reverse,
    schema_of_variant,
    struct,
    substring_index,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    zip_with,
)

_RECORDS = "array<map<string,string>>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

_JSON_WHITESPACE = " \t\r\n"

# Randomized so that a payload cannot spoof the wrapper added by `_parse_strict`.
_SENTINEL_KEY = f"seal{secrets.token_hex(12)}"

# Match the text after a key: the start of a string value, or a number with a fraction or an exponent.
_STRING_VALUE_PATTERN = r'"\s*:\s*"'
_FLOAT_VALUE_PATTERN = (
    r'"\s*:\s*(-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?)'
)
# Suffix shared by both spellings of the stock quantity key.
_STOCK_KEY_SUFFIX = "uantity"
_ESCAPED_LETTER_PATTERN = r"\\u00[67]"

_ENVELOPE_KEY = "data"
# Match a string or number token, before and after it is marked as "string|" or "|number".
_TOKEN_PATTERN = r'"((?:[^"\\]++|\\.)*+)"|(-?\d[\d.eE+-]*+)'
_MARKED_TOKEN_PATTERN = r'"\|([^"|\\]++)"|("(?:[^"|\\]++|\\.|\|(?!"))*+)\|(")'


def parse_records(payload: Column) -> Column:
    """Parse an array of objects, top-level or under "data", into string maps. Return null for any other payload.

    Maps, unlike structs, distinguish a missing key from a null value. The payload is parsed only once. Id and
    stock literals are rewritten to preserve their original form, so the records are not suitable for verbatim output.
    """
    return _parse_objects(_preserve_literals(payload), _is_top_level_array(payload))


def parse_raw_records(payload: Column) -> Column:
    """Parse the same objects as `parse_records` into entry arrays of `key`, original `text` and `is_string`.

    Spark's parser converts numbers to doubles before rendering them as text. The payload is therefore parsed a second
    time with numbers quoted and marked to distinguish them from strings. For duplicate keys, the last value wins.
    """
    is_top_level = _is_top_level_array(payload)

    def build_entry(parsed_entry: Column, marked_value: Column) -> Column:
        is_string = marked_value.endswith("|").eqNullSafe(True)
        unmarked_value = ltrim(
            regexp_replace(marked_value, _MARKED_TOKEN_PATTERN, "$1$2$3"), lit("|")
        )
        text = when(is_string, parsed_entry["value"]).otherwise(unmarked_value)
        return struct(
            parsed_entry["key"].alias("key"),
            text.alias("text"),
            is_string.alias("is_string"),
        )

    def build_entries(record: Column, marked_record: Column) -> Column:
        entries = zip_with(map_entries(record), map_values(marked_record), build_entry)
        size = F.size(record)
        deduped = F.filter(
            entries,
            lambda entry, i: array_position(reversed_keys(record), entry["key"])
            == size - i,
        )
        return when(
            F.size(array_distinct(map_keys(record))) == size, entries
        ).otherwise(deduped)

    marked_records = _parse_objects(
        regexp_replace(payload, _TOKEN_PATTERN, '"$1|$2"'),
        is_top_level,
        f"{_ENVELOPE_KEY}|",
    )
    return zip_with(
        _parse_objects(payload, is_top_level), marked_records, build_entries
    )


def to_string_map(entries: Column) -> Column:
    """Convert a record from `parse_raw_records` to a map of strings."""
    return map_from_arrays(entries["key"], entries["text"])


def to_variant_map(entries: Column) -> Column:
    """Convert a record from `parse_raw_records` to a map of VARIANTs, which keep decimals exact up to 38 digits.

    A VARIANT cannot represent an object with duplicate keys, so such values remain strings.
    """

    def to_variant(entry: Column) -> Column:
        parsed = when(
            ~entry["is_string"], try_parse_json(coalesce(entry["text"], lit("null")))
        )
        return coalesce(parsed, entry["text"].cast("variant"))

    return map_from_arrays(entries["key"], transform(entries, to_variant))


def json_type(value: Column) -> Column:
    """Return the JSON type of a VARIANT: null, boolean, number, string, array or object."""
    type_name = lower(substring_index(schema_of_variant(value), "<", 1))
    is_json_type_name = type_name.isin("boolean", "string", "array", "object")
    return (
        when(type_name == "void", "null")
        .when(is_json_type_name, type_name)
        .when(value.isNotNull(), "number")
    )


def variant_to_decimal(value: Column, data_type: str) -> Column:
    """Cast a numeric VARIANT to the given decimal type. Return null for non-numeric values and on overflow."""
    return when(json_type(value) == "number", try_variant_get(value, "$", data_type))


def reversed_keys(record: Column) -> Column:
    """Return the reversed key array that `field` searches. Store it in a column to avoid recomputing it per field."""
    return reverse(map_keys(record))


def field(
    record: Column, keys: Column, key: str, if_absent: Column | str | None = None
) -> Column:
    """Return the value for `key`, even if it is null, or `if_absent` if the key is missing.

    For duplicate keys, the last value wins, as in most JSON parsers.
    """
    position_from_end = array_position(keys, key).cast("int")
    return when(
        position_from_end > 0, element_at(map_values(record), -position_from_end)
    ).otherwise(if_absent)


def number(text: Column) -> Column:
    """Parse a decimal number into a finite double. Return null for any other text.

    A plain cast would also accept NaN, Infinity, hexadecimal digits and type suffixes as in "3d".
    """
    value = text.try_cast("double")
    is_decimal = btrim(text, lit(f"0123456789+-.eE{_JSON_WHITESPACE}")) == ""
    return when(is_decimal & (F.abs(value) < float("inf")), value)


def _is_top_level_array(payload: Column) -> Column:
    return btrim(substring_index(payload, "[", 1), lit(_JSON_WHITESPACE)) == ""


def _parse_objects(
    text: Column, is_top_level: Column, envelope_key: str = _ENVELOPE_KEY
) -> Column:
    records = when(is_top_level, _parse_strict(text, None)).otherwise(
        _parse_strict(text, envelope_key)
    )
    return _null_unless(records, lambda objects: forall(objects, isnotnull))


def _preserve_literals(payload: Column) -> Column:
    """Rewrite literals whose original form would be lost when all values are parsed as strings.

    A quoted id would be indistinguishable from an integer, so it is prefixed. A stock quantity of 2.50
    would be normalized to 2.5, so it is quoted. Neither rewrite changes whether the JSON is well-formed.
    """
    marked = regexp_replace(
        payload, f'"{_unicode_escape_pattern("id")}{_STRING_VALUE_PATTERN}', "$0#"
    )
    quoted = regexp_replace(
        marked,
        f"({_unicode_escape_pattern(_STOCK_KEY_SUFFIX)}){_FLOAT_VALUE_PATTERN}",
        '$1":"$2"',
    )
    # Few payloads need either rewrite, so check first with literal-prefix patterns, which the regex engine scans quickly.
    prechecks = (
        f'"id{_STRING_VALUE_PATTERN}',
        f"{_STOCK_KEY_SUFFIX}{_FLOAT_VALUE_PATTERN}",
        _ESCAPED_LETTER_PATTERN,
    )
    return when(reduce(or_, map(payload.rlike, prechecks)), quoted).otherwise(payload)


def _unicode_escape_pattern(letters: str) -> str:
    """Build a regex that matches each letter either literally or as a Unicode escape."""
    return "".join(rf"(?:{letter}|\\u(?i:{ord(letter):04x}))" for letter in letters)


def _parse_strict(text: Column, envelope_key: str | None) -> Column:
    """Parse the records from exactly one well-formed JSON value, or return null.

    `from_json` ignores trailing content and returns partial results for malformed input. To detect both, the
    text is wrapped in an array followed by a sentinel, which must be parsed as the second and last element.
    """
    schema = _RECORDS
    sentinel = f'[{{"{_SENTINEL_KEY}":""}}]'
    if envelope_key:
        schema = f"struct<`{envelope_key}`:{schema}>"
        sentinel = f'{{"{envelope_key}":{sentinel}}}'

    def unwrap(wrapper: Column) -> Column:
        return (
            wrapper[_SENTINEL_KEY][envelope_key]
            if envelope_key
            else wrapper[_SENTINEL_KEY]
        )

    def is_valid(wrapper: Column) -> Column:
        has_sentinel = map_contains_key(get(get(unwrap(wrapper), 1), 0), _SENTINEL_KEY)
        return (
            wrapper["corrupt"].isNull() & (F.size(unwrap(wrapper)) == 2) & has_sentinel
        )

    wrapped = concat(lit(f'{{"{_SENTINEL_KEY}":['), text, lit(f",{sentinel}]}}"))
    return unwrap(
        _null_unless(
            from_json(
                wrapped,
                f"{_SENTINEL_KEY} array<{schema}>, corrupt string",
                _STRICT_JSON_OPTIONS,
            ),
            is_valid,
        )
    )[0]


def _null_unless(value: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the value if it satisfies the predicate, otherwise null. Unlike `when`, this evaluates the value once."""
    return get(F.filter(array(value), predicate), 0)
