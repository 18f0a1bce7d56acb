"""Tests for payload decoding, alerts and digests. All payloads are synthetic, and many are deliberately malformed."""

import json
import random
from datetime import datetime
from decimal import Decimal, localcontext

import pytest

from tallyshelf.functions import payloads
from tallyshelf.operators import inventory
from tallyshelf.sources.tables import INVENTORY_POLLS
from tests.building import make_table_df, make_poll_row, rows_of, make_stock_records
from tests.odd_store import BAD_PAYLOADS


def normalize_payloads(spark, *bodies, **fields):
    rows = [
        make_poll_row(response_id, body, **fields)
        for response_id, body in enumerate(bodies)
    ]
    return inventory.normalize_responses(make_table_df(spark, INVENTORY_POLLS, rows))


@pytest.mark.parametrize(("threshold", "ids"), [(10, [1, 3, 4]), (2, [3]), (0, [])])
def test_alerts_require_stock_strictly_below_threshold(spark, threshold, ids):
    entries_df = normalize_payloads(
        spark, make_stock_records(p1=3, p2=15, p3=0, p4=9, p5=50, p6=10)
    )
    assert rows_of(
        inventory.build_alerts(entries_df, threshold), "id", "threshold"
    ) == [(n, threshold) for n in ids]


def test_top_level_and_wrapped_arrays_decode_identically(spark):
    record = '{"stock_quantity" : 2, "id":7,\n"name":"caf\\u00e9 \\"id\\":\\"1\\""}'
    bodies = [
        f"\r\n\t [{record}] ",
        f'{{"message": [1, "]"], "data": [{record}], "success": false}}',
    ]
    actual = rows_of(
        inventory.get_product_records(normalize_payloads(spark, *bodies)),
        "id",
        "name",
        "sku",
        "stock_quantity",
    )
    assert actual == [(7, 'café "id":"1"', "N/A", 2.0)] * 2


def test_rejects_payloads_without_valid_array_of_objects(spark):
    bodies = [
        *BAD_PAYLOADS,
        " ",
        "[][]",
        "[],[]",
        "[]]",
        "[[]]",
        '[""]',
        '{"data": ""}',
        '{"data": "[]"}',
        '{"data": []}}',
        '{"data": [],}',
        '[{"id": 1},]',
        '[{"stockQuantity": NaN}]',
        '[{"stockQuantity": 01.5}]',
        '[{"stockQuantity": 1.}]',
        '[{"stockQuantity": 1.5.2}]',
        '[{"name": "bad \\x escape", "stockQuantity": 1}]',
        '[{"name": "raw\nline break", "stockQuantity": 1}]',
        '{"message": "bad \\x escape", "data": []}',
        '[{"id":1,"stockQuantity":1}]],"x":[[]',
        '{"data":[{"id":2,"stockQuantity":1}]}],"more":[1',
        '[],[{"a":""}]]}',
    ]
    entries_df = normalize_payloads(spark, *bodies)
    assert rows_of(entries_df, "response_id", "position", "reason") == [
        (response_id, 0, "bad_payload") for response_id in range(len(bodies))
    ]


def parse_reference_objects(payload, **options):
    """Parse records as strict JSON with Python's parser, returning None for an invalid payload."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        body = json.loads(payload, parse_constant=reject_constant, **options)
    except ValueError:
        return None
    records = body.get("data") if isinstance(body, dict) else body
    if not isinstance(records, list) or not all(
        isinstance(record, dict) for record in records
    ):
        return None
    return records


def parse_reference_records(payload):
    """Return the expected (id, name, stock_text) for each record, or None for an invalid payload."""
    records = parse_reference_objects(payload, parse_float=str)
    return records and [
        (
            record["id"] if isinstance(record.get("id"), int) else None,
            record.get("name", "Unknown"),
            (
                None
                if (stock := record.get("stockQuantity", record.get("stock_quantity")))
                is None
                else str(stock)
            ),
        )
        for record in records
    ]


def test_decoding_fuzzed_payloads_matches_python_json_parser(spark):
    records_json = r"""[{"id":17,"name":"a\"\u00e9","stockQuantity":12.50,"x":{"id":"1","y":[true]}},
        {"id":"2","stock_quantity":3e1,"id" : 5,"stockQuantity":null},
        {"\u0069d":"9","stockQua\u006Etit\u0079":1.10}]"""
    suffixes = [""] * 12 + [
        "]}",
        '],"x":[[]',
        '],"values":[[]',
        '],"complete":true}',
        ",[]",
        '],"corrupt":[1',
    ]
    rng, fuzzed_payloads = random.Random(1), []
    for _ in range(6000):
        chars = list(
            rng.choice(
                [records_json, f'{{"ok":[1.5,"b"],"data":{records_json},"message":""}}']
            )
        )
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(chars) + 1)
            chars[offset : offset + rng.randint(0, 1)] = rng.choices(
                '[]{}",:\\ \n1.e', k=rng.randint(0, 1)
            )
        fuzzed_payloads.append("".join(chars) + rng.choice(suffixes))

    actual = [[] for _ in fuzzed_payloads]
    for row in sorted(normalize_payloads(spark, *fuzzed_payloads).collect()):
        if row.reason == "bad_payload":
            actual[row.response_id] = None
        elif row.position:
            actual[row.response_id].append((row.id, row.name, row.stock_text))
    assert [
        body
        for body, records in zip(fuzzed_payloads, actual)
        if records != parse_reference_records(body)
    ] == []
    assert 1000 < actual.count(None) < 5000

    decoded_df = inventory.decode(
        make_table_df(
            spark,
            INVENTORY_POLLS,
            [make_poll_row(*response) for response in enumerate(fuzzed_payloads)],
        )
    )
    for row in decoded_df.where("position > 0").collect():
        expected = parse_reference_objects(fuzzed_payloads[row.response_id])[
            row.position - 1
        ]
        text_keys = {
            key
            for key, value in expected.items()
            if value is None or isinstance(value, str)
        }
        assert {
            key: text if key in text_keys else json.loads(text)
            for key, text in row.record.items()
        } == expected


def test_decode_preserves_numeric_precision_and_json_types(spark):
    cases = {
        "12345678.50": ("number", Decimal("12345678.5")),
        "0.00000001": ("number", Decimal("0.00000001")),
        "123456789012345678901234567890.125": (
            "number",
            Decimal("123456789012345678901234567890.125"),
        ),
        "-1.50E+2": ("number", -150.0),
        "7": ("number", 7),
        '"7"': ("string", "7"),
        '""': ("string", ""),
        '"[1.50]"': ("string", "[1.50]"),
        "true": ("boolean", True),
        '"|7"': ("string", "|7"),
        r'[1.50,"|2","|\"|"]': ("array", [Decimal("1.5"), "|2", '|"|']),
        '{"":12345678.50}': ("object", {"": Decimal("12345678.5")}),
        '{"a":1,"a":2}': ("string", '{"a":1,"a":2}'),
    }
    body = ",".join(
        f'{{"price": 1, "none": null, "price" : {literal}}}' for literal in cases
    )
    decoded_df = inventory.decode(
        make_table_df(
            spark, INVENTORY_POLLS, [make_poll_row(1, f'{{"data": [{body}]}}')]
        )
    )
    actual = (
        decoded_df.withColumn("kind", payloads.json_type(decoded_df["values"]["price"]))
        .orderBy("position")
        .collect()
    )
    assert [row.record for row in actual] == [
        {"none": None, "price": literal.strip('"')} for literal in cases
    ]
    with localcontext(prec=38):
        assert [
            (row.kind, row["values"]["price"].toPython()) for row in actual
        ] == list(cases.values())
    assert ("none", "null", len(cases)) in rows_of(
        inventory.profile_field_types(decoded_df), "field", "json_type", "records"
    )


@pytest.mark.parametrize("status", [None, 400, 503])
def test_rejects_failed_request_regardless_of_payload(spark, status):
    entries_df = normalize_payloads(spark, make_stock_records(p1=0), status=status)
    assert rows_of(entries_df, "position", "id", "reason") == [
        (0, None, "failed_request")
    ]


def test_empty_array_is_valid_response(spark):
    entries_df = normalize_payloads(spark, [], {"data": []})
    assert inventory.get_rejects(entries_df).isEmpty()
    assert rows_of(inventory.compute_poll_counts(entries_df).drop("polled_at")) == [
        (2, 0, 0, 0, 0, 0)
    ]


def test_parses_and_validates_stock_quantity(spark):
    cases = {
        '"stockQuantity": null, "stock_quantity": 2': (None, "missing_stock"),
        '"stock_quantity": 2, "stockQuantity": 5': (5.0, None),
        '"StockQuantity": 1': (None, "missing_stock"),
        '"shelf": {"stockQuantity": 1.5}': (None, "missing_stock"),
        '"stockQuantity": -2.5e0': (-2.5, None),
        '"stockQuantity": "-3"': (-3.0, None),
        **{
            f'"stockQuantity": {value}': (None, "invalid_stock")
            for value in (
                '""',
                '"x"',
                '"NaN"',
                '"Infinity"',
                '"3d"',
                '"0x1p1"',
                '"-"',
                "1e999",
                "true",
                "[1]",
            )
        },
    }
    entries_df = normalize_payloads(
        spark, "[" + ",".join(f"{{{fields}}}" for fields in cases) + "]"
    )
    assert [
        row[1:] for row in rows_of(entries_df, "position", "stock_quantity", "reason")
    ] == list(cases.values())


def test_non_bigint_ids_become_null(spark):
    ids = [2**63 - 1, -4, "7", 7.0, 2**63, None, True, [7]]
    actual = rows_of(
        normalize_payloads(spark, [{"id": value} for value in ids] + [{}]),
        "position",
        "id",
    )
    assert [value for _, value in actual] == [2**63 - 1, -4] + [None] * 7


def test_alert_messages_distinguish_missing_and_null_fields(spark):
    entries_df = normalize_payloads(
        spark,
        [{"stockQuantity": 2.9}, {"name": None, "sku": "%s", "stockQuantity": -0.5}],
    )
    assert rows_of(
        inventory.build_alerts(entries_df), "position", "name", "message"
    ) == [
        (1, "Unknown", "LOW STOCK — 'Unknown' (SKU: N/A) | Stock: 2 | Threshold: 10"),
        (2, None, "LOW STOCK — 'None' (SKU: %s) | Stock: 0 | Threshold: 10"),
    ]


def build_low_stock_digest(spark, *bodies, **fields):
    return inventory.digest(
        inventory.get_low_stock_records(normalize_payloads(spark, *bodies, **fields))
    )


def test_digest_has_header_and_one_section_per_alert(spark):
    body = '[{"name": "Widget \\"A\\"", "sku": null, "stockQuantity": 2.50}]'
    [message] = build_low_stock_digest(
        spark, body, at=datetime(2025, 3, 9, 2, 30, 59)
    ).collect()
    fields = [
        '*Product:*\nWidget "A"',
        "*SKU:*\nNone",
        "*Current Stock:*\n2.50 units",
        "*Threshold:*\n10 units",
    ]
    summary = "*1 product(s)* are below the reorder threshold as of 2025-03-09 02:30."
    assert json.loads(message.payload)["blocks"] == [
        {
            "type": "header",
            "text": {
                "type": "plain_text",
                "text": "⚠️  Low Stock Alert",
                "emoji": True,
            },
        },
        {"type": "section", "text": {"type": "mrkdwn", "text": summary}},
        {"type": "divider"},
        {
            "type": "section",
            "fields": [{"type": "mrkdwn", "text": text} for text in fields],
        },
    ]


def test_digest_is_paginated_in_ingestion_order(spark):
    bodies = [
        [{"sku": str(9 * response_id + n), "stockQuantity": 1} for n in range(9)]
        for response_id in range(10)
    ]
    pages = rows_of(
        build_low_stock_digest(spark, *bodies),
        "page",
        "alert_count",
        "page_alerts",
        "payload",
    )
    assert [page[:3] for page in pages] == [(1, 90, 40), (2, 90, 40), (3, 90, 10)]
    sections = [block for page in pages for block in json.loads(page[3])["blocks"][3:]]
    assert [section["fields"][1]["text"] for section in sections] == [
        f"*SKU:*\n{n}" for n in range(90)
    ]


def test_digest_is_empty_without_alerts(spark):
    assert build_low_stock_digest(spark, make_stock_records(p1=50)).isEmpty()
