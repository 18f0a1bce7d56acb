"""Synthetic store dataset of edge cases, with dates that match the built-in queries' defaults.

It includes IDs wider than 32 bits, orphaned foreign keys, a hot product on a third of all line items,
a bulk order, orders exactly on every period boundary, and deliberately malformed text and JSON.
"""

import json
import random
from datetime import datetime, timedelta

from tallyshelf.sources.tables import (
    INVENTORY_POLLS,
    ORDER_FEED,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
)
from tests.building import land

BASE_ID = 2**40
PRODUCT_IDS = [BASE_ID + 7 * i for i in range(300)]
SOLD_PRODUCT_IDS = PRODUCT_IDS[:14]
UNLISTED_PRODUCT_ID = BASE_ID - 1

PRODUCT_NAMES = [
    "",
    " ",
    "NULL",
    ' a "quoted", name ',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "crème 🍮",
    "%s",
]
CUSTOMERS = [
    None,
    "",
    "  ",
    "Walk-in",
    "Walk-in",
    " WALK-IN ",
    "Émile",
    "émile ",
    "Bo",
    "Cy\t",
]
STATUSES = [None, "", "Pending ", "pending", "Delivered", "CANCELLED", "Unknown"]
BOUNDARY_TIMESTAMPS = [
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 11),
    datetime(2025, 3, 27, 2),
    datetime(2025, 3, 28, 23, 30),
    datetime(2025, 4, 1, 23, 30),
    datetime(2025, 6, 9),
    datetime(2025, 6, 25, 2),
    datetime(2025, 6, 26, 23, 30),
    datetime(2025, 6, 29),
    datetime(2025, 6, 30),
    datetime(2025, 6, 30, 9, 30),
    datetime(2025, 6, 30, 10),
    datetime(2025, 7, 1, 23),
]
BAD_PAYLOADS = [
    None,
    "",
    "null",
    "7",
    "<html>Back soon</html>",
    '{"data": null}',
    '{"data": {"id": 1, "stockQuantity": 1}}',
    '{"Data": []}',
    '{"id": 1, "stockQuantity": 1}',
    '[{"id": 1, "stockQuantity": 1}, 5]',
    '[{"id": 1, "stockQuantity": 1}, null]',
    '[{"id": 1, "stockQuantity": 1}] and more',
    '{"data": [{"id": 1, "stockQuantity": 1}], "message": "cut of',
    "[{'id': 1, 'stockQuantity': 1}]",
]
EDGE_CASE_FIELDS = [
    {"stockQuantity": None, "stock_quantity": 2},
    {"stockQuantity": "4"},
    {"stockQuantity": "recount"},
    {"stockQuantity": ""},
    {"stockQuantity": True},
    {"stockQuantity": 2.5},
    {"stockQuantity": -0.5},
    {"stockQuantity": 3.0, "name": None, "sku": None},
    {"id": str(BASE_ID), "stockQuantity": 1},
    {"id": 1.5, "stockQuantity": 1},
    {"backroom": {"id": 3, "stockQuantity": 0}},
]


def write_incremental_batches(data_dir, parts, shuffled=False):
    """Write the store tables, then one batch of the order feed and inventory polls per iteration."""
    rng = random.Random(7)
    orders, items = _orders(rng)
    land(data_dir, PRODUCTS, _generate_products(rng))
    land(data_dir, ORDERS, orders)
    land(data_dir, ORDER_ITEMS, items)
    incremental_sources = [
        (ORDER_FEED, _generate_feed(rng, orders, items)),
        (INVENTORY_POLLS, _generate_polls(rng)),
    ]
    if shuffled:
        for _, rows in incremental_sources:
            rng.shuffle(rows)
    for batch_index in range(parts):
        for table, rows in incremental_sources:
            land(
                data_dir,
                table,
                rows[
                    batch_index
                    * len(rows)
                    // parts : (batch_index + 1)
                    * len(rows)
                    // parts
                ],
            )
        yield


def write(data_dir):
    next(write_incremental_batches(data_dir, parts=1))
    return str(data_dir)


def _generate_products(rng):
    stock_levels = [None, -4, 0, 2, 9, 10, 40]
    return [
        (
            product_id,
            PRODUCT_NAMES[i % len(PRODUCT_NAMES)],
            f"00{i % 290}",
            rng.choice(stock_levels),
            i % 5 * 1.2345,
            None,
        )
        for i, product_id in enumerate(PRODUCT_IDS)
    ]


def _orders(rng):
    microsecond = timedelta(microseconds=1)
    timestamps = [
        boundary + offset * microsecond
        for boundary in BOUNDARY_TIMESTAMPS
        for offset in (-1, 0, 0)
    ]
    timestamps += [
        datetime(2025, 7, 1) - timedelta(minutes=rng.randrange(150 * 1440))
        for _ in range(700)
    ]
    timestamps += [
        datetime(2025, 6, 30) + timedelta(minutes=5 * rng.randrange(288))
        for _ in range(60)
    ]
    orders, items = [], []

    def add_order(ordered_at, customer, basket):
        order_id = BASE_ID + rng.randrange(10**9)
        total = sum(quantity * price for _, quantity, price in basket) + rng.choice(
            [0, 0, 0.01, -0.0101, 5]
        )
        orders.append(
            (order_id, ordered_at, round(total, 4), rng.choice(STATUSES), customer)
        )
        items.extend(
            (BASE_ID + 3 * len(items), order_id, *line_item) for line_item in basket
        )

    def generate_line_item():
        product_id = (
            SOLD_PRODUCT_IDS[0]
            if rng.random() < 1 / 3
            else rng.choice([*SOLD_PRODUCT_IDS, UNLISTED_PRODUCT_ID])
        )
        quantity = rng.choices(
            [1, 2, 3, 0, -1, 12, 40, 60_000], [500, 200, 80, 15, 25, 9, 4, 1]
        )[0]
        price = rng.choices([4.995, 3.5, 0.0, 49.95, 0.0025], [60, 30, 1, 1, 1])[0]
        return (
            (product_id, 1, 2.0)
            if product_id == SOLD_PRODUCT_IDS[-1]
            else (product_id, quantity, price)
        )

    for ordered_at in timestamps:
        customer, basket = rng.choice(CUSTOMERS), [
            generate_line_item() for _ in range(rng.choice([0, 1, 1, 2, 3, 6]))
        ]
        add_order(ordered_at, customer, basket)
        if rng.random() < 0.1 and ordered_at < BOUNDARY_TIMESTAMPS[-2]:
            duplicated_at = (
                ordered_at
                + timedelta(minutes=rng.choice([0, 10]))
                + rng.choice([0, 1]) * microsecond
            )
            add_order(duplicated_at, customer and customer.upper(), basket[::-1])
    add_order(
        datetime(2025, 5, 5),
        "Trade",
        [(product_id, 1, 1.0) for product_id in PRODUCT_IDS[:280]],
    )
    add_order(
        datetime(2025, 5, 6),
        "Trade",
        [(product_id, 1, 1.0) for product_id in PRODUCT_IDS[10:275]],
    )
    add_order(
        datetime(2025, 2, 1),
        "Trade",
        [(product_id, 1, 1.0) for product_id in PRODUCT_IDS[280:290]],
    )
    add_order(datetime(2025, 7, 20), "Bo", [(UNLISTED_PRODUCT_ID, 1, 1.0)])
    items += [
        (1, 5, SOLD_PRODUCT_IDS[0], 900, 1.0),
        (2, 5, UNLISTED_PRODUCT_ID, 1, 1.0),
        (3, 5, PRODUCT_IDS[-1], 1, 1.0),
    ]
    rng.shuffle(items)
    return orders, items


def _generate_feed(rng, orders, items):
    orders_by_id = {
        order_id: (ordered_at, customer)
        for order_id, ordered_at, _, _, customer in orders
    }
    rows = []
    for line_id, order_id, *line_item in items:
        ordered_at, customer = orders_by_id.get(order_id, (datetime(2025, 6, 20), None))
        if ordered_at < datetime(2025, 6, 8) or rng.random() < 0.03:
            continue
        deadline = ordered_at.replace(
            hour=23, minute=0, second=0, microsecond=0
        ) + timedelta(days=1)
        arrival_times = [
            ordered_at,
            deadline - timedelta(microseconds=1),
            deadline,
            ordered_at + timedelta(days=9),
        ]
        row = [
            line_id,
            rng.choices(arrival_times, [20, 1, 1, 1])[0],
            order_id,
            ordered_at,
            customer,
            *line_item,
        ]
        if rng.random() < 0.08:
            row[rng.randrange(2, 8)] = None
        elif rng.random() < 0.03:
            row[6] += 30
        rows.append(tuple(row))
    rows.sort(key=lambda row: row[1])
    return rows + rng.sample(rows, 40) + [rows[5]] * 200


def _generate_polls(rng):
    def generate_record(product_id):
        stock_key = rng.choice(["stockQuantity", "stock_quantity", "stockQuantity"])
        fields = {
            "id": product_id,
            "name": rng.choice(PRODUCT_NAMES),
            "sku": "007",
            stock_key: rng.randrange(-2, 25),
        }
        if rng.random() < 0.15:
            fields |= rng.choice(EDGE_CASE_FIELDS)
        if rng.random() < 0.08:
            del fields[rng.choice(list(fields))]
        return fields

    responses = []
    for slot in (*range(-2, 21), *range(25, 48)):
        polled_at = datetime(2025, 6, 30) + timedelta(minutes=30 * slot)
        snapshot_ids = (
            PRODUCT_IDS[:200] if slot == 3 else [*SOLD_PRODUCT_IDS, UNLISTED_PRODUCT_ID]
        )
        for product_ids in (snapshot_ids, rng.choices(SOLD_PRODUCT_IDS, k=3), []):
            records = [generate_record(product_id) for product_id in product_ids]
            body = rng.choice([records, {"success": False, "data": records}])
            payload = json.dumps(
                body, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
            )
            status = rng.choices([200, 399, 400, None], [20, 1, 1, 1])[0]
            responses.append(
                (slot + rng.choice([0, 0, 0, 5]), polled_at, status, f"\n {payload}\t")
            )
        responses.append((slot, polled_at, 200, BAD_PAYLOADS[slot % len(BAD_PAYLOADS)]))
    responses.sort(key=lambda response: response[0])
    return [(BASE_ID + 2 * i, *response[1:]) for i, response in enumerate(responses)]
