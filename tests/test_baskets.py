import random
from collections import Counter
from itertools import permutations

import pytest

from tallyshelf.operators import baskets
from tests.building import OrderLine, make_store, rows_of


def brute_force_companions(orders):
    pair_counts = Counter(
        pair for basket in orders for pair in permutations(set(basket), 2)
    )
    ranked = sorted(
        (product, -count, companion)
        for (product, companion), count in pair_counts.items()
        if count >= 2
    )
    ranks, rows = Counter(), []
    for product, negated_count, companion in ranked:
        ranks[product] += 1
        rows.append((product, ranks[product], companion, -negated_count))
    return [row for row in rows if row[1] <= 5]


def collect_companions(spark, orders, **options):
    lines = [
        OrderLine(order_id, product)
        for order_id, basket in enumerate(orders)
        for product in basket
    ]
    companions_df = baskets.find_co_purchased_products(
        make_store(spark, lines), **options
    )
    return rows_of(companions_df, "product_id", "rank", "companion_id", "shared_orders")


@pytest.mark.parametrize("bulk_size", [1, 4, 20, 100])
def test_matches_brute_force_for_any_bulk_size(spark, bulk_size):
    rng = random.Random(11)
    orders = [rng.choices(range(40), k=rng.choice([1, 2, 3, 4, 9])) for _ in range(60)]
    orders += [range(70), range(10, 70), range(0, 70, 2)]
    assert collect_companions(
        spark, orders, bulk_size=bulk_size
    ) == brute_force_companions(orders)


def test_full_catalog_orders_are_not_exploded_into_pairs(spark):
    # Exploding the two full-catalog orders into pairs would produce 1.8 billion rows.
    actual = collect_companions(spark, [range(30_000), range(30_000), [29_998, 29_999]])
    assert len(actual) == 5 * 30_000
    assert [row[2:] for row in actual[-5:]] == [
        (29_998, 3),
        (0, 2),
        (1, 2),
        (2, 2),
        (3, 2),
    ]


def test_prunes_most_candidate_pairs_for_distinct_bulk_orders(spark, monkeypatch):
    rng = random.Random(3)
    candidate_counts = []
    original_candidate_pairs = baskets.candidate_pairs
    catalog = rng.sample(range(10**6), 3000)
    orders = [
        [product for rank, product in enumerate(catalog, 1) if rng.random() < 60 / rank]
        for _ in range(30)
    ]

    def candidate_pairs_spy(*args):
        candidate_counts.append(original_candidate_pairs(*args).count())
        return original_candidate_pairs(*args)

    monkeypatch.setattr(baskets, "candidate_pairs", candidate_pairs_spy)
    assert collect_companions(spark, orders) == brute_force_companions(orders)
    assert sum(candidate_counts) < sum(len(basket) ** 2 for basket in orders) / 3
