import hashlib
import zlib
from collections import defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tallyshelf.llm import sharding
from tallyshelf.llm.queries import balanced_shards
from tallyshelf.llm.sharding import assign_shards, pack, write_shards
from tests.building import rows_of
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    generate_text,
    with_edge_case_rows,
    split_words,
)


def group_by_shard(assignments_df):
    shards = defaultdict(list)
    for row in assignments_df.collect():
        shards[row.shard].append(row)
    for rows in shards.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
    return shards


def compute_relative_range(shards, metric_fn):
    totals = [sum(map(metric_fn, rows)) for rows in shards.values()]
    return (max(totals) - min(totals)) / np.mean(totals)


def test_sample_shards_balance_bytes_tokens_and_rows_and_colocate_duplicates(
    spark, sample_dir
):
    shards = group_by_shard(balanced_shards(spark, sample_dir))
    assert set(shards) == set(range(16))
    assert compute_relative_range(shards, lambda row: row.size) < 0.005
    assert compute_relative_range(shards, lambda row: row.n_tokens) < 0.03
    assert compute_relative_range(shards, lambda row: 1) < 0.15
    fingerprints = [
        {(row.text_crc32, row.size) for row in rows} for rows in shards.values()
    ]
    assert sum(map(len, fingerprints)) == len(set.union(*fingerprints))


def test_edge_case_rows_are_measured_and_assigned_regardless_of_partitioning(spark):
    rows = with_edge_case_rows(
        [
            *(generate_text(seed, 30) for seed in range(600)),
            generate_text("long", 100_000),
        ]
    )
    documents_df = make_documents_df(spark, rows)
    assignments_df = assign_shards(documents_df, shards=3, lane_groups=100)
    encoded = [
        (doc_id, (text or "").encode(), split_words(text)) for doc_id, text in rows
    ]
    expected = sort_rows(
        (doc_id, len(data) + 1, len(words), zlib.crc32(data))
        for doc_id, data, words in encoded
    )
    assert (
        rows_of(assignments_df, "doc_id", "size", "n_tokens", "text_crc32") == expected
    )
    assert set(group_by_shard(assignments_df)) == {0, 1, 2}
    assert rows_of(
        assign_shards(documents_df.repartition(5), shards=3, lane_groups=100)
    ) == rows_of(assignments_df)


def test_only_oversized_groups_are_split_across_shards(spark):
    rng = Random(1)
    texts = [generate_text("hot", 40)] * 2000 + [generate_text("warm", 40)] * 400
    texts += [generate_text(seed, rng.randrange(1, 90)) for seed in range(3600)]
    shards = group_by_shard(
        assign_shards(
            make_documents_df(spark, enumerate(texts)), shards=8, lane_groups=1000
        )
    )
    assert compute_relative_range(shards, lambda row: row.size) < 0.01
    assert (
        sum(any(2000 <= row.doc_id < 2400 for row in rows) for rows in shards.values())
        == 1
    )


@pytest.mark.parametrize(("split", "parts"), [(True, [35, 35]), (False, [70])])
def test_slightly_oversized_group_is_halved_and_flagged_only_if_splitting_enabled(
    spark, split, parts
):
    texts = ["copy 0000"] * 70 + [f"text {i:04}" for i in range(930)]
    assignments_df = assign_shards(
        make_documents_df(spark, enumerate(texts)), split_oversized=split
    )
    assert rows_of(
        assignments_df.where("doc_id < 70").groupBy("shard").count(), "count"
    ) == [(count,) for count in parts]
    assert rows_of(assignments_df.where("is_split"), "doc_id") == [
        (doc_id,) for doc_id in range(70 * split)
    ]


def test_single_lane_matches_greedy_reference_and_multiple_lanes_stay_balanced(spark):
    rng = Random(2)
    weights = list(sharding.BALANCE_WEIGHTS.values())
    texts = [
        f"{seed} {generate_text(seed, rng.randrange(1, 60))}" for seed in range(2000)
    ]
    demands = [(len(text) + 1, len(text.split()), 1) for text in texts]
    remaining = [sum(dimension) for dimension in zip(*demands)]
    capacity = [[total / 4 for total in remaining] for _ in range(4)]
    expected = {}

    def largest_first_key(doc_id):
        size = sum(
            demand * weight / total
            for demand, weight, total in zip(demands[doc_id], weights, remaining)
        )
        return -size, hashlib.sha256(texts[doc_id].encode()).digest()

    for doc_id in sorted(range(len(texts)), key=largest_first_key):
        scaled = [
            demand * weight / total**2
            for demand, weight, total in zip(demands[doc_id], weights, remaining)
        ]
        dot_products = [
            sum(free * demand for free, demand in zip(shard, scaled))
            for shard in capacity
        ]
        best_shard = expected[doc_id] = dot_products.index(max(dot_products))
        capacity[best_shard], remaining = (
            [amount - demand for amount, demand in zip(sizes, demands[doc_id])]
            for sizes in (capacity[best_shard], remaining)
        )

    documents_df = make_documents_df(spark, enumerate(texts))
    assert (
        dict(rows_of(assign_shards(documents_df, shards=4), "doc_id", "shard"))
        == expected
    )
    assert (
        compute_relative_range(
            group_by_shard(assign_shards(documents_df, shards=4, lane_groups=200)),
            lambda row: row.size,
        )
        < 0.002
    )


def test_empty_input_writes_no_shards(spark, output_dir):
    write_shards(make_documents_df(spark, []), output_dir)
    assert [path for path in Path(output_dir).iterdir() if path.is_dir()] == []


def test_skewed_group_is_not_shuffled_to_single_partition(spark, settings, monkeypatch):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    partition_sizes = []
    original_rank_within = sharding.rank_within

    def spy_rank_within(df, *args):
        partition_sizes.extend(
            count for _, count in df.groupBy(spark_partition_id()).count().collect()
        )
        return original_rank_within(df, *args)

    monkeypatch.setattr(sharding, "rank_within", spy_rank_within)
    half_empty_expr = "if(id % 2 = 0, '', md5(bin(id))) AS text"
    assignments_df = assign_shards(
        spark.range(6000, numPartitions=6).selectExpr("id AS doc_id", half_empty_expr),
        shards=4,
    )
    assert rows_of(
        assignments_df.where("size = 1").groupBy("shard").count(), "count"
    ) == [(3000,)]
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 3000


def test_pack_assigns_demand_to_shard_with_highest_dot_product():
    capacity = np.array([[10, 9, 1], [10, 1, 9]])
    assert pack(np.array([[10, 1, 9], [10, 9, 1]]), capacity).tolist() == [1, 0]


def test_write_shards_preserves_all_rows_and_columns(spark, output_dir):
    documents_df = make_documents_df(
        spark, with_edge_case_rows([generate_text(seed, 30) for seed in range(40)])
    )
    write_shards(documents_df, output_dir, shards=4)
    written_df = spark.read.parquet(output_dir)
    assert rows_of(written_df, *documents_df.columns) == rows_of(documents_df)
    assert rows_of(written_df.select("shard_").distinct()) == [(0,), (1,), (2,), (3,)]
