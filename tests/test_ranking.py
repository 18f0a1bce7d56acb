import random
from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, desc, row_number

from tallyshelf.operators import ranking
from tests.building import rows_of, make_df


@pytest.fixture
def scores(spark, settings):
    """Return scores with one skewed group and many ties, disabling coalescing to keep all eight partitions."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(3)
    rows = [
        (rng.choice([0, 5, 5, 5, 5, 7, row_id]), row_id, rng.randrange(20))
        for row_id in range(900)
    ]
    return make_df(spark, "team int, id int, score bigint", rows)


def test_rank_within_matches_row_number_window(scores):
    sort_cols = [desc("score"), col("id")]
    expected_df = scores.withColumn(
        "rank", row_number().over(Window.partitionBy("team").orderBy(sort_cols))
    )
    assert rows_of(ranking.rank_within(scores, ["team"], sort_cols)) == rows_of(
        expected_df
    )


def test_running_totals_accumulate_across_partitions(scores):
    sorted_rows = sorted(scores.collect(), key=lambda row: (-row.score, row.id))
    running_totals = list(accumulate(row.score for row in sorted_rows))
    actual_df = ranking.with_running_totals(scores, [desc("score"), "id"], col("score"))
    assert rows_of(actual_df, "rank", "id", "running_total", "grand_total") == [
        (rank, row.id, total, running_totals[-1])
        for rank, (row, total) in enumerate(zip(sorted_rows, running_totals), 1)
    ]
