from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyshelf.llm import tallies
from tallyshelf.llm.packs import int64_schema, pack_columns, unpack_table
from tallyshelf.llm.tallies import PAYLOADS_SCHEMA, Tally, read_responses, sum_by
from tests.building import rows_of, make_df
from tests.llm.corpus import generate_text

WORD_COUNT_SCHEMA = pa.schema({"word": pa.binary(), "count": pa.int64()})
KEY_STRATEGY = st.sampled_from([0, 1, 2, 2**31, 2**40 + 1, 2**63 - 1])


def make_word_count_table(counts):
    return pa.table(
        [[word for word, _ in counts], [count for _, count in counts]],
        schema=WORD_COUNT_SCHEMA,
    )


@given(
    st.lists(
        st.lists(
            st.tuples(st.binary(max_size=300), st.integers(0, 2**63 - 1)), max_size=5
        ),
        max_size=3,
    )
)
def test_pack_unpack_round_trip(tables):
    payloads = pa.array(
        [pack_columns(make_word_count_table(rows)) for rows in tables], pa.binary()
    )
    assert unpack_table(payloads, WORD_COUNT_SCHEMA) == make_word_count_table(
        sum(tables, [])
    )


@given(
    st.lists(
        st.tuples(
            KEY_STRATEGY,
            st.sampled_from([b"", b"a", b"b"]),
            KEY_STRATEGY,
            st.integers(0, 2**50),
        ),
        max_size=30,
    )
)
def test_sum_by_is_exact_for_wide_composite_keys(rows):
    schema = pa.schema(
        {
            "head": pa.int64(),
            "word": pa.binary(),
            "tail": pa.int64(),
            "count": pa.int64(),
        }
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    totals, group_ids = sum_by(table, schema.names[:3])
    actual = [tuple(total.values()) for total in totals.to_pylist()]
    assert len(actual) == len({row[:3] for row in rows})
    for row, group_id in zip(rows, group_ids):
        assert actual[group_id] == (
            *row[:3],
            sum(other[3] for other in rows if other[:3] == row[:3]),
        )


@pytest.mark.parametrize("radix, hops", [(5, 1), (2, 3)])
def test_each_sender_receives_exact_global_totals_for_its_keys(spark, radix, hops):
    tally = Tally(WORD_COUNT_SCHEMA, ["word"], radix, hops)
    response_schema = int64_schema("count")
    blocks = [
        Counter(generate_text(seed, 30 * seed).encode().split()) for seed in range(12)
    ]
    partitioned_blocks = [
        tally.deal(make_word_count_table(block.items())) for block in blocks
    ]
    senders_df = make_df(
        spark,
        f"sender long, {PAYLOADS_SCHEMA}",
        enumerate(payloads[0].as_py() for payloads, _ in partitioned_blocks),
    )
    expected = sum(blocks, Counter())
    output_schema = "word binary, count long"

    def decode_responses(responses):
        totals = read_responses(responses, response_schema)["count"].to_pylist()
        return pa.table({"sender": responses["sender"][:1], "totals": [totals]})

    def report_totals(_, totals):
        return totals

    assert rows_of(tally.totals(senders_df, report_totals, output_schema)) == sorted(
        expected.items()
    )
    totals_df, grouped_responses = tally.settle(
        senders_df,
        lambda _, table: table.select(["count"]),
        response_schema,
        report_totals,
        output_schema,
    )
    assert rows_of(totals_df) == sorted(expected.items())
    totals_by_sender = dict(
        rows_of(
            grouped_responses.applyInArrow(
                decode_responses, "sender long, totals array<long>"
            )
        )
    )
    for sender_id, (block, (_, positions)) in enumerate(
        zip(blocks, partitioned_blocks)
    ):
        assert [totals_by_sender[sender_id][position] for position in positions] == [
            expected[word] for word in block
        ]


@pytest.mark.parametrize("buckets", [100, 5_000, 20_000_000])
def test_payloads_per_block_are_bounded_by_fan_out(buckets):
    tally = Tally.over(buckets, int64_schema("key", "count"), ["key"])
    payloads, _ = tally.deal(
        pa.table({"key": np.arange(100_000), "count": np.ones(100_000, np.int64)})
    )
    assert tally.buckets >= buckets
    assert len(payloads[0]) <= tallies.FAN_OUT
