"""Exact sum-by-key aggregation over the blocks of a corpus, with a response to each block for every key it sent.

Shuffling one row per distinct word or phrase per block would take many times the size of the texts. Instead, each
block sends one payload of keys and counts to each of at most `FAN_OUT` receivers. If there are more buckets than
that, the receivers act as relays that partially aggregate their input and forward it in the same way. Neither the
number of payloads per block nor the size of a group then grows with the corpus, even for a key present in every block.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    xxhash64,
)

from tallyshelf.llm.batches import lengths_to_offsets, run_start_mask, splitmix64
from tallyshelf.llm.packs import pack_row_ranges, packed_row_count, unpack_table
from tallyshelf.sinks.staging import stage

FAN_OUT = 1024
# Approximate amount of text whose words or phrases are counted in one bucket.
TEXT_BYTES_PER_BUCKET = 8 << 20
MIN_BUCKETS = 8
PAYLOADS_SCHEMA = "packs array<binary>"

_RESPONSE_SCHEMA = "sender long, receiver long, pack binary"

# Maps a bucket id and the bucket's totals (one row per key) to a result table.
TotalsCallback = Callable[[int, pa.Table], pa.Table]


@dataclass(frozen=True)
class Tally:
    """Sums rows of `schema` by `keys` in `radix ** hops` buckets. Each hop resolves one digit of a key's bucket id.

    Senders are DataFrames with a unique `sender` column and the payloads from `deal` (see `PAYLOADS_SCHEMA`).
    A key's bucket is derived from its hash, or from the number that `route` returns for each row.
    """

    schema: pa.Schema
    keys: Sequence[str]
    radix: int
    hops: int
    route: Callable[[pa.Table], np.ndarray] | None = None

    @classmethod
    def over(
        cls,
        buckets: int,
        schema: pa.Schema,
        keys: Sequence[str],
        route: Callable | None = None,
    ) -> "Tally":
        """Create a `Tally` with at least the given number of buckets."""
        hops = next(hops for hops in count(1) if FAN_OUT**hops >= buckets)
        return cls(schema, keys, math.ceil(buckets ** (1 / hops)), hops, route)

    @property
    def buckets(self) -> int:
        return self.radix**self.hops

    def deal(self, rows: pa.Table, hop: int = 0) -> tuple[pa.Array, np.ndarray]:
        """Partition one sender's rows by receiver. Return its `packs` and each row's index in the responses."""
        routing_keys = (
            self.route(rows) if self.route else hash_rows(rows.select(self.keys))
        )
        digits = (routing_keys // self._lanes(hop) % self.radix).astype(np.uint16)
        order = np.argsort(digits, kind="stable")
        sizes = np.bincount(digits)
        response_indices = np.empty_like(order)
        response_indices[order] = np.arange(len(order))
        payloads = iter(
            pack_row_ranges(
                rows.select(self.schema.names).take(order),
                lengths_to_offsets(sizes[sizes > 0]),
            )
        )
        return (
            pa.array(
                [[next(payloads) if size else None for size in sizes]],
                pa.list_(pa.binary()),
            ),
            response_indices,
        )

    def totals(
        self, senders: DataFrame, report_fn: TotalsCallback, report_schema: str
    ) -> DataFrame:
        """Sum by key and return the rows that `report_fn` produces for each bucket."""
        for hop in range(self.hops - 1):
            senders = self._relayed(senders, hop)

        def reduce_bucket(messages: pa.Table) -> pa.Table:
            return report_fn(messages["receiver"][0].as_py(), self._summed(messages)[0])

        return self._inboxes(senders, self.hops - 1).applyInArrow(
            reduce_bucket, report_schema
        )

    def settle(
        self,
        senders: DataFrame,
        response_fn: TotalsCallback,
        response_schema: pa.Schema,
        report_fn: TotalsCallback = lambda bucket, _: pa.table({"bucket": [bucket]}),
        report_schema: str = "bucket long",
    ) -> tuple[DataFrame, GroupedData]:
        """Sum by key and return the `report_fn` rows and the responses grouped by `sender`, for `read_responses`.

        `response_fn` must return one row per row of the totals. `senders` is read again, so it must be materialized.
        """
        senders_by_hop = [senders]
        for hop in range(self.hops - 1):
            senders_by_hop.append(stage(self._relayed(senders_by_hop[-1], hop)))

        def reduce_bucket(messages: pa.Table) -> pa.Table:
            bucket, (totals, group_ids) = messages["receiver"][0].as_py(), self._summed(
                messages
            )
            responses = _split_responses_by_sender(
                messages, response_fn(bucket, totals).take(group_ids)
            )
            return pa.table(
                {
                    "reported": _to_list_array(report_fn(bucket, totals)),
                    "answers": _to_list_array(responses),
                }
            )

        output_schema = f"reported array<struct<{report_schema}>>, answers array<struct<{_RESPONSE_SCHEMA}>>"
        bucket_results = stage(
            self._inboxes(senders_by_hop[-1], self.hops - 1).applyInArrow(
                reduce_bucket, output_schema
            )
        )
        responses = bucket_results.select(inline("answers"))
        for hop in reversed(range(self.hops - 1)):
            responses = self._passed_back(
                senders_by_hop[hop], hop, responses, response_schema
            )
        return bucket_results.select(inline("reported")), responses.groupBy("sender")

    def _lanes(self, hop: int) -> int:
        """Return the number of receivers that handle the same keys at the given hop."""
        return self.radix ** (self.hops - 1 - hop)

    def _inboxes(self, senders: DataFrame, hop: int) -> GroupedData:
        address = col("sender") if hop else pmod(xxhash64("sender"), lit(self.buckets))
        stride = self._lanes(hop)
        receiver = (
            address
            - address % (stride * self.radix)
            + col("digit").cast("long") * stride
            + address % stride
        )
        messages = senders.select(
            "sender", posexplode("packs").alias("digit", "pack")
        ).where("pack IS NOT NULL")
        return messages.select("sender", receiver.alias("receiver"), "pack").groupBy(
            "receiver"
        )

    def _summed(self, messages: pa.Table) -> tuple[pa.Table, np.ndarray]:
        return sum_by(unpack_table(messages["pack"], self.schema), self.keys)

    def _relayed(self, senders: DataFrame, hop: int) -> DataFrame:
        def relay(messages: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "sender": messages["receiver"][:1],
                    "packs": self.deal(self._in_order(messages)[0], hop + 1)[0],
                }
            )

        return self._inboxes(senders, hop).applyInArrow(
            relay, f"sender long, {PAYLOADS_SCHEMA}"
        )

    def _passed_back(
        self, senders: DataFrame, hop: int, answers: DataFrame, schema: pa.Schema
    ) -> DataFrame:
        def relay_responses(messages: pa.Table, responses: pa.Table) -> pa.Table:
            totals, group_ids = self._in_order(messages)
            response_indices = self.deal(totals, hop + 1)[1]
            return _split_responses_by_sender(
                messages.sort_by("sender"),
                read_responses(responses, schema).take(response_indices[group_ids]),
            )

        return (
            self._inboxes(senders, hop)
            .cogroup(answers.groupBy("sender"))
            .applyInArrow(relay_responses, _RESPONSE_SCHEMA)
        )

    def _in_order(self, messages: pa.Table) -> tuple[pa.Table, np.ndarray]:
        """Sum messages in sender order, so a relay gets the same key order on the forward and return passes."""
        return self._summed(messages.sort_by("sender"))


def estimate_bucket_count(texts: DataFrame) -> int:
    return max(
        (texts.agg(F.sum(octet_length("text"))).first()[0] or 0)
        // TEXT_BYTES_PER_BUCKET
        + 1,
        MIN_BUCKETS,
    )


def with_sender_id(blocks: DataFrame) -> DataFrame:
    return blocks.withColumn("sender", monotonically_increasing_id())


def read_responses(answers: pa.Table, schema: pa.Schema) -> pa.Table:
    """Deserialize one sender's responses, positioned at the indices returned by `Tally.deal`."""
    return unpack_table(answers.sort_by("receiver")["pack"], schema)


def sum_by(rows: pa.Table, keys: Sequence[str]) -> tuple[pa.Table, np.ndarray]:
    """Group by `keys` and sum the other columns. Return the totals and each input row's index in them.

    Numeric keys are returned in sorted order if their combined width fits in 63 bits.
    """
    order, starts = argsort_groups(_encode_keys(rows.select(keys)))
    group_ids = np.empty(len(rows), np.int32)
    group_ids[order] = np.repeat(
        np.arange(len(starts), dtype=np.int32), np.diff(starts, append=len(rows))
    )
    totals = rows.select(keys).take(order[starts])
    for name in rows.drop_columns(list(keys)).column_names:
        totals = totals.append_column(
            name, pa.array(np.add.reduceat(rows[name].to_numpy()[order], starts))
        )
    return totals, group_ids


def argsort_groups(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of non-negative integers and the offset at which each distinct value starts in it.

    May overwrite `values`.
    """
    index_bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(values, kind="stable")
        return order, np.flatnonzero(run_start_mask(values[order]))
    # An in-place sort is several times faster than argsort, so pack each value's index into its low bits.
    values <<= index_bits
    values |= np.arange(len(values), dtype=np.int32)
    values.sort()
    order = values.astype(np.int32)
    order &= (1 << index_bits) - 1
    values >>= index_bits
    return order, np.flatnonzero(run_start_mask(values))


def hash_rows(rows: pa.Table) -> np.ndarray:
    """Return a non-negative hash of each row that is deterministic across tasks."""
    hashes = np.zeros(len(rows), np.uint64)
    for column in rows.columns:
        if column.type == pa.binary():
            encoded = column.combine_chunks().dictionary_encode()
            dictionary_hashes = map(
                xxhash.xxh3_64_intdigest,
                encoded.dictionary.to_numpy(zero_copy_only=False),
            )
            values = np.fromiter(dictionary_hashes, np.uint64)[
                encoded.indices.to_numpy()
            ]
        else:
            values = column.to_numpy().astype(np.uint64)
        hashes = splitmix64(hashes + values + np.uint64(1))
    return (hashes >> 1).astype(np.int64)


def _encode_keys(keys: pa.Table) -> np.ndarray:
    """Encode each row as an integer, such that two codes are equal if and only if their rows are."""

    def factorize(values: pa.Array) -> np.ndarray:
        return values.dictionary_encode().indices.to_numpy()

    combined = np.zeros(len(keys), np.int64)
    for column in (column.combine_chunks() for column in keys.columns):
        values = factorize(column) if column.type == pa.binary() else column.to_numpy()
        if (
            int(combined.max(initial=0)).bit_length()
            + int(values.max(initial=0)).bit_length()
            > 63
        ):
            combined, values = factorize(pa.array(combined)).astype(
                np.int64
            ), factorize(column)
        combined <<= int(values.max(initial=0)).bit_length()
        combined |= values
    return combined


def _split_responses_by_sender(messages: pa.Table, answers: pa.Table) -> pa.Table:
    """Split the responses to all rows packed in `messages` into one payload per sender."""
    offsets = lengths_to_offsets(
        np.array([packed_row_count(payload) for payload in messages["pack"]])
    )
    return messages.select(["sender", "receiver"]).append_column(
        "pack", pa.array(pack_row_ranges(answers, offsets))
    )


def _to_list_array(rows: pa.Table) -> pa.Array:
    records = pa.StructArray.from_arrays(
        [column.combine_chunks() for column in rows.columns], rows.column_names
    )
    return pa.ListArray.from_arrays([0, len(rows)], records)
