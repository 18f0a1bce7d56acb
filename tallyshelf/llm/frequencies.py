"""Count hash frequencies at scale and return each frequency to every sender of that hash.

Shuffling one row per hash would cost many times the size of the texts. Instead, each sender packs its distinct
hashes into one message per receiver and gets back one byte per hash. If every sender wrote to every bucket,
messages would shrink to single hashes as the corpus grows, and a hash common to all senders would skew its
bucket. With many buckets, messages are therefore routed through relays that pre-aggregate the counts.
"""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyshelf.llm.batches import packed, run_start_mask, unpack_column

# Maximum number of receivers per sender or relay.
FAN_OUT = 4096
MESSAGE_SCHEMA = "receiver long, sender long, cells binary, counts binary"

_RESPONSE_SCHEMA = "receiver long, sender long, levels binary"


@dataclass(frozen=True)
class Routes:
    """Multi-hop routing to `radix ** hops` buckets. Each hop resolves one base-`radix` digit of the bucket id."""

    radix: int
    hops: int

    @classmethod
    def to_at_least(cls, buckets: int) -> "Routes":
        hops = next(hops for hops in count(1) if FAN_OUT**hops >= buckets)
        return cls(math.ceil(buckets ** (1 / hops)), hops)

    def cells(self, hashes: np.ndarray) -> np.ndarray:
        """Map hashes to counter cells: a bucket id plus a 32-bit slot. Collisions can only overestimate frequency."""
        return (hashes % np.uint64(self.radix**self.hops << 32)).astype(np.int64)

    def messages(self, sender: int, cells: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Build the first-hop `MESSAGE_SCHEMA` rows for a sender. `cells` must be sorted and distinct."""
        num_relays = self.radix ** (self.hops - 1)
        receivers = (cells >> 32) // num_relays * num_relays + sender % num_relays
        starts = np.flatnonzero(run_start_mask(receivers))
        offsets = np.append(starts, len(cells))
        return pa.table(
            {
                "receiver": receivers[starts],
                "sender": np.full(len(starts), sender),
                "cells": packed(cells.astype(self._cell_type), offsets),
                "counts": packed(
                    np.minimum(counts, 2**32 - 1).astype(np.uint32), offsets
                ),
            }
        )

    def answers(self, messages_df: DataFrame) -> DataFrame:
        """Return one response per message, which its `sender` decodes with `decode_frequency_levels`."""
        grouped_messages = messages_df.groupBy("receiver")
        remaining_routes = Routes(self.radix, self.hops - 1)

        def build_responses(messages: pa.Table) -> pa.Table:
            return self._reply(messages, None)

        def relay_messages(messages: pa.Table) -> pa.Table:
            cells, cell = np.unique(
                unpack_column(messages["cells"], self._cell_type)[0],
                return_inverse=True,
            )
            return remaining_routes.messages(
                messages["receiver"][0].as_py(), cells, _sum_cell_counts(messages, cell)
            )

        def relay_responses(messages: pa.Table, answers: pa.Table) -> pa.Table:
            return self._reply(messages, decode_frequency_levels(answers))

        if not remaining_routes.hops:
            return grouped_messages.applyInArrow(build_responses, _RESPONSE_SCHEMA)
        responses_df = remaining_routes.answers(
            grouped_messages.applyInArrow(relay_messages, MESSAGE_SCHEMA)
        )
        return grouped_messages.cogroup(responses_df.groupBy("sender")).applyInArrow(
            relay_responses, _RESPONSE_SCHEMA
        )

    @property
    def _cell_type(self) -> type:
        """The dtype of serialized cells. On the last hop the receiver is the bucket, so the bucket id is omitted."""
        return np.uint32 if self.hops == 1 else np.int64

    def _reply(self, messages: pa.Table, levels: np.ndarray | None) -> pa.Table:
        """Build responses from the distinct cells' `levels`. The final hop passes None, as it has all counts locally."""
        cells, offsets = unpack_column(messages["cells"], self._cell_type)
        _, cell = np.unique(cells, return_inverse=True)
        if levels is None:
            levels = np.minimum(
                6 * np.log2(_sum_cell_counts(messages, cell)), 255
            ).astype(np.uint8)
        return messages.select(["receiver", "sender"]).append_column(
            "levels", packed(levels[cell], offsets)
        )


def decode_frequency_levels(answers: pa.Table) -> np.ndarray:
    """Return the log-scale frequency of each cell from one sender, where 0 means a single occurrence."""
    return unpack_column(answers.sort_by("receiver")["levels"], np.uint8)[0]


def _sum_cell_counts(messages: pa.Table, cell: np.ndarray) -> np.ndarray:
    return np.bincount(cell, unpack_column(messages["counts"], np.uint32)[0])
