"""Frequent phrase mining with the set-oriented SETM algorithm (Houtsma and Swami, 1995).

Occurrences of phrases of a given length are materialized as a relation `(piece, position, phrase)`, sorted by piece
(a delimited text segment) and position. The relation is stored in blocks of whole texts, one row of packed columns
per block. Each iteration extends the phrases by one word:

1. Group-count: count phrases across all blocks and assign an id to each frequent phrase.
2. Semi-join: filter each block to the occurrences of frequent phrases.
3. Merge-join: combine occurrences at adjacent positions in a segment into an occurrence that is one word longer.

A multi-word phrase is keyed by the ids of its `head` (all but the last word) and `tail` (all but the first word).
A phrase can only be frequent if both are, so pruning is lossless. Keys are words and ids, never hashes, so all
counts are exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyshelf.llm.batches import (
    build_binary_array,
    lengths_to_offsets,
    get_binary_buffers,
    slice_texts,
)
from tallyshelf.llm.packs import int64_schema, pack_columns, unpack_int_columns
from tallyshelf.llm.tallies import (
    PAYLOADS_SCHEMA,
    Tally,
    with_sender_id,
    estimate_bucket_count,
    read_responses,
    sum_by,
)
from tallyshelf.sinks.staging import IterativeStaging, stage

# Segment delimiters, and the additional characters that delimit words.
_PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_SPACES = b" \t"
_NORMALIZATION_TABLE = bytes.maketrans(
    _PIECE_ENDS + _SPACES, b"." * len(_PIECE_ENDS) + b" " * len(_SPACES)
).lower()

_WORDS_SCHEMA = pa.schema(
    {"lang": pa.binary(), "word": pa.binary(), "count": pa.int64()}
)
_PHRASES_SCHEMA = int64_schema("head", "tail", "count")
_IDS_SCHEMA = int64_schema("id")
_INFREQUENT_ID = 0
_BLOCK_SCHEMA = f"occurrences binary, {PAYLOADS_SCHEMA}"


@dataclass(frozen=True)
class Occurrences:
    """One block of an occurrence relation. Positions are relative to the block and do not reset per segment."""

    piece: np.ndarray
    position: np.ndarray
    phrase: np.ndarray

    @classmethod
    def load(cls, packed: pa.BinaryScalar) -> "Occurrences":
        segment_deltas, position_deltas, phrase = unpack_int_columns(packed, 3)
        return cls(np.cumsum(segment_deltas), np.cumsum(position_deltas), phrase)

    def to_bytes(self) -> bytes:
        segment_deltas = np.diff(self.piece, prepend=0)
        position_deltas = np.diff(self.position, prepend=0)
        return pack_columns(
            {
                "piece": segment_deltas,
                "position": position_deltas,
                "phrase": self.phrase,
            }
        )

    def semi_join(self, ids: np.ndarray) -> "Occurrences":
        """Return the occurrences of frequent phrases, with block-local indices replaced by phrase ids."""
        phrase_ids = ids[self.phrase]
        is_frequent = phrase_ids != _INFREQUENT_ID
        return Occurrences(
            self.piece[is_frequent], self.position[is_frequent], phrase_ids[is_frequent]
        )

    def merge_join(self) -> tuple[np.ndarray, pa.Table]:
        """Return the indices of rows with a match at the next position in their segment, and the combined phrases.

        This is a self-join on a sorted relation, so a row can only match the row immediately after it.
        """
        row_indices = np.flatnonzero(
            (self.piece[:-1] == self.piece[1:])
            & (self.position[:-1] + 1 == self.position[1:])
        )
        return row_indices, pa.table(
            {"head": self.phrase[row_indices], "tail": self.phrase[row_indices + 1]}
        )


def find_frequent_phrases(
    texts: DataFrame, min_count: int, max_words: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the total word count `n` per language, and a DataFrame of frequent phrases per length, starting at 1.

    `texts` must contain `(lang, text)` rows without nulls. Words have the schema `(id, lang, word, count)` and longer
    phrases `(id, head, tail, count)`. Ids are unique within each phrase length.
    """
    num_buckets = estimate_bucket_count(texts)
    word_tally = Tally.over(num_buckets, _WORDS_SCHEMA, ["lang", "word"])
    phrase_tally = Tally.over(num_buckets, _PHRASES_SCHEMA, ["head", "tail"])

    def assign_ids(bucket: int, totals: pa.Table) -> pa.Table:
        is_frequent = totals["count"].to_numpy() >= min_count
        return pa.table(
            {
                "id": np.where(
                    is_frequent,
                    np.cumsum(is_frequent) * word_tally.buckets + bucket,
                    _INFREQUENT_ID,
                )
            }
        )

    def filter_frequent(bucket: int, totals: pa.Table) -> pa.Table:
        return totals.add_column(0, "id", assign_ids(bucket, totals)["id"]).filter(
            pc.field("id") != _INFREQUENT_ID
        )

    def summarize_words(bucket: int, totals: pa.Table) -> pa.Table:
        """Return the frequent words, plus one row per language with a null id that totals its infrequent words."""
        infrequent_totals, _ = sum_by(
            totals.filter(pc.field("count") < min_count).drop_columns("word"), ["lang"]
        )
        return pa.concat_tables(
            [filter_frequent(bucket, totals), infrequent_totals],
            promote_options="default",
        )

    staging = IterativeStaging()
    phrase_schema = "id long, head long, tail long, count long"
    blocks = staging.stage(with_sender_id(_build_word_blocks(texts, word_tally)))
    word_schema = "id long, lang binary, word binary, count long"
    word_counts, responses = word_tally.settle(
        blocks, assign_ids, _IDS_SCHEMA, summarize_words, word_schema
    )
    word_counts = word_counts.withColumns(
        {name: col(name).cast("string") for name in word_tally.keys}
    )
    phrase_dfs = [word_counts.where("id IS NOT NULL")]
    for _ in range(2, max_words):
        blocks = staging.stage(_extend_phrases(blocks, responses, phrase_tally))
        frequent_df, responses = phrase_tally.settle(
            blocks, assign_ids, _IDS_SCHEMA, filter_frequent, phrase_schema
        )
        phrase_dfs.append(frequent_df)
    # The longest phrases are only counted, so their occurrences do not need to be materialized.
    phrase_dfs.append(
        staging.stage(
            phrase_tally.totals(
                _extend_phrases(blocks, responses, phrase_tally),
                filter_frequent,
                phrase_schema,
            )
        )
    )
    return stage(word_counts.groupBy("lang").agg(F.sum("count").alias("n"))), phrase_dfs


def _build_word_blocks(texts: DataFrame, tally: Tally) -> DataFrame:
    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_texts(batch["text"]):
                segment_ids, words = _split_segments_and_words(batch[row_slice])
                yield from _build_block(
                    segment_ids, np.arange(len(segment_ids)), words, tally
                ).to_batches()

    return texts.mapInArrow(tokenize_batches, _BLOCK_SCHEMA)


def _split_segments_and_words(batch: pa.RecordBatch) -> tuple[np.ndarray, pa.Table]:
    data, offsets = get_binary_buffers(
        pc.binary_join_element_wise(batch["text"].cast(pa.binary()), b"", b".")
    )
    normalized = data.tobytes().translate(_NORMALIZATION_TABLE)
    byte_values = np.frombuffer(normalized, np.uint8)
    is_segment_end = byte_values == ord(".")
    starts, ends = (
        np.flatnonzero(
            np.diff(~is_segment_end & (byte_values != ord(" ")), prepend=False)
        )
        .reshape(-1, 2)
        .T
    )
    segment_ids = np.cumsum(
        np.bincount(np.searchsorted(starts, np.flatnonzero(is_segment_end)))
    )[: len(starts)]
    row_indices = np.repeat(
        np.arange(len(batch)), np.diff(np.searchsorted(starts, offsets))
    )
    words = build_binary_array(
        normalized.translate(None, b". "), lengths_to_offsets(ends - starts)
    )
    return segment_ids, pa.table(
        {"lang": batch["lang"].cast(pa.binary()).take(row_indices), "word": words}
    )


def _extend_phrases(
    blocks: DataFrame, responses: GroupedData, tally: Tally
) -> DataFrame:
    def extend_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        frequent = Occurrences.load(block["occurrences"][0]).semi_join(
            read_responses(block_responses, _IDS_SCHEMA)["id"].to_numpy()
        )
        row_indices, phrases = frequent.merge_join()
        extended_block = _build_block(
            frequent.piece[row_indices], frequent.position[row_indices], phrases, tally
        )
        return extended_block.append_column("sender", block["sender"])

    blocks_by_sender = blocks.select("sender", "occurrences").groupBy("sender")
    return blocks_by_sender.cogroup(responses).applyInArrow(
        extend_block, f"{_BLOCK_SCHEMA}, sender long"
    )


def _build_block(
    segment_ids: np.ndarray, positions: np.ndarray, phrases: pa.Table, tally: Tally
) -> pa.Table:
    """Build a block with partial counts packed for the shuffle. Each occurrence stores its phrase's response index."""
    counts, group_indices = sum_by(
        phrases.append_column("count", pa.array(np.ones(len(segment_ids), np.int64))),
        tally.keys,
    )
    payloads, response_indices = tally.deal(counts)
    return pa.table(
        {
            "occurrences": [
                Occurrences(
                    segment_ids, positions, response_indices[group_indices]
                ).to_bytes()
            ],
            "packs": payloads,
        }
    )
