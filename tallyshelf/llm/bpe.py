"""Byte-level BPE encoding and decoding, with long texts encoded in parallel using a tree merge.

A long text is recursively halved at arbitrary character positions into short chunks (leaves), which are
distributed across the cluster and encoded independently. Adjacent encodings are then merged bottom-up: a
window around each boundary is re-encoded, doubling in size until both ends match the existing tokens.

The result is exact. A sequence is a valid BPE encoding if every pair of adjacent tokens is (Berglund and
van der Merwe, 2023), and the pre-tokenizer's context is shorter than the overlap that must match at each end.
"""

import json
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    explode,
    format_string,
    greatest,
    lit,
    log2,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
)

from tallyshelf.llm.batches import packed, slice_by_size, slice_texts
from tallyshelf.llm.byte_codec import ByteCodec, load_vocabulary
from tallyshelf.llm.expressions import doc_id, index_range, text_or_empty

LEAF_CHARS = 16_384
_TOKENS_PER_SLICE = 1 << 20
_ENCODED_LEAF_SCHEMA = (
    "doc_id long, digest string, leaf int, copies long, ids array<int>"
)

_OutputFn = Callable[[pa.ListArray, ByteCodec], dict[str, pa.Array]]


class BytePairTokenizer:
    """A `tokenizers` JSON file of byte-level BPE; by default `byte_bpe_50k.json` in `$TOKENIZER_DIR`.

    The file is read where the job is submitted and sent to the executors once.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        path = path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        self._shared = spark.sparkContext.broadcast(
            load_vocabulary(json.loads(Path(path).read_bytes()))
        )

    def encode(self, documents: DataFrame, leaf_chars: int = LEAF_CHARS) -> DataFrame:
        """Return one row per input row, with `doc_id` and the token `ids` of the full text.

        No special tokens are added and there is no truncation or padding. A special token that appears
        literally in a text is encoded as that token. Null and empty texts produce an empty array. Duplicate
        rows and rows with a null `doc_id` are preserved. Extra columns are ignored, and empty input produces
        empty output.
        """
        return self._encode(documents, leaf_chars, "ids array<int>", _ids_output)

    def round_trip(
        self, documents: DataFrame, leaf_chars: int = LEAF_CHARS
    ) -> DataFrame:
        """Return the output of `encode` plus the `decoded` text and `id_bytes`, computed in the same tasks.

        `id_bytes` holds the token IDs in the training file format: little-endian unsigned 32-bit integers.
        """

        def build_outputs(ids: pa.ListArray, codec: ByteCodec) -> dict:
            id_bytes = packed(
                ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
            )
            return {"ids": ids, "id_bytes": id_bytes, "decoded": codec.decode_all(ids)}

        return self._encode(
            documents,
            leaf_chars,
            "ids array<int>, id_bytes binary, decoded string",
            build_outputs,
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token IDs to text, including special tokens.

        Null input returns null, out-of-vocabulary IDs are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        broadcast_vocab = self._shared

        @arrow_udf("string")
        def decode_ids(id_lists: pa.Array) -> pa.Array:
            codec = ByteCodec(*broadcast_vocab.value)
            sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
            return pa.concat_arrays(
                [
                    codec.decode_all(id_lists[row_slice])
                    for row_slice in slice_by_size(sizes, _TOKENS_PER_SLICE)
                ]
            )

        return decode_ids(ids)

    def _encode(
        self,
        documents: DataFrame,
        leaf_chars: int,
        output_schema: str,
        output_fn: _OutputFn,
    ) -> DataFrame:
        """Return `doc_id` and the `output_schema` columns that `output_fn` computes from each full text's token IDs.

        Texts that fit in one leaf skip the shuffle. Longer duplicate rows are deduplicated with a count and
        expanded afterwards, so each group merges exactly one text.
        """
        if leaf_chars < 1:
            raise ValueError("a leaf must hold at least one character")
        broadcast_vocab = self._shared

        def encode_leaves(
            batches: Iterator[pa.RecordBatch], output_fn: _OutputFn
        ) -> Iterator[pa.RecordBatch]:
            codec = ByteCodec(*broadcast_vocab.value)
            for batch in batches:
                for row_slice in slice_texts(batch["text"]):
                    keys = {
                        name: batch[name][row_slice]
                        for name in batch.column_names
                        if name != "text"
                    }
                    ids = codec.encode_all(batch["text"][row_slice])
                    yield pa.record_batch(keys | output_fn(ids, codec))

        def merge_leaves(leaves: pa.Table) -> pa.Table:
            codec = ByteCodec(*broadcast_vocab.value)
            keys = {name: leaves[name][:1] for name in ("doc_id", "copies")}
            return pa.table(keys | output_fn(_join_leaves(leaves, codec), codec))

        texts = documents.select(doc_id(), text_or_empty().alias("text"))
        is_single_leaf = F.length("text") <= leaf_chars
        multi_leaf_df = (
            texts.where(~is_single_leaf)
            .withColumn("digest", sha2("text", 256))
            .select(
                "doc_id",
                "digest",
                posexplode(_split_into_leaves(leaf_chars)).alias("leaf", "text"),
            )
            .groupBy("doc_id", "digest", "leaf", "text")
            .agg(count("*").alias("copies"))
            .mapInArrow(
                lambda batches: encode_leaves(batches, _ids_output),
                _ENCODED_LEAF_SCHEMA,
            )
            .groupBy("doc_id", "digest")
            .applyInArrow(merge_leaves, f"doc_id long, copies long, {output_schema}")
            .withColumn("copy", explode(index_range(col("copies"))))
            .drop("copies", "copy")
        )
        single_leaf_df = texts.where(is_single_leaf).mapInArrow(
            lambda batches: encode_leaves(batches, output_fn),
            f"doc_id long, {output_schema}",
        )
        return single_leaf_df.unionByName(multi_leaf_df)


def digests() -> list[Column]:
    """Return summary columns for `round_trip` output: `n_tokens` and the SHA-256 of the IDs and the decoded text."""
    return [
        size("ids").cast("long").alias("n_tokens"),
        sha2("id_bytes", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def merge_encodings(
    left: np.ndarray, right: np.ndarray, codec: ByteCodec
) -> np.ndarray:
    """Merge the encodings of two texts into the encoding of their concatenation."""
    ids = np.concatenate([left, right])
    overlap = codec.context
    radius = 2 * overlap
    while True:
        start = max(len(left) - radius, 0)
        end = min(len(left) + radius, len(ids))
        while start > 0 and codec.continues_character[ids[start]]:
            start -= 1
        while end < len(ids) and codec.continues_character[ids[end]]:
            end += 1
        window = codec.encode_again(ids[start:end])
        left_matches = start == 0 or np.array_equal(
            window[:overlap], ids[start : start + overlap]
        )
        right_matches = end == len(ids) or np.array_equal(
            window[-overlap:], ids[end - overlap : end]
        )
        if left_matches and right_matches:
            return np.concatenate([ids[:start], window, ids[end:]])
        radius *= 2


def _ids_output(ids: pa.ListArray, _: ByteCodec) -> dict[str, pa.Array]:
    return {"ids": ids}


def _split_into_leaves(leaf_chars: int) -> Column:
    """Split `text` evenly, using the smallest power-of-two leaf count that keeps each within `leaf_chars` characters."""
    length = F.length("text")
    num_leaves = F.pow(2, ceil(log2(greatest(length / leaf_chars, lit(1.0)))))
    leaf_length = greatest(ceil(length / num_leaves), lit(1))
    return regexp_extract_all("text", format_string(r"[\s\S]{1,%d}+", leaf_length), 0)


def _join_leaves(leaves: pa.Table, codec: ByteCodec) -> pa.ListArray:
    """Merge the leaf encodings of one text pairwise into the token IDs of the full text."""
    encodings = [ids.values.to_numpy() for ids in leaves.sort_by("leaf")["ids"]]
    while len(encodings) > 1:
        merged = [
            merge_encodings(left, right, codec)
            for left, right in zip(encodings[0::2], encodings[1::2])
        ]
        encodings = merged + encodings[2 * len(merged) :]
    return pa.array(encodings, pa.list_(pa.int32()))
