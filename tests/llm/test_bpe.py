import hashlib
import json
import os
from pathlib import Path
from random import Random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyshelf.llm import bpe
from tallyshelf.llm.bpe import LEAF_CHARS, BytePairTokenizer, merge_encodings
from tallyshelf.llm.byte_codec import ByteCodec, load_vocabulary
from tallyshelf.llm.queries import token_digests
from tests.building import rows_of, make_df
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    generate_text,
    read_sample_rows,
    with_edge_case_rows,
)

# Pre-tokenizer special cases, and repeated sequences whose BPE merges depend on the start offset.
TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    " ",
    "　",
    "\x1c",
    "'",
    "'ll",
    "s",
    "the",
    "é",
    "中",
    "🍮",
    "1",
    "!",
    "<|endoftext|>",
]
TEXT_FRAGMENTS += [
    ".",
    ",",
    "\r",
    "\x85",
    "<|end",
    "oftext|>",
    "a" * 301,
    "=" * 700,
    " " * 90,
    "0" * 333,
    "ab" * 150,
    "中" * 70,
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=60
).map("".join)


@pytest.fixture(scope="module")
def vocabulary_path():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(vocabulary_path):
    return Tokenizer.from_file(str(vocabulary_path))


@pytest.fixture(scope="module")
def codec(vocabulary_path):
    return ByteCodec(*load_vocabulary(json.loads(vocabulary_path.read_bytes())))


def encode_with_library(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(text=TEXT_STRATEGY, share=st.floats(0, 1))
def test_merged_encodings_match_full_encoding_at_any_split(library, codec, text, share):
    split_at = int(share * len(text))
    left, right = (
        row.values.to_numpy()
        for row in codec.encode_all(pa.array([text[:split_at], text[split_at:]]))
    )
    assert left.tolist() == encode_with_library(library, text[:split_at])
    assert merge_encodings(left, right, codec).tolist() == encode_with_library(
        library, text
    )


@pytest.mark.parametrize(
    ("leaf_chars", "words"), [(7, 500), (300, 5000), (LEAF_CHARS, 200_000)]
)
def test_encoding_matches_library_and_round_trips_for_any_leaf_size(
    spark, library, leaf_chars, words
):
    rng = Random(leaf_chars)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=20)) for _ in range(10)]
    rows = with_edge_case_rows([*texts, generate_text("long", words), "x" * words])
    tokenizer = BytePairTokenizer(spark)
    result_df = tokenizer.encode(make_documents_df(spark, rows), leaf_chars).withColumn(
        "text", tokenizer.decode("ids")
    )
    assert rows_of(result_df) == sort_rows(
        (doc_id, encode_with_library(library, text), text or "")
        for doc_id, text in rows
    )


def test_duplicate_long_rows_are_merged_as_one_tree(spark, library, monkeypatch):
    text = generate_text("repeated", 200)
    original_join_leaves = bpe._join_leaves

    def join_four_leaves(leaves, codec):
        if len(leaves) != 4:
            raise ValueError(f"{len(leaves)} leaves met in one task")
        return original_join_leaves(leaves, codec)

    monkeypatch.setattr(bpe, "_join_leaves", join_four_leaves)
    result_df = BytePairTokenizer(spark).encode(
        make_documents_df(spark, [(None, text)] * 500), leaf_chars=len(text) // 3
    )
    assert rows_of(result_df.groupBy("doc_id", "ids").count()) == [
        (None, encode_with_library(library, text), 500)
    ]


def test_decode_matches_library_for_edge_case_ids(spark, library):
    id_lists = [
        [],
        [50256, 13],
        encode_with_library(library, "a🍮")[:-1],
        encode_with_library(library, "中b")[1:],
        [64, 99_999, 65],
    ]
    ids_df = make_df(
        spark, "ids array<int>", [(ids,) for ids in [*id_lists, None, [None, -1, 64]]]
    )
    decoded = [
        text
        for (text,) in ids_df.select(BytePairTokenizer(spark).decode("ids")).collect()
    ]
    assert decoded == [
        *(library.decode(ids, skip_special_tokens=False) for ids in id_lists),
        None,
        "a",
    ]


def test_token_digests_match_library_on_sample(spark, library, sample_dir):
    def expected_row(row):
        ids = encode_with_library(library, row["text"])
        hash_inputs = (
            np.array(ids, "<u4"),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in hash_inputs),
        )

    assert rows_of(token_digests(spark, sample_dir)) == sort_rows(
        map(expected_row, read_sample_rows(sample_dir))
    )


def test_rejects_lossy_tokenizer(spark, vocabulary_path):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairTokenizer(spark, str(vocabulary_path.with_name("word_bpe_49k.json")))


def test_tokenizer_is_built_lazily_and_cached(vocabulary_path):
    with mock.patch("tallyshelf.llm.byte_codec.Tokenizer") as mock_tokenizer:
        vocabulary = load_vocabulary(json.loads(vocabulary_path.read_bytes()))
        assert mock_tokenizer.from_str.call_count == 0
        assert ByteCodec(*vocabulary).tokenizer is ByteCodec(*vocabulary).tokenizer
        assert mock_tokenizer.from_str.call_count == 1
