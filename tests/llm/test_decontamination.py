import hashlib
import re
from collections import defaultdict
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyshelf.llm import decontamination
from tallyshelf.llm.batches import split_words
from tallyshelf.llm.decontamination import (
    BLOCK_BYTES,
    find_benchmark_overlap,
    drop_contaminated,
)
from tallyshelf.llm.queries import benchmark_contamination
from tallyshelf.llm.suffix_array import SuffixArray
from tests.building import rows_of, make_df
from tests.llm.corpus import (
    ascii_lower,
    make_documents_df,
    sort_rows,
    generate_text,
    read_sample_rows,
    with_edge_case_rows,
)


def split_normalized_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def brute_force_contamination(rows, items, window):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_normalized_words(text)
        for start in range(max(len(words) - window, 0) + bool(words)):
            item_ids_by_ngram[words[start : start + window]].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = split_normalized_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[words[start : start + size]]
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_ids - {None})
        )


def make_benchmark_df(spark, items):
    return make_df(spark, "item_id long, text string", items)


@given(st.lists(st.lists(st.sampled_from("ab"), max_size=90), min_size=1, max_size=4))
def test_suffix_array_is_sorted(texts):
    index = SuffixArray(split_words(pa.array([" ".join(words * 2) for words in texts])))
    sequence = index.sequence.tolist()
    assert index.suffixes.tolist() == sorted(
        range(len(sequence)), key=lambda start: sequence[start:]
    )


@pytest.mark.parametrize(
    ("block_bytes", "blocks_per_pass"), [(BLOCK_BYTES, 1), (400, 1), (100, 5)]
)
def test_overlap_matches_brute_force_for_any_block_count(
    spark, block_bytes, blocks_per_pass
):
    rng = Random(4)
    items = [
        (seed, generate_text(-seed, rng.randrange(3, 14), 7)) for seed in range(1, 25)
    ]
    items += [
        (2, "One, TWO!"),
        items[0],
        (30, None),
        (31, "..."),
        (None, "中文没有空格"),
        (32, "same " * 60),
    ]
    texts = [generate_text(seed + 50, seed, 7) for seed in range(120)]
    rows = with_edge_case_rows(
        [*texts, generate_text("long", 200_000, 7), "same " * 9000]
    )
    overlap_df = find_benchmark_overlap(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, items),
        6,
        block_bytes,
        blocks_per_pass,
    )
    assert rows_of(overlap_df, "doc_id", "n_words", "n_hit", "item_ids") == sort_rows(
        brute_force_contamination(rows, items, 6)
    )


def test_contamination_matches_brute_force_on_sample(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows(sample_dir)]
    items = [
        (row["item_id"], row["text"])
        for row in read_sample_rows(sample_dir, "benchmark")
    ]
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in brute_force_contamination(
            rows, items, 10
        )
    ]
    assert any(row[-1] for row in expected)
    assert [
        row[:6] for row in rows_of(benchmark_contamination(spark, sample_dir))
    ] == sort_rows(expected)


def test_matches_report_offsets_and_do_not_cross_text_boundaries(spark):
    benchmark_df = make_benchmark_df(spark, [(1, "a b c d e"), (2, "f g h")])
    documents_df = make_documents_df(
        spark, enumerate(["x b c d e f g h y a b c", "y a b", "c d", "z", "a b z d e"])
    )
    overlap_df = find_benchmark_overlap(documents_df, benchmark_df, 3)
    assert rows_of(
        overlap_df, "doc_id", "longest_match", "longest_start", "passages"
    ) == [
        (0, 4, 1, [(1, 5, "1"), (5, 8, "2"), (9, 12, "1")]),
        (1, 2, 1, []),
        (2, 2, 0, []),
        (3, 0, None, []),
        (4, 2, 3, []),
    ]


BINARY_TEXTS_STRATEGY = st.lists(st.text("ab", max_size=25), min_size=1, max_size=3)


@given(
    BINARY_TEXTS_STRATEGY,
    st.lists(st.text("aabbc", max_size=25), min_size=1, max_size=3),
    st.integers(1, 5),
)
def test_longest_matches_equal_brute_force(texts, items, window):
    def find_longest_match(text):
        spans = [
            (end - start, start)
            for end in range(len(text) + 1)
            for start in range(end + 1)
        ]
        return max(
            (size, start)
            for size, start in spans
            if any(text[start : start + size] in item for item in items)
        )

    def tokenize_chars(strings):
        return split_words(pa.array([" ".join(chars) for chars in strings]))

    for blocks in ([tokenize_chars(items)], [tokenize_chars([item]) for item in items]):
        actual = decontamination._search_shard(
            tokenize_chars(texts), blocks, pa.array(items), window
        ).field("longest")
        assert [tuple(match.values()) for match in actual.to_pylist()] == [
            find_longest_match(text) for text in texts
        ]


def test_very_long_item_is_matched_in_full(spark):
    item = generate_text("item", 200_000)
    overlap_df = find_benchmark_overlap(
        make_documents_df(spark, [(1, f"x y {item} z")]),
        make_benchmark_df(spark, [(1, item)]),
    )
    assert rows_of(overlap_df, "n_hit", "longest_match", "longest_start") == [
        (200_000, 200_000, 2)
    ]


def test_drops_only_contaminated_documents(spark):
    documents_df = make_documents_df(
        spark,
        [
            (1, "The answer is forty-two."),
            (2, "the answer is not"),
            (3, None),
            (3, None),
        ],
    )
    clean_df = drop_contaminated(
        documents_df, make_benchmark_df(spark, [(1, "answer is FORTY two")])
    )
    assert clean_df.dtypes == documents_df.dtypes
    assert rows_of(clean_df, "doc_id") == [(2,), (3,), (3,)]
    assert drop_contaminated(documents_df, make_benchmark_df(spark, [])).count() == 4


@pytest.mark.parametrize(("per_pass", "passes"), [(1, 3), (2, 2), (8, 1)])
def test_multi_block_benchmark_drops_all_contaminated_documents_without_staging_text(
    spark, monkeypatch, per_pass, passes
):
    staged_columns = []
    original_stage = decontamination.stage

    def stage_spy(df):
        staged_columns.append(df.columns)
        return original_stage(df)

    monkeypatch.setattr(decontamination, "stage", stage_spy)
    items = [(item_id, f"question q{item_id}") for item_id in range(9)]
    clean_rows = [
        (None, "no question"),
        (0, "the same id as a hit"),
        (20, None),
        (20, None),
    ]
    documents_df = make_documents_df(spark, [*items, (None, items[0][1]), *clean_rows])
    clean_df = drop_contaminated(
        documents_df,
        make_benchmark_df(spark, items),
        block_bytes=40,
        blocks_per_pass=per_pass,
    )
    assert clean_df.dtypes == documents_df.dtypes
    assert rows_of(clean_df, "doc_id", "text") == clean_rows
    assert len(staged_columns) == passes - 1 and not any(
        "text" in columns for columns in staged_columns
    )
