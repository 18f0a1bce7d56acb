from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallyshelf.llm import frequencies, prefix_filter, similarity_join
from tallyshelf.llm.components import connected_components
from tallyshelf.llm.queries import similar_documents
from tallyshelf.llm.similarity_join import drop_near_duplicates, find_similarity_groups
from tests.building import rows_of, make_df
from tests.llm.corpus import (
    ascii_lower,
    make_documents_df,
    sort_rows,
    generate_text,
    read_sample_rows,
    with_edge_case_rows,
    split_words,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def brute_force_similarity_join(rows, width, threshold_percent):
    def build_shingles(text):
        words = split_words(ascii_lower(text))
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width, 0) + 1)
            if words
        }

    shingle_sets = [build_shingles(text) for _, text in rows]
    link_counts = [0] * len(rows)
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            link_counts[a] += 1
            link_counts[b] += 1
            merged = groups[a] | groups[b]
            for member in merged:
                groups[member] = merged
    component_ids = [
        min((rows[i][0] for i in group if rows[i][0] is not None), default=None)
        for group in groups
    ]
    return sort_rows(
        zip(
            (doc_id for doc_id, _ in rows),
            map(len, shingle_sets),
            component_ids,
            link_counts,
        )
    )


def replace_link_counts_with_flags(rows):
    return sort_rows((*row, n_links > 0) for *row, n_links in rows)


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(
            ["", "x", "x y", f"z{rng.random()}"]
        )
    return " ".join(words)


@pytest.mark.parametrize(
    ("width", "percent", "small_pieces"), [(4, 85, False), (5, 80, True), (1, 50, True)]
)
def test_groups_and_link_counts_match_brute_force(
    spark, monkeypatch, width, percent, small_pieces
):
    if small_pieces:
        monkeypatch.setattr(similarity_join, "PART_SETS", 8)
        monkeypatch.setattr(similarity_join, "BLOCK_BYTES", 9000)
        monkeypatch.setattr(frequencies, "FAN_OUT", 6)
    rng = Random(width)
    shared_passage = generate_text("shared", 60)
    originals = [
        generate_text(seed, rng.choice([8, 40, 120]), 9000) for seed in range(8)
    ]
    texts = [
        apply_random_edits(rng.choice(originals), rng, rng.randrange(5))
        for _ in range(200)
    ]
    texts += [
        f"{shared_passage} {generate_text(seed, seed, 9000)}" for seed in range(30)
    ]
    texts += [
        generate_text("long", 60_000),
        apply_random_edits(generate_text("long", 60_000), rng, 20),
        "One",
        None,
        "",
        "one two",
    ]
    rows = with_edge_case_rows(texts)
    result_df = find_similarity_groups(
        make_documents_df(spark, rows), width, percent / 100
    )
    expected = brute_force_similarity_join(rows, width, percent)
    assert rows_of(result_df, *COLUMNS) == expected
    link_flags_df = find_similarity_groups(
        make_documents_df(spark, rows), width, percent / 100, count_links=False
    )
    assert rows_of(
        link_flags_df, *COLUMNS[:3], "is_linked"
    ) == replace_link_counts_with_flags(expected)


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows(sample_dir)]
    expected = brute_force_similarity_join(rows, 4, 85)
    assert rows_of(
        similar_documents(spark, sample_dir)
    ) == replace_link_counts_with_flags(expected)
    assert (
        rows_of(
            find_similarity_groups(make_documents_df(spark, rows), 4, 0.85), *COLUMNS
        )
        == expected
    )


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    def make_text(start, count):
        return " ".join(f"w{i}" for i in range(start, start + count))

    rows = [
        (5, make_text(0, 17)),
        (3, make_text(0, 20)),
        (4, make_text(0, 23)),
        (8, make_text(100, 16)),
        (9, make_text(100, 19)),
    ]
    result_df = find_similarity_groups(
        make_documents_df(spark, rows), width=1, threshold=0.85
    )
    assert rows_of(result_df, *COLUMNS) == [
        (3, 20, 3, 2),
        (4, 23, 3, 1),
        (5, 17, 3, 1),
        (8, 16, 8, 0),
        (9, 19, 9, 0),
    ]


def test_templated_documents_are_joined_as_one_shingle_set(spark):
    # Enumerating all pairs would produce 200 million links.
    template = generate_text("template", 60)
    documents_df = make_documents_df(
        spark, ((doc_id, f"{template} number{doc_id}") for doc_id in range(20_000))
    )
    assert rows_of(
        find_similarity_groups(documents_df).groupBy("component_id", "n_links").count()
    ) == [(0, 19_999, 20_000)]


def test_near_duplicate_cluster_links_are_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    rng = Random(8)
    base_text = generate_text("crowd", 300, 9000)
    tile_row_counts = []
    original_tiles = similarity_join._tiles
    texts = [apply_random_edits(base_text, rng, 2) for _ in range(6000)] + [
        apply_random_edits(base_text, rng, 25)
    ]

    def spy_tiles(*tables):
        tile_row_counts.append(original_tiles(*tables).count())
        return original_tiles(*tables)

    monkeypatch.setattr(similarity_join, "_tiles", spy_tiles)
    groups_df = (
        find_similarity_groups(make_documents_df(spark, enumerate(texts)))
        .groupBy("component_id", "n_links")
        .count()
    )
    assert rows_of(groups_df) == [(0, 5999, 6000), (6000, 0, 1)]
    assert (
        sum(tile_row_counts) < 600
    ), "only the few that share an edit with the outsider meet it"


def test_shuffle_size_scales_near_linearly_for_loosely_similar_documents(
    spark, monkeypatch
):
    rng = Random(9)
    base_words = [f"w{i}" for i in range(300)]
    shuffled_bytes = []
    original_tiles = similarity_join._tiles

    def make_variant(doc_id):
        edit_positions = rng.sample(range(len(base_words)), 4)
        return doc_id, " ".join(
            f"v{doc_id}" if position in edit_positions else word
            for position, word in enumerate(base_words)
        )

    def spy_tiles(*tables):
        shuffled_bytes[-1] += (
            original_tiles(*tables).selectExpr("sum(length(shared))").first()[0] or 0
        )
        return original_tiles(*tables)

    monkeypatch.setattr(similarity_join, "_tiles", spy_tiles)
    for size in (4000, 8000):
        shuffled_bytes.append(0)
        groups_df = find_similarity_groups(
            make_documents_df(spark, map(make_variant, range(size))),
            4,
            0.85,
            count_links=False,
        )
        assert groups_df.where("component_id = 0").count() > 0.99 * size
    assert shuffled_bytes[1] < 2.3 * shuffled_bytes[0]


def test_extra_prefix_orderings_prune_candidates_without_changing_results(monkeypatch):
    rng = np.random.default_rng(1)
    shingle_sets = [
        np.append(7, 100 + rng.choice(10_000, 99, replace=False)) for _ in range(80)
    ]
    shingle_sets.append(shingle_sets[0])
    constants = {"n_shingles": 100, "copies": 1, "part": 0, "low": 0, "high": 0}
    tile = pa.table(
        {
            "node": range(81),
            "clique": range(81),
            "shared": [shingles.tobytes() for shingles in shingle_sets],
            "earlier_leaders": pa.array([[]] * 81, pa.list_(pa.int64())),
            **{name: [value] * 81 for name, value in constants.items()},
        }
    )
    candidate_counts = []
    original_overlaps = prefix_filter._overlaps

    def spy_overlaps(sets, left, right):
        candidate_counts.append(len(left))
        return original_overlaps(sets, left, right)

    monkeypatch.setattr(prefix_filter, "_overlaps", spy_overlaps)
    for n_orderings in (1, 3):
        assert prefix_filter.cluster_tile(tile, Fraction(4, 5), n_orderings)[
            "node"
        ].to_pylist() == [0, 80]
    assert (
        candidate_counts[0] == 81 * 80 // 2
        and candidate_counts[1] < candidate_counts[0] / 10
    )


def test_drop_near_duplicates_keeps_one_document_per_group_and_preserves_schema(spark):
    text = generate_text(1, 100, 9000)
    other_text = generate_text(2, 100, 9000)
    rows = [
        (7, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (9, text.upper()),
        (None, text),
        (7, other_text),
    ]
    documents_df = make_documents_df(
        spark, [*rows, (4, None), (5, ""), (None, "alone")]
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert rows_of(deduplicated_df, "doc_id", "text") == [
        (None, "alone"),
        (2, f"{text} more"),
        (4, None),
        (5, ""),
        (7, other_text),
    ]


def test_connected_components_labels_chains_and_stars_with_min_node_id(spark):
    chain = Random(3).sample(range(10, 60), 50)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(100, 140)), (5, 5)]
    expected = [(node, 10) for node in range(11, 60)] + [
        (node, 100) for node in [*range(101, 140), 999]
    ]
    assert (
        rows_of(connected_components(make_df(spark, "a long, b long", edges)))
        == expected
    )
