import pytest
from pyspark.sql.functions import isnull, lit

from tallyshelf.llm import merkle
from tallyshelf.sinks.staging import IterativeStaging
from tests.building import rows_of, make_df
from tests.llm import plain_merkle
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    sort_rows,
    with_conflicting_columns,
)


def make_corpus_df(spark, rows):
    conflicting_columns = dict.fromkeys(
        ["tree", "digest", "position", "part", "proof", "found", "id"], lit(1)
    )
    return with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows)).withColumns(
        conflicting_columns
    )


def make_rows_by_language(sizes):
    """Build the given number of rows per language, with interleaved IDs that start below zero."""
    return [
        (len(sizes) * (i - 3) + offset, f"text {i}", lang, "web", i)
        for offset, (lang, size) in enumerate(sizes.items())
        for i in range(size)
    ]


def assert_matches_reference_manifest(spark, rows):
    documents_df = make_corpus_df(spark, rows)
    expected = [
        (entry["row"]["doc_id"], entry["row"]["lang"], *list(entry.values())[1:])
        for entry in plain_merkle.build_manifest(
            [row.asDict() for row in documents_df.collect()]
        )
    ]
    manifest_df = merkle.build_manifest(documents_df)
    assert rows_of(manifest_df) == sort_rows(expected)
    return manifest_df


@pytest.mark.parametrize(
    "sizes",
    [
        {"en": 1},
        {"en": 2},
        {
            None: 1,
            "": 3,
            "-": 5,
            "top": 63,
            "Z": 64,
            "a": 65,
            "é": 128,
            "￿": 129,
            "🍮": 4097,
        },
        {f"lang {i}": 1 + i % 3 for i in range(70)},
    ],
    ids=["lone leaf", "one pair", "around full runs", "many parts"],
)
def test_manifest_matches_reference_implementation(spark, sizes):
    assert_matches_reference_manifest(spark, make_rows_by_language(sizes))


def test_edge_case_rows_are_included_and_pass_verification(spark):
    rows = [
        (doc_id, text, "en", None, None)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, "long " * 500_000])
    ]
    rows += [
        rows[3],
        (3, "the same id", "de", "", 0),
        (None,) * 5,
        (None, "no id", None, "web", -1),
    ]
    rows += [(2**63 - 1, "-", "en", "1:a", 2**63 - 1)]
    manifest_df = assert_matches_reference_manifest(spark, rows)
    assert rows_of(
        merkle.verify(make_corpus_df(spark, rows), manifest_df), "verified"
    ) == [(True,)] * len(rows)


def test_detects_modified_added_and_missing_rows(spark):
    rows = [
        (doc_id, f"text {doc_id}", "en" if doc_id % 3 else "de", "web", 6)
        for doc_id in range(9)
    ]
    manifest_df = merkle.build_manifest(make_corpus_df(spark, rows))
    modified_rows = [
        (5, "text 5 ", "en", "web", 6),
        (6, "text 6", "en", "web", 6),
        (7, "text 7", "en", None, 6),
    ]
    tampered_df = make_corpus_df(
        spark, [*rows[:5], *modified_rows, (99, "added", "en", "web", 5)]
    )

    result_df = merkle.verify(tampered_df, manifest_df)
    assert rows_of(
        result_df.where("NOT verified").select("doc_id", isnull("folded_root"))
    ) == [
        (5, False),
        (6, False),
        (7, False),
        (99, True),
    ]
    assert rows_of(merkle.find_missing_rows(tampered_df, manifest_df), "doc_id") == [
        (5,),
        (6,),
        (7,),
        (8,),
    ]
    forged_result_df = merkle.verify(
        tampered_df,
        merkle.build_manifest(tampered_df),
        trusted_root=manifest_df.first().root,
    )
    assert forged_result_df.where("verified").isEmpty()


def test_join_count_is_logarithmic_in_tree_height(spark, monkeypatch):
    stage_calls = []
    original_stage = IterativeStaging.stage
    monkeypatch.setattr(
        IterativeStaging,
        "stage",
        lambda self, df: stage_calls.append(1) or original_stage(self, df),
    )
    manifest_df = merkle.build_manifest(
        make_corpus_df(spark, make_rows_by_language({"en": 100}))
    )
    assert (len(manifest_df.first().proof), len(stage_calls)) == (7, 3)


def test_empty_input_returns_no_rows(spark):
    manifest_df = merkle.build_manifest(make_corpus_df(spark, []))
    assert (
        manifest_df.collect()
        == merkle.verify(make_corpus_df(spark, []), manifest_df).collect()
        == []
    )
