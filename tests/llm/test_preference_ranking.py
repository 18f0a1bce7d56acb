import zlib

import numpy as np
import pyarrow as pa
import pytest

from tallyshelf.llm.logistic import fit_logistic, sigmoid
from tallyshelf.llm.preference_ranking import PreferenceModel, preferences_from_labels
from tallyshelf.llm.queries import quality_scores
from tallyshelf.llm.text_features import extract_text_features
from tests.building import rows_of, make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_sample_rows,
    with_edge_case_rows,
    write_corpus,
)


def test_fit_logistic_recovers_true_weights_from_pairwise_outcomes():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(20_000, 3))
    first_won = rng.random(20_000) < sigmoid(differences @ weights)
    winner_minus_loser = np.where(first_won[:, None], differences, -differences)
    assert fit_logistic(
        winner_minus_loser, np.ones(20_000), penalty=0.01
    ) == pytest.approx(weights, abs=0.07)


def test_fit_matches_gradient_descent_and_cutoff_matches_exact_quantile(spark):
    texts = [
        generate_text(seed, 5 + seed) if seed % 3 else "spam " * (seed + 5)
        for seed in range(30)
    ]
    pairs = [
        (winner, loser)
        for winner in range(30)
        for loser in range(0, 30, 3)
        if winner % 3
    ] + [(3, 1)]
    documents_df = make_documents_df(spark, enumerate(texts))
    model = PreferenceModel.fit(
        documents_df,
        make_df(spark, "winner_id long, loser_id long", pairs),
        penalty=0.5,
    )

    features = extract_text_features(pa.array(texts))
    weights = np.zeros_like(model.weights)
    differences = np.array(
        [features[winner] - features[loser] for winner, loser in pairs]
    )
    for _ in range(20_000):
        weights += 0.002 * (
            1 / (1 + np.exp(differences @ weights)) @ differences - 0.5 * weights
        )
    assert model.weights == pytest.approx(weights, abs=1e-4)

    strengths = features @ model.weights
    margins = strengths - np.sort(strengths)[14:16].mean()
    actual = rows_of(model.rank(documents_df).cut(0.5), "doc_id", "margin", "kept")
    assert actual == [
        (doc_id, pytest.approx(margin), margin >= 0)
        for doc_id, margin in enumerate(margins)
    ]


def test_features_are_independent_of_other_texts_in_batch():
    texts = pa.array([*EDGE_CASE_TEXTS, "a a", "a b a b", "b"])
    per_row_features = np.concatenate(
        [extract_text_features(texts[i : i + 1]) for i in range(len(texts))]
    )
    assert np.isfinite(per_row_features).all()
    assert (extract_text_features(texts) == per_row_features).all()


def test_predicts_held_out_labels_on_sample_corpus(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in quality_scores(spark, sample_dir).collect()
    }
    assert len(rows_by_id) == len(read_sample_rows(sample_dir))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in rows_by_id.values()
    )
    labels = [
        label
        for label in read_sample_rows(sample_dir, "labels")
        if rows_by_id[label["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [
                rows_by_id[label["doc_id"]].predicted == label["quality"]
                for label in labels
            ]
        )
        > 0.97
    )


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    texts = [
        generate_text(seed, 30) if seed % 3 else "spam " * (seed + 5)
        for seed in range(40)
    ]

    def compute_scores(flip_held_out):
        labels = [
            (
                n,
                int(n % 3 > 0)
                ^ (flip_held_out and zlib.crc32(str(n).encode()) % 5 == 0),
            )
            for n in range(40)
        ]
        return rows_of(
            quality_scores(
                spark, write_corpus(tmp_path_factory.mktemp("corpus"), texts, labels)
            )
        )

    assert compute_scores(flip_held_out=False) == compute_scores(flip_held_out=True)


def test_quantile_cutoff_rejects_lowest_scores_and_keeps_ties(spark):
    texts = [generate_text(seed, 50) for seed in range(6)] + ["spam " * 50] * 4
    documents_df = make_documents_df(spark, enumerate(texts))
    preferences_df = make_df(
        spark, "winner_id long, loser_id long", [(0, 6), (1, 7), (2, 404), (None, 8)]
    )
    model = PreferenceModel.fit(documents_df, preferences_df)
    ranking = model.rank(documents_df)
    assert rows_of(ranking.cut(0.4).where("NOT kept"), "doc_id") == [
        (6,),
        (7,),
        (8,),
        (9,),
    ]
    assert (
        ranking.cut(0.2).where("NOT kept").isEmpty()
        and ranking.cut(0).where("NOT kept").isEmpty()
    )

    edge_case_rows = with_edge_case_rows([texts[0], generate_text("long", 200_000)])
    strengths = [
        row.strength
        for row in model.rank(make_documents_df(spark, edge_case_rows))
        .cut(0.5)
        .collect()
    ]
    assert len(strengths) == len(edge_case_rows) and np.isfinite(strengths).all()


def test_preferences_from_labels_respects_max_pairs(spark):
    rows = [(doc_id, int(doc_id >= 2)) for doc_id in range(50)] + [
        (None, 0),
        (60, None),
    ]
    labels_df = make_df(spark, "doc_id long, quality int", rows)
    pairs = rows_of(preferences_from_labels(labels_df, max_pairs=10))
    assert len({winner for winner, _ in pairs}) == len(pairs) == 10 and {
        loser for _, loser in pairs
    } == {0, 1}
    assert preferences_from_labels(labels_df.where("quality = 1")).isEmpty()
