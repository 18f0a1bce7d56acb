import math
import re
from random import Random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyshelf.llm.language_id import LanguageModel, log_likelihoods
from tallyshelf.llm.lattice import SegmentationLattice, LongWordLattice, build_trie
from tallyshelf.llm.queries import predicted_languages
from tests.building import rows_of, make_df
from tests.llm.corpus import (
    make_documents_df,
    read_sample_rows,
    with_conflicting_columns,
)

PIECES = [b"a", b"b", b"ab", b"ba", b"aab", b"abab"]
PIECE_PROBABILITIES = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T


def enumerate_segmentations(word):
    if not word:
        return [[]]
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(PIECES)
        if word.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id, piece in prefixes
        for rest in enumerate_segmentations(word[len(piece) :])
    ]


def make_labelled_df(spark, rows):
    return with_conflicting_columns(make_df(spark, "lang string, text string", rows))


@given(
    st.lists(
        st.text("ab", min_size=1, max_size=9).map(str.encode), min_size=1, max_size=6
    )
)
def test_lattice_sums_over_all_segmentations(words):
    lattice = SegmentationLattice(pa.array(words), build_trie(PIECES))
    totals = np.array(
        [
            sum(
                PIECE_PROBABILITIES[piece_ids].prod(axis=0)
                for piece_ids in enumerate_segmentations(word)
            )
            for word in words
        ]
    )
    assert np.exp(
        lattice.log_likelihoods(np.log(PIECE_PROBABILITIES))
    ) == pytest.approx(totals)

    languages = np.arange(len(words)) % 2
    counts = np.arange(len(words)) + 1
    expected = np.zeros_like(PIECE_PROBABILITIES)
    for word, language, count, total in zip(words, languages, counts, totals):
        for piece_ids in enumerate_segmentations(word):
            np.add.at(
                expected[:, language],
                piece_ids,
                count
                * PIECE_PROBABILITIES[piece_ids, language].prod()
                / total[language],
            )
    assert lattice.expected_counts(
        np.log(PIECE_PROBABILITIES), languages, counts
    ) == pytest.approx(expected)


@given(st.text("ab", min_size=1, max_size=30).map(str.encode), st.integers(1, 9))
def test_chunked_lattice_matches_full_lattice(word, chunk_bytes):
    full_lattice = SegmentationLattice(pa.array([word]), build_trie(PIECES))
    args = (np.log(PIECE_PROBABILITIES), np.array([1]), np.array([3]))
    with mock.patch("tallyshelf.llm.lattice.STRETCH_BYTES", chunk_bytes):
        chunked_lattice = LongWordLattice(word, build_trie(PIECES))
        assert chunked_lattice.log_likelihoods(args[0]) == pytest.approx(
            full_lattice.log_likelihoods(args[0])
        )
        assert chunked_lattice.expected_counts(*args) == pytest.approx(
            full_lattice.expected_counts(*args)
        )


def test_predictions_and_long_word_likelihoods_match_unchunked_forward_pass(spark):
    pieces = [*PIECES, b" ", b" a"]
    log_priors = np.log([0.3, 0.7])
    weights = np.log(np.random.default_rng(1).dirichlet(np.ones(len(pieces)), 2).T)

    def forward(text):
        data = "".join(
            f" {word}" for word in re.findall("[ab]+", text.lower())
        ).encode()
        log_alphas = [np.zeros(2)]
        for end in range(1, len(data) + 1):
            matches = [
                (piece, weight)
                for piece, weight in zip(pieces, weights)
                if data.endswith(piece, 0, end)
            ]
            log_alphas.append(
                np.logaddexp.reduce(
                    [log_alphas[end - len(piece)] + weight for piece, weight in matches]
                )
            )
        return log_alphas[-1]

    long_word = "".join(Random(1).choices("ab", k=100_000))
    assert log_likelihoods(pa.array([long_word]), build_trie(pieces), weights)[
        0
    ] == pytest.approx(forward(long_word), abs=1e-6)

    texts = [
        "a" + "".join(Random(seed).choices("abAB ,1", k=seed)) for seed in range(30)
    ]
    model = LanguageModel(
        ["x", "y"],
        log_priors,
        weights,
        spark.sparkContext.broadcast(build_trie(pieces)),
    )
    joint_probs = np.exp([forward(text) + log_priors for text in texts])
    expected = [
        (doc_id, "xy"[probs.argmax()], pytest.approx(probs.max() / probs.sum()))
        for doc_id, probs in enumerate(joint_probs)
    ]
    assert (
        rows_of(model.predict(make_documents_df(spark, enumerate(texts)))) == expected
    )


def test_accuracy_on_held_out_sample(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_sample_rows(sample_dir)}
    rows = predicted_languages(spark, sample_dir).collect()
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_handles_edge_case_texts_and_non_latin_scripts(spark):
    examples = [
        ("en", "the house is green"),
        ("el", "το σπίτι είναι πράσινο"),
        ("zh", "房子是绿色的"),
        ("en", None),
    ]
    model = LanguageModel.fit(make_labelled_df(spark, [*examples, (None, "ΤΟ ΣΠΊΤΙ")]))
    rows = [
        (1, "GREEN houses"),
        (2, "ΤΟ ΣΠΊΤΙ!"),
        (3, "绿色的房子" * 200_000),
        (4, None),
        (5, ""),
        (6, "12 ... 🍮"),
    ]
    predictions_df = model.predict(
        make_documents_df(spark, [*rows, rows[0], (None, "the")])
    )
    assert [row[1] for row in rows_of(predictions_df)] == [
        "en",
        "en",
        "en",
        "el",
        "zh",
        "und",
        "und",
        "und",
    ]
    assert all(
        (row.score == 0) == (row.lang_pred == "und") and math.isfinite(row.score)
        for row in predictions_df.collect()
    )


def test_ties_break_alphabetically_and_empty_model_predicts_und(spark):
    documents_df = make_documents_df(spark, [(1, "same")])
    tied_model = LanguageModel.fit(
        make_labelled_df(spark, [("b", "same"), ("a", "same")]), iterations=1
    )
    assert rows_of(tied_model.predict(documents_df)) == [(1, "a", 0.5)]
    assert rows_of(
        LanguageModel.fit(make_labelled_df(spark, []), iterations=1).predict(
            documents_df
        )
    ) == [(1, "und", 0.0)]
