import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest

from tallyshelf.llm import exchange, tallies
from tallyshelf.llm.class_model import END, RARE, ClassBigramModel
from tallyshelf.llm.packs import packed_row_count
from tallyshelf.llm.queries import class_model_scores
from tests.building import rows_of
from tests.llm.corpus import (
    ascii_lower,
    make_documents_df,
    sort_rows,
    generate_text,
    read_sample_rows,
    with_edge_case_rows,
    split_words,
)

END_TOKEN = ""


def tokenize(text):
    return [*split_words(ascii_lower(text)), END_TOKEN]


def unigram_score(tokens, counts):
    total = counts.total() + len(counts) + 1
    return sum(math.log10((counts[token] + 1) / total) for token in tokens)


def make_class_lookup(model):
    """Return a token-to-class lookup. A token has the same class as the previous word and as the predicted word."""
    class_by_token = {END_TOKEN: END} | {
        row.word.decode(): row.word_class for row in model.vocabulary.collect()
    }
    return lambda token: class_by_token.get(token, RARE)


@pytest.mark.parametrize(("tokens_per_part", "fan_out"), [(10**6, 1024), (300, 3)])
def test_scores_match_brute_force_for_single_partition_and_multi_hop_grid(
    spark, monkeypatch, tokens_per_part, fan_out
):
    monkeypatch.setattr(exchange, "TOKENS_PER_PART", tokens_per_part)
    monkeypatch.setattr(exchange, "BROADCAST_WORDS", fan_out)
    monkeypatch.setattr(tallies, "FAN_OUT", fan_out)
    train_rows = with_edge_case_rows(
        [generate_text(seed, 40) for seed in range(60)] + ["y" * 100] * 50
    )
    model = ClassBigramModel.fit(
        make_documents_df(spark, train_rows), 4, sweeps=2, min_count=3
    )
    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    class_of = make_class_lookup(model)
    assert all(
        (class_of(token) != RARE) == (count >= 3) for token, count in counts.items()
    )

    transitions = np.zeros_like(model.transitions)
    for tokens in (tokenize(text) for _, text in train_rows):
        np.add.at(
            transitions,
            ([END, *map(class_of, tokens[:-1])], [*map(class_of, tokens)]),
            1,
        )
    assert (transitions == model.transitions).all()

    log_transitions = model.log_steps()

    def log_prob(previous, token):
        return log_transitions[class_of(previous), class_of(token)] + (
            token != END_TOKEN
        ) * math.log10(counts[token] or 1)

    for previous in (END_TOKEN, "w1", "unseen"):
        assert sum(
            10 ** log_prob(previous, token) for token in [*counts, "unseen"]
        ) == pytest.approx(1)

    def expected_row(doc_id, text):
        tokens = tokenize(text)
        score = sum(map(log_prob, [END_TOKEN, *tokens], tokens))
        return (
            doc_id,
            len(tokens),
            sum(counts[token] > 0 for token in tokens),
            score,
            unigram_score(tokens, counts),
        )

    eval_rows = [
        *train_rows,
        (900, "unseen w1 unseen"),
        (901, generate_text("long", 100_000, 2000)),
    ]
    actual = rows_of(
        model.score(make_documents_df(spark, eval_rows)),
        "doc_id",
        "n_tokens",
        "n_known",
        "score",
        "unigram_score",
    )
    assert actual == [
        pytest.approx(row) for row in sort_rows(expected_row(*row) for row in eval_rows)
    ]


@pytest.mark.parametrize("tokens_per_part", [10**6, 2000])
def test_exchange_clustering_separates_parts_of_speech(
    spark, monkeypatch, tokens_per_part
):
    monkeypatch.setattr(exchange, "TOKENS_PER_PART", tokens_per_part)
    rng = Random(1)
    words_by_pos = [
        [f"{pos}{i}" for i in range(6)] for pos in ("article", "noun", "verb")
    ]
    texts = [
        " ".join(rng.choice(words) for words in words_by_pos * 3) for _ in range(300)
    ]
    class_of = make_class_lookup(
        ClassBigramModel.fit(make_documents_df(spark, enumerate(texts)), 6)
    )
    classes_by_pos = [{class_of(word) for word in words} for words in words_by_pos]
    assert sum(map(len, classes_by_pos)) == len(set.union(*classes_by_pos))


def test_words_at_min_count_are_clustered_by_right_context(spark):
    texts = [
        f"{prefix}{i} {verb}"
        for prefix, verb in (("one", "is"), ("many", "are"))
        for i in range(6)
    ] * 10
    model = ClassBigramModel.fit(make_documents_df(spark, enumerate(texts)), 4)
    assert model.transitions[RARE].sum() == 0
    scored_df = model.score(
        make_documents_df(
            spark, enumerate(["one3 is", "one3 are", "many3 are", "many3 is"])
        )
    )
    scores = dict(rows_of(scored_df, "doc_id", "score"))
    assert scores[0] > scores[1] + 1 and scores[2] > scores[3] + 1


def test_hot_word_bigrams_are_spread_across_partitions():
    grid = exchange.Grid.of(words=90_000, tokens=10**8)
    neighbours = np.arange(90_000)
    [packs] = grid.deal_bigrams(np.full_like(neighbours, RARE), neighbours)
    assert (
        max(packed_row_count(packed) for packed in packs.values if packed.is_valid)
        < len(neighbours) / 6
    )


def test_word_reassignment_matches_brute_force_best_class():
    rng = np.random.default_rng(2)
    tokens = rng.integers(0, 12, 600) * rng.integers(1, 3, 600) % 12
    bigrams = Counter(zip(np.roll(tokens, 1).tolist(), tokens.tolist()))
    context_rows = [
        row
        for (a, b), count in bigrams.items()
        for row in ((a, b, True, count), (b, a, False, count))
    ]
    contexts = np.array(sorted(context_rows), exchange.CONTEXT_DTYPE)
    assignment = rng.integers(0, 4, 12)

    def count_transitions(classes):
        return (
            np.bincount(4 * classes[np.roll(tokens, 1)] + classes[tokens], minlength=16)
            .reshape(4, 4)
            .astype(float)
        )

    for word in range(12):
        word_mask = np.arange(12) == word
        scores = [
            exchange.log_likelihood(
                count_transitions(np.where(word_mask, target, assignment))
            )
            for target in range(4)
        ]
        assert exchange.reassign_words(
            contexts, assignment, count_transitions(assignment), word_mask, 0
        )[word] == np.argmax(scores)
        assert exchange.find_best_classes(
            contexts, assignment, count_transitions(assignment), 0
        )[word] == np.argmax(scores)


def test_class_model_beats_unigram_baseline_on_held_out_sample(spark, sample_dir):
    tokens_by_doc = {
        row["doc_id"]: tokenize(row["text"]) for row in read_sample_rows(sample_dir)
    }
    held_out_ids = {
        doc_id for doc_id in tokens_by_doc if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_doc.items()
        if doc_id not in held_out_ids
        for token in tokens
    )
    rows = class_model_scores(spark, sample_dir).collect()
    assert len(rows) == len(tokens_by_doc)
    for row in rows:
        doc_tokens = tokens_by_doc[row.doc_id]
        assert row[1:5] == (
            row.doc_id in held_out_ids,
            len(doc_tokens),
            sum(counts[token] > 0 for token in doc_tokens),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            unigram_score(doc_tokens, counts), rel=1e-10
        )
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.8


def test_model_fit_on_empty_corpus_returns_finite_scores(spark):
    model = ClassBigramModel.fit(make_documents_df(spark, []), sweeps=1)
    [row] = model.score(make_documents_df(spark, [(1, "two words")])).collect()
    assert (row.n_tokens, row.n_known, row.unigram_score) == (3, 0, 0)
    assert row.perplexity == pytest.approx(2)
