import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from tallyshelf.llm import tallies
from tallyshelf.llm.collocations import (
    association_score,
    top_k_per_language,
    mine_collocations,
)
from tallyshelf.llm.queries import top_collocations
from tests.building import rows_of, make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    generate_text,
    run_reference_sql,
    with_conflicting_columns,
)


def make_corpus_df(spark, rows):
    extra_columns = dict.fromkeys(
        ["id", "head", "phrase", "sender", "packs", "n"], lit(1)
    )
    return (
        with_conflicting_columns(make_df(spark, "lang string, text string", rows))
        .withColumns(extra_columns)
        .repartition(5)
    )


def brute_force_collocations(rows, min_count, max_words):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            words, lang = re.findall(r"[^\x20\x09]+", segment), (
                "und" if lang is None else lang
            )
            totals[lang] += len(words)
            for size in range(1, max_words + 1):
                counts.update(
                    (lang, phrase)
                    for phrase in zip(*(words[start:] for start in range(size)))
                )
    candidates = {
        key: count
        for key, count in counts.items()
        if count >= min_count and len(key[1]) > 1
    }
    subsumed = {
        (lang, words[start:end])
        for (lang, words), count in candidates.items()
        for start in range(len(words))
        for end in range(start + 2, len(words) + (start > 0))
        if 100 * count >= 50 * counts[lang, words[start:end]]
    }
    results = []
    for lang, words in candidates.keys() - subsumed:
        count = counts[lang, words]
        split_counts = [
            (counts[lang, words[:i]], counts[lang, words[i:]])
            for i in range(1, len(words))
        ]
        scores = [
            1_000_000 * count * count // (left * right) for left, right in split_counts
        ]
        results.append(
            (
                lang,
                " ".join(words),
                count,
                *split_counts[scores.index(min(scores))],
                totals[lang],
                min(scores),
            )
        )
    return sorted(results)


def generate_punctuated_text(seed, num_words):
    rng = Random(seed)
    separators = [" "] * 20 + [
        "  ",
        "\t",
        ". ",
        ",",
        ";",
        ":",
        "!?",
        "\n",
        "\r",
        "\x0b",
        "\x0c",
        "\xa0",
    ]
    return "".join(
        rng.choice([word, word.upper()]) + rng.choice(separators)
        for word in generate_text(seed, num_words, 60).split()
    )


@pytest.mark.parametrize("max_words, fan_out", [(2, 1024), (3, 3), (4, 1024)])
def test_collocations_match_brute_force(spark, monkeypatch, max_words, fan_out):
    monkeypatch.setattr(tallies, "FAN_OUT", fan_out)
    rows = [
        (lang, generate_punctuated_text(seed, 300))
        for seed, lang in enumerate(["en", "en", "de", None, "und", ""] * 3)
    ]
    rows += [("fr", text) for text in EDGE_CASE_TEXTS * 3] + [
        ("en", "la " * 9),
        ("long", generate_punctuated_text("long", 100_000)),
    ]
    result_df = mine_collocations(
        make_corpus_df(spark, rows), min_count=3, max_words=max_words
    )
    assert rows_of(result_df) == brute_force_collocations(rows, 3, max_words)


def test_ranking_drops_subsumed_phrases_breaks_ties_and_applies_limit(spark):
    texts = (
        ["a b c"] * 10
        + ["a b"] * 10
        + ["b c"] * 11
        + ["é x", "z y", "🍮 w", "￿ v"] * 10
        + ["too rare"] * 9
    )
    ranked_df = top_k_per_language(
        mine_collocations(make_corpus_df(spark, [("en", text) for text in texts])),
        limit=5,
    )
    assert rows_of(ranked_df, "rank", "phrase", "score") == [
        (1, "z y", 1_000_000),
        (2, "é x", 1_000_000),
        (3, "￿ v", 1_000_000),
        (4, "🍮 w", 1_000_000),
        (5, "b c", 677_419),
    ]


def test_scores_are_exact_beyond_64_bits(spark):
    cases = [
        (10**15, 10**15, 10**15 + 1),
        (3 * 10**12, 9 * 10**12, 4 * 10**12),
        (10**16 - 1,) * 3,
    ]
    scores_df = make_df(spark, "a long, l long, r long", cases).select(
        "*", association_score(*map(col, "alr"))
    )
    assert rows_of(scores_df) == sorted(
        (a, left, right, 10**6 * a * a // (left * right)) for a, left, right in cases
    )


def test_texts_without_words_return_no_rows(spark):
    assert (
        mine_collocations(
            make_corpus_df(spark, [("en", None), (None, ". ,")])
        ).collect()
        == []
    )


def test_top_collocations_matches_reference_sql(spark, sample_dir):
    actual = rows_of(top_collocations(spark, sample_dir))
    assert len(actual) > 100
    assert actual == run_reference_sql("top_collocations", sample_dir)
