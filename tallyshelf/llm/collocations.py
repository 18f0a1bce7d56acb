"""Collocation mining: find phrases in each language whose parts occur together far more often than apart."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_min,
    array_prepend,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    lit,
    sequence,
    size,
    struct,
    substring_index,
    transform,
)

from tallyshelf.functions.exact import divide_truncating, to_wide_decimal
from tallyshelf.joins import salted_join
from tallyshelf.llm.expressions import text_or_empty
from tallyshelf.llm.phrase_counts import find_frequent_phrases
from tallyshelf.operators.ranking import rank_within
from tallyshelf.sinks.staging import create_scratch_folder, scratch_scope, stage

UNDETERMINED_LANGUAGE = "und"
MAX_SCORE = 1_000_000


def mine_collocations(
    documents: DataFrame,
    min_count: int = 10,
    max_words: int = 3,
    absorbed_percent: int = 50,
) -> DataFrame:
    """Return all collocations of 2 to `max_words` words, with `lang`, `phrase`, `count`, `score` and supporting counts.

    Texts have A-Z lowercased and are split into segments at `.,;:!?` and line breaks. A phrase must occur at least
    `min_count` times within a language's segments, including overlapping occurrences. Each two-way split of a phrase
    scores `floor(1_000_000 * count**2 / (left_count * right_count))`. The lowest-scoring split is used, with ties going
    to the earliest. A phrase is dropped if a longer frequent phrase containing it has at least `absorbed_percent`
    percent of its count. `lang_words` is the total word count for the language.

    Texts are not truncated, null texts are treated as empty, and a null language defaults to `und`. Duplicate rows
    are counted each time, extra columns are ignored, and empty input produces empty output.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError(
            "a collocation occurs at least once and has at least two words"
        )
    lang = coalesce(col("lang").cast("string"), lit(UNDETERMINED_LANGUAGE)).alias(
        "lang"
    )
    output_folder = create_scratch_folder(documents.sparkSession)
    with scratch_scope():
        texts = documents.select(lang, text_or_empty().alias("text"))
        lang_totals, (words, *ngram_dfs) = find_frequent_phrases(
            texts, min_count, max_words
        )
        unigram_counts = array("count")
        resolved_df = salted_join(words, lang_totals, ["lang"], col("id")).select(
            "id",
            "lang",
            "n",
            col("word").alias("phrase"),
            unigram_counts.alias("starts"),
            unigram_counts.alias("endings"),
        )
        retained_dfs = []
        for ngram_df, longer_df in zip(ngram_dfs, [*ngram_dfs[1:], None]):
            resolved_df = _resolve_phrase_words(ngram_df, stage(resolved_df))
            retained_dfs.append(
                resolved_df
                if longer_df is None
                else _drop_subsumed_phrases(resolved_df, longer_df, absorbed_percent)
            )
        return output_folder.write(_scored(reduce(DataFrame.unionByName, retained_dfs)))


def top_k_per_language(collocations: DataFrame, limit: int = 2000) -> DataFrame:
    """Return the top `limit` collocations per language, with a 1-based `rank` by score, count, then phrase bytes."""
    ranked = rank_within(
        collocations, ["lang"], [desc("score"), desc("count"), "phrase"]
    )
    return ranked.where(col("rank") <= limit)


def _resolve_phrase_words(phrases: DataFrame, shorter_phrases: DataFrame) -> DataFrame:
    """Add each phrase's text, its prefix counts (`starts`, shortest first) and suffix counts (`endings`, longest first).

    Common words are the head or tail of a large share of all phrases, so the joins are salted to handle the skew.
    """
    heads = shorter_phrases.select(
        col("id").alias("head"), "lang", "n", "phrase", "starts"
    )
    tails = shorter_phrases.select(
        col("id").alias("tail"),
        substring_index("phrase", " ", -1).alias("last"),
        "endings",
    )
    with_tails = stage(salted_join(phrases, tails, ["tail"], col("id")))
    return salted_join(with_tails, heads, ["head"], col("id")).select(
        "id",
        "lang",
        "n",
        concat_ws(" ", "phrase", "last").alias("phrase"),
        array_append("starts", col("count")).alias("starts"),
        array_prepend("endings", col("count")).alias("endings"),
    )


def _drop_subsumed_phrases(
    phrases: DataFrame, longer_phrases: DataFrame, threshold_percent: int
) -> DataFrame:
    """Drop phrases where a longer phrase containing them has at least `threshold_percent` percent of their count.

    A phrase is never more frequent than its parts, so only phrases one word longer need to be checked.
    """
    max_longer_counts = (
        longer_phrases.select(explode(array("head", "tail")).alias("id"), "count")
        .groupBy("id")
        .max("count")
    )
    is_below_threshold = (
        to_wide_decimal(col("most")) * 100
        < to_wide_decimal(col("endings")[0]) * threshold_percent
    )
    return (
        phrases.join(max_longer_counts.toDF("id", "most"), "id", "left")
        .where(col("most").isNull() | is_below_threshold)
        .drop("most")
    )


def _scored(phrases: DataFrame) -> DataFrame:
    prefix_counts = col("starts")
    suffix_counts = col("endings")

    def score_split(position: Column) -> Column:
        left_count = prefix_counts[position - 1]
        right_count = suffix_counts[position]
        score = association_score(suffix_counts[0], left_count, right_count)
        return struct(
            score.alias("score"),
            position.alias("words"),
            left_count.alias("left"),
            right_count.alias("right"),
        )

    min_score_split = array_min(
        transform(sequence(lit(1), size(prefix_counts) - 1), score_split)
    )
    return phrases.withColumn("cut", min_score_split).select(
        "lang",
        "phrase",
        suffix_counts[0].alias("count"),
        col("cut.left").alias("left_count"),
        col("cut.right").alias("right_count"),
        col("n").alias("lang_words"),
        "cut.score",
    )


def association_score(count: Column, left_count: Column, right_count: Column) -> Column:
    """Compute the association score for one split of a phrase. The result is exact for counts below 10**16."""
    return divide_truncating(
        to_wide_decimal(count) * to_wide_decimal(count) * MAX_SCORE,
        to_wide_decimal(left_count) * to_wide_decimal(right_count),
    )
