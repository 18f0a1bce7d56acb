"""Predefined corpus queries. Each takes `(spark, data_dir)` and runs over the full `documents` table.

Results that would be as large as the corpus, such as token ids, are returned as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    exp,
    lit,
    sha2,
    size,
    transform,
)

from tallyshelf.llm import (
    bpe,
    decontamination,
    line_dedup,
    merkle,
    pii,
    sharding,
    similarity_join,
)
from tallyshelf.llm.class_model import ClassBigramModel
from tallyshelf.llm.collocations import top_k_per_language, mine_collocations
from tallyshelf.llm.language_id import LanguageModel
from tallyshelf.llm.preference_ranking import PreferenceModel, preferences_from_labels
from tallyshelf.llm.tables import read_table, load_labeled_texts

# The quality score of a document exactly at the cutoff.
QUALITY_PASS_SCORE = 0.3


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.85 on 4-word shingles."""
    documents = read_table(spark, data_dir, "documents")
    groups = similarity_join.find_similarity_groups(
        documents, width=4, threshold=0.85, count_links=False
    )
    return groups.select("doc_id", "n_shingles", "component_id", "is_linked")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of near-equal byte size. Adding a shard would require a full reassignment."""
    return sharding.assign_shards(
        read_table(spark, data_dir, "documents"), shards=16
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "n_tokens",
        "is_split",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of those marked `certain`."""

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(span_strings, ",")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    documents = read_table(spark, data_dir, "documents")
    detections = pii.detect_pii(
        documents, pii.SpanModel.from_planted_examples(documents)
    )
    certain_spans = F.filter("spans", lambda span: span["certain"])
    return detections.select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (size("spans") - size(certain_spans)).cast("long").alias("n_added"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 10-gram overlap with the benchmark, and a count and digest of the matched items."""
    documents = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_benchmark_overlap(
        documents, benchmark, window=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "longest_match",
        "longest_start",
    )


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a class bigram model trained on 6/7 of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(7, 2)
    model = ClassBigramModel.fit(documents.where(~held_out))
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(4, 2)
    predictions = LanguageModel.fit(documents.where(~held_out)).predict(documents)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from 0 to 1 with a preference model trained on 80% of the labels.

    The score's odds are the odds of being preferred to a document at the cutoff, scaled so the cutoff scores 0.3.
    """
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(5, 0)
    train_labels = read_table(spark, data_dir, "labels").where(~held_out)
    ranking = PreferenceModel.fit(
        documents, preferences_from_labels(train_labels)
    ).rank(documents)
    score = QUALITY_PASS_SCORE / (
        QUALITY_PASS_SCORE + (1 - QUALITY_PASS_SCORE) * exp(-col("margin"))
    )
    return ranking.cut(ranking.best_quantile(train_labels)).select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= QUALITY_PASS_SCORE).cast("int").alias("predicted"),
        "strength",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded text."""
    encoded = bpe.BytePairTokenizer(spark).round_trip(
        read_table(spark, data_dir, "documents")
    )
    return encoded.select("doc_id", *bpe.digests())


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's Merkle leaf and proof, with the roots for its language and the full corpus."""
    return merkle.build_manifest(read_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines already seen in an earlier document; return the dropped count and a digest of the remaining text."""
    deduplicated = line_dedup.drop_duplicate_lines(
        read_table(spark, data_dir, "documents"), min_chars=10, min_documents=2
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 highest-scoring two- or three-word collocations per language.

    `a` is the phrase count, `l` and `r` are the counts of the two sides of its weakest split, and `n` is the
    language's total word count.
    """
    collocations = mine_collocations(
        read_table(spark, data_dir, "documents"),
        min_count=10,
        max_words=3,
        absorbed_percent=50,
    )
    return top_k_per_language(collocations, limit=2000).selectExpr(
        "lang",
        "rank",
        "phrase",
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "lang_words AS n",
        "score",
    )


def _in_fold(n_folds: int, fold: int) -> Column:
    """Return whether a row is in `fold`, using a deterministic CRC32 split on `doc_id`. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )
