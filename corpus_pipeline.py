"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, PII redaction and tokenization.

Every stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the
last preserve the input columns, whatever their names. Empty input produces empty output, long texts are
not truncated, and nulls in columns other than `text` pass through.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyshelf.llm import bpe, decontamination, pii, quality_rules, similarity_join
from tallyshelf.llm.tables import read_table, load_labeled_texts
from tallyshelf.sinks.staging import IterativeStaging, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive, or dissimilar to those labeled as trusted."""
    model = quality_rules.LikelihoodRatio.fit(
        load_labeled_texts(docs, sf_dir), col("trusted")
    )
    return quality_rules.drop_low_quality(docs, model)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates (0.8 similarity on 5-word shingles), keeping the smallest id per group."""
    return similarity_join.drop_near_duplicates(docs, width=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window=10
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders. All rows are kept, and `n_chars` is updated where the text changed."""
    length_column = "n_chars" if "n_chars" in docs.columns else None
    return pii.redact(docs, pii.SpanModel.from_planted_examples(docs), length_column)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token `ids` (none for null text), with digests of the ids and of the decoded text."""
    return (
        bpe.BytePairTokenizer(spark)
        .round_trip(docs)
        .select("doc_id", "ids", *bpe.digests())
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result to shared cluster storage.

    Once a stage's output is written, its intermediate tables and the previous stage's output are deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    staging = IterativeStaging()
    for _, stage_fn in STAGES:
        with scratch_scope():
            docs = staging.stage(stage_fn(spark, docs, sf_dir))
    return docs
