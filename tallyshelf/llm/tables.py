"""Readers for the corpus tables `documents`, `labels` and `benchmark`, stored as `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tallyshelf.bloom import flag_members


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_labeled_texts(documents: DataFrame, data_dir: str) -> DataFrame:
    """Return each document's `text` with a `trusted` flag, set if the `labels` table marks it as high quality."""
    positive_labels = read_table(documents.sparkSession, data_dir, "labels").where(
        "quality = 1"
    )
    return flag_members(
        documents.select("doc_id", "text"), positive_labels, "doc_id", "trusted"
    )
