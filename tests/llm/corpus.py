"""Helpers for building small test corpora. All text is synthetic."""

import re
from importlib.resources import files
from pathlib import Path
from random import Random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.building import make_arrow_table, make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block bucket node root row row_key wins place shard digest piece overlap newer_overlap redacted spans "
    "ids leaf word count score strength rank kept size level parent depth _slice"
).split()

# Edge cases for splitting, counting and encoding text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE  two",
    "Été ÉTÉ İstanbul straße",
    "no break space\x85next\x1fline",
    "nul\x00byte ﻿mark 🍮🍮 é 中文没有空格",
    "12 34 ... --- !!!",
    "a\n\na\r\na\n \n \na",
]


def generate_text(seed, num_words, vocab_size=400):
    """Generate random words, with frequencies heavily skewed toward the start of the vocabulary."""
    rng = Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(spark, rows):
    """Build a DataFrame from `(doc_id, text)` pairs, adding a null column for each of `CONFLICTING_COLUMNS`."""
    return with_conflicting_columns(
        make_df(spark, "doc_id long, text string", list(rows))
    )


def with_conflicting_columns(df):
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit(None).cast("string")))


def with_edge_case_rows(texts):
    """Return `(doc_id, text)` rows for the texts, then edge cases, a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, "the same id with another text"),
        (None, "a text without any id"),
    ]


def sort_rows(rows):
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def write_corpus(data_dir, texts=(), labels=(), benchmark=()):
    """Write the corpus tables to a data directory and return its path. Documents get sequential IDs."""
    documents = [
        (doc_id, text, "en", None, len(text or "")) for doc_id, text in enumerate(texts)
    ]
    tables = {
        "documents": (DOCUMENTS_SCHEMA, documents),
        "labels": ("doc_id long, quality int", labels),
        "benchmark": ("item_id long, text string", benchmark),
    }
    for name, (schema_ddl, rows) in tables.items():
        pq.write_table(
            make_arrow_table(StructType.fromDDL(schema_ddl), rows),
            Path(data_dir, f"{name}.parquet"),
        )
    return str(data_dir)


def read_sample_rows(sample_dir, table="documents"):
    return pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()


def run_reference_sql(query_name, data_dir):
    """Run a query's reference SQL in DuckDB and return the sorted rows."""
    with duckdb.connect() as conn:
        conn.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
        return sort_rows(
            conn.sql(
                (files("tallyshelf.llm") / "sql" / f"{query_name}.sql").read_text()
            ).fetchall()
        )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
