"""Language identification with segmentation-marginalised unigram models.

All languages share one fixed, public vocabulary of subword pieces, and each has its own piece probabilities,
learned by expectation maximisation (Kudo, 2018). A text's likelihood in a language is the sum over all of its
segmentations. Texts are lowercased, and non-letter ASCII characters act only as word separators. Each word
is prefixed with a space and no piece spans two words, so the sum factorises into a product over words.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8

from tallyshelf.llm.batches import (
    TokenizedTexts,
    segment_sums,
    split_words,
    slice_texts,
)
from tallyshelf.llm.expressions import doc_id, text_or_empty
from tallyshelf.llm.lattice import Trie, build_trie, build_lattices, read_pieces
from tallyshelf.sinks.staging import stage

UNDETERMINED_LANGUAGE = "und"
# Every executor holds the full pieces-by-languages matrix, which takes 0.4 MB per language.
MAX_LANGUAGES = 256

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalpha())
_PSEUDO_COUNT = 0.01
# Approximate upper bound on lattice size, measured as nodes times languages.
_LATTICE_CELLS = 1 << 19


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. `log_probabilities` is a pieces-by-languages matrix; `trie` finds the pieces in a word."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    trie: Broadcast

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        vocabulary_path: str | None = None,
        iterations: int = 3,
    ) -> "LanguageModel":
        """Train on the `text` of all rows with a non-null `lang`. Rows are not deduplicated.

        The vocabulary is a tiktoken rank file, by default `byte_bpe_multi_50k.tiktoken` in `$TOKENIZER_DIR`.
        The corpus is tokenized once; the EM iterations run over its distinct words.
        """
        pieces = read_pieces(
            vocabulary_path
            or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
        )
        trie = documents.sparkSession.sparkContext.broadcast(build_trie(pieces))
        labelled_df = documents.select(
            col("lang").cast("string"), _valid_utf8_text()
        ).where(col("lang").isNotNull())
        counts_by_language = dict(
            sorted(labelled_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
        )
        if len(counts_by_language) > MAX_LANGUAGES:
            raise ValueError(
                f"a model can tell at most {MAX_LANGUAGES} languages apart"
            )
        languages = list(counts_by_language)
        doc_counts = np.array(list(counts_by_language.values()), np.float64)

        partial_counts_df = labelled_df.mapInArrow(
            lambda batches: _count_words(batches, languages),
            "language long, word binary, count long",
        )
        word_counts_df = stage(
            partial_counts_df.groupBy("language", "word").agg(
                F.sum("count").alias("count")
            )
        )
        log_probabilities = np.full((len(pieces), len(languages)), -np.log(len(pieces)))
        for _ in range(iterations):
            counts = (
                _expected_counts(word_counts_df, trie, log_probabilities)
                + _PSEUDO_COUNT
            )
            log_probabilities = np.log(counts / counts.sum(axis=0))
        return cls(
            languages, np.log(doc_counts / doc_counts.sum()), log_probabilities, trie
        )

    def predict(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, the most likely language `lang_pred` and its posterior `score` for each input row.

        Predictions depend only on the full `text`. If it is null or has no letters, or the model has no languages,
        the result is `und` with score 0. Ties go to the first language by name. Duplicate rows and null ids
        each produce a row. Extra columns are ignored, and empty input produces empty output.
        """
        labels = pa.array([*self.languages, UNDETERMINED_LANGUAGE])
        trie = self.trie
        log_priors = self.log_priors
        log_probabilities = self.log_probabilities

        def classify(texts: pa.Array) -> dict:
            label_indices = np.full(len(texts), len(log_priors))
            score = np.zeros(len(texts))
            if len(log_priors):
                has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                    zero_copy_only=False
                )
                log_joint = (
                    log_likelihoods(texts, trie.value, log_probabilities) + log_priors
                )[has_letter]
                label_indices[has_letter] = log_joint.argmax(axis=1)
                score[has_letter] = 1 / np.exp(
                    log_joint - log_joint.max(axis=1, keepdims=True)
                ).sum(axis=1)
            return {"lang_pred": labels.take(label_indices), "score": score}

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in slice_texts(batch["text"]):
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"][rows],
                            **classify(batch["text"][rows]),
                        }
                    )

        texts_df = documents.select(doc_id(), _valid_utf8_text())
        return texts_df.mapInArrow(
            predict_batches, "doc_id long, lang_pred string, score double"
        )


def log_likelihoods(
    texts: pa.Array, trie: Trie, log_probabilities: np.ndarray
) -> np.ndarray:
    """Compute each text's log-likelihood in each language, scoring each distinct word only once."""
    words = _tokenize(texts)
    num_languages = log_probabilities.shape[1]
    word_scores = np.zeros((num_languages, len(words.vocabulary)))
    for rows, lattice in build_lattices(
        words.vocabulary, trie, _LATTICE_CELLS // num_languages
    ):
        word_scores[:, rows] = lattice.log_likelihoods(log_probabilities).T
    return np.column_stack(
        [segment_sums(scores[words.ids], words.offsets) for scores in word_scores]
    )


def _valid_utf8_text() -> Column:
    return make_valid_utf8(text_or_empty()).alias("text")


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    words = split_words(pc.utf8_lower(texts), _SEPARATORS)
    return TokenizedTexts(
        pc.binary_join_element_wise(b"", words.vocabulary, b" "),
        words.ids,
        words.offsets,
    )


def _count_words(
    batches: Iterator[pa.RecordBatch], languages: list[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for rows in slice_texts(texts):
                words = _tokenize(texts[rows])
                language_ids = np.full(
                    len(words.vocabulary), languages.index(language.as_py())
                )
                yield pa.record_batch(
                    {
                        "language": language_ids,
                        "word": words.vocabulary,
                        "count": np.bincount(words.ids),
                    }
                )


def _expected_counts(
    word_counts_df: DataFrame, trie: Broadcast, log_probabilities: np.ndarray
) -> np.ndarray:
    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros_like(log_probabilities)
        for batch in batches:
            language_ids = batch["language"].to_numpy()
            word_counts = batch["count"].to_numpy()
            for rows, lattice in build_lattices(
                batch["word"], trie.value, _LATTICE_CELLS
            ):
                counts += lattice.expected_counts(
                    log_probabilities, language_ids[rows], word_counts[rows]
                )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts != 0]}
        )

    totals = (
        word_counts_df.mapInArrow(run_e_step, "cell long, count double")
        .groupBy("cell")
        .agg(F.sum("count"))
        .toArrow()
    )
    flat_indices, counts = (column.to_numpy() for column in totals.columns)
    return np.bincount(flat_indices, counts, log_probabilities.size).reshape(
        log_probabilities.shape
    )
