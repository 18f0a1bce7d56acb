"""Document quality classifier trained on pairwise preferences (Bradley and Terry, 1952).

A document's strength is a weighted sum of its text features. Document A is preferred to document B
with probability `sigmoid(strength_a - strength_b)`, so the weights minimise the logistic loss on the
pairwise feature differences. Strengths are only meaningful relative to each other, so documents are
filtered by quantile.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, ceil, col, xxhash64

from tallyshelf.llm.batches import packed, slice_texts, unpack_column
from tallyshelf.llm.expressions import doc_id, text_or_empty
from tallyshelf.llm.logistic import fit_logistic
from tallyshelf.llm.text_features import NUM_FEATURES, extract_text_features
from tallyshelf.operators.ranking import with_global_rank
from tallyshelf.sinks.staging import stage

MAX_PAIRS = 10_000
QUANTILE_STEPS = 1000


def preferences_from_labels(labels: DataFrame, max_pairs: int = MAX_PAIRS) -> DataFrame:
    """Build up to `max_pairs` `(winner_id, loser_id)` rows from `(doc_id, quality)` labels, preferring 1 over 0.

    Each class is sampled by hash, and the smaller class is cycled to match the larger. Null ids and labels are ignored.
    """

    def sample_ids(quality: int) -> np.ndarray:
        ids = labels.where(col("quality") == quality).select(doc_id()).dropna()
        return (
            ids.orderBy(xxhash64("doc_id"), "doc_id")
            .limit(max_pairs)
            .toArrow()["doc_id"]
            .to_numpy()
        )

    winner_ids = sample_ids(1)
    loser_ids = sample_ids(0)
    num_pairs = (
        max(len(winner_ids), len(loser_ids))
        if len(winner_ids) and len(loser_ids)
        else 0
    )
    table = pa.table(
        {
            "winner_id": np.resize(winner_ids, num_pairs),
            "loser_id": np.resize(loser_ids, num_pairs),
        }
    )
    return labels.sparkSession.createDataFrame(table)


@dataclass(frozen=True)
class PreferenceModel:
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        preferences: DataFrame,
        max_pairs: int = MAX_PAIRS,
        penalty: float = 0.01,
    ) -> "PreferenceModel":
        """Train on at most `max_pairs` of the `(winner_id, loser_id)` rows, sampled by hash.

        Pairs with a null or unknown id are ignored, and documents that share an id are deduplicated
        deterministically. If there are no pairs, every strength is 0.
        """
        pairs = preferences.select(
            *(col(name).cast("long") for name in ("winner_id", "loser_id"))
        ).dropna()
        pairs = (
            pairs.orderBy(xxhash64(*pairs.columns), *pairs.columns)
            .limit(max_pairs)
            .toArrow()
        )
        pair_ids = np.column_stack([column.to_numpy() for column in pairs.columns])
        doc_ids_df = documents.sparkSession.createDataFrame(
            pa.table({"doc_id": np.unique(pair_ids)})
        )

        def featurize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for ids, feature_matrix in _iter_feature_batches(batches):
                packed_features = packed(
                    feature_matrix.astype(np.float32),
                    NUM_FEATURES * np.arange(len(ids) + 1),
                )
                yield pa.record_batch({"doc_id": ids, "features": packed_features})

        feature_table = (
            _select_texts(documents)
            .join(broadcast(doc_ids_df), "doc_id", "left_semi")
            .mapInArrow(featurize_batches, "doc_id long, features binary")
            .groupBy("doc_id")
            .agg(F.min("features").alias("features"))
            .toArrow()
            .sort_by("doc_id")
        )
        ids = feature_table["doc_id"].to_numpy()
        features = unpack_column(feature_table["features"], np.float32)[0].reshape(
            -1, NUM_FEATURES
        )
        winner_indices, loser_indices = np.searchsorted(
            ids, pair_ids[np.isin(pair_ids, ids).all(axis=1)]
        ).T
        differences = (features[winner_indices] - features[loser_indices]).astype(
            np.float64
        )
        return cls(fit_logistic(differences, np.ones(len(differences)), penalty))

    def rank(self, documents: DataFrame) -> "Ranking":
        """Score and rank documents. Scores depend only on the full text.

        Null texts are treated as empty. Duplicate rows and rows with null ids each produce an output row.
        Extra columns are ignored, and empty input produces empty output.
        """
        weights = self.weights

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for ids, feature_matrix in _iter_feature_batches(batches):
                yield pa.record_batch(
                    {"doc_id": ids, "strength": (feature_matrix * weights).sum(axis=1)}
                )

        strengths = stage(
            _select_texts(documents).mapInArrow(
                score_batches, "doc_id long, strength double"
            )
        )
        return Ranking(
            stage(with_global_rank(strengths, ["strength", "doc_id"])),
            strengths.count(),
        )


@dataclass(frozen=True)
class Ranking:
    """All `size` documents as `(doc_id, strength, rank)` rows, where rank 1 is the lowest strength."""

    rows: DataFrame
    size: int

    def cut(self, quantile: float | Fraction) -> DataFrame:
        """Return each document's `strength`, its `margin` over the threshold at `quantile`, and a `kept` flag.

        The threshold is the midpoint of the two strengths around the quantile. Documents that tie with it are kept.
        """
        if not 0 <= quantile < 1:
            raise ValueError("the quantile must be at least 0 and below 1")
        cutoff_rank = math.floor(quantile * self.size)
        threshold = (
            self.rows.where(col("rank").between(cutoff_rank, cutoff_rank + 1))
            .agg(avg("strength"))
            .first()[0]
        )
        margin = col("strength") - (threshold or 0.0)
        return self.rows.select(
            "doc_id", "strength", margin.alias("margin"), (margin >= 0).alias("kept")
        )

    def best_quantile(self, labels: DataFrame) -> Fraction:
        """Return the quantile, in thousandths, that misclassifies the fewest `(doc_id, quality)` labels.

        If several quantiles tie, the middle one is returned.
        """
        first_dropped_step = ceil(col("rank") * QUANTILE_STEPS / max(self.size, 1))
        error_deltas = (
            self.rows.join(
                labels.where(col("quality").isin(0, 1)).select("doc_id", "quality"),
                "doc_id",
            )
            .groupBy(first_dropped_step)
            .agg(F.sum(2 * col("quality") - 1))
            .collect()
        )
        errors = np.zeros(QUANTILE_STEPS)
        for step, delta in error_deltas:
            errors[step:] += delta
        best_steps = np.flatnonzero(errors == errors.min())
        return Fraction(int(best_steps[len(best_steps) // 2]), QUANTILE_STEPS)


def _select_texts(documents: DataFrame) -> DataFrame:
    return documents.select(doc_id(), text_or_empty().alias("text"))


def _iter_feature_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for row_slice in slice_texts(batch["text"]):
            yield batch["doc_id"][row_slice], extract_text_features(
                batch["text"][row_slice]
            )
