"""PII detection and redaction using boosted trees over candidate spans.

High-recall patterns generate candidate spans, which may overlap. Some are certain matches, such as a well-formed
email address or a card number with a valid check digit. Boosted trees score the rest using format features and
learned cue words in the surrounding context, and a calibrated threshold per PII kind selects the final spans.
Each text is processed by a single expression of built-in functions, with no shuffle and no Python on the executors.
"""

from array import array
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    exists,
    exp,
    explode,
    flatten,
    format_string,
    greatest,
    length,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    substr,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
)

from tallyshelf.llm.boosting import BoostedTrees
from tallyshelf.llm.expressions import (
    nested_literal,
    doc_id,
    expand_struct_once,
    let,
    exclusive_scan,
    unique_column_name,
    text_or_empty,
)
from tallyshelf.llm.logistic import fit_logistic, sigmoid
from tallyshelf.llm.pii_candidates import (
    PII_KINDS,
    WORD_BUCKETS,
    generate_candidates,
    features,
    hash_candidate_words,
)
from tallyshelf.llm.pii_examples import (
    NUM_EXAMPLES,
    generate_synthetic_annotations,
    inject_synthetic_annotations,
)

# One in this many annotated texts is held out from training to calibrate the trees.
_CALIBRATION_FOLDS = 3
# A word is a cue if the positive rate of nearby candidates differs from the format-only prediction by more than
# this many standard deviations.
_CUE_DEVIATIONS = 3.5
# Cue scores range from 0 (nearby candidates are never positive) to twice this value (always positive).
_NEUTRAL_CUE = 8


@dataclass(frozen=True)
class SpanModel:
    """Span classifier made up of a cue score per word bucket, boosted trees, and a linear calibration of their log odds.

    `thresholds` holds the minimum probability for each PII kind, and `held_out` the precision and recall at that threshold.
    """

    cues: list[int]
    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: list[float]
    held_out: dict[str, tuple[float, float]]

    @classmethod
    def fit(
        cls,
        annotations: DataFrame,
        precision: float = 0.98,
        max_candidates: int = 50_000,
    ) -> "SpanModel":
        """Train on `(text, spans)` rows, where each span is `(start, end, kind)`.

        A candidate is positive if it exactly matches a span. At most `max_candidates` are sampled by hash. A third
        of the texts is held out, split by `document` if that column exists. Each kind gets the threshold with the
        best held-out F1 among those that reach `precision`.

        Null texts and null spans are treated as empty, and duplicate rows are not deduplicated. Raises ValueError
        if the input is empty or has too few candidates to both fit and calibrate.
        """
        candidate = col("candidate")

        def matches_candidate(span: Column) -> Column:
            same_offsets = (span["start"] == candidate["start"]) & (
                span["end"] == candidate["end"]
            )
            return same_offsets & (span["kind"] == _kind_name(candidate))

        sample_hash = xxhash64(
            "document" if "document" in annotations.columns else "text"
        )
        sample_df = (
            annotations.select(
                "spans",
                sample_hash.alias("draw"),
                explode(generate_candidates(text_or_empty())).alias("candidate"),
            )
            .select(
                "draw",
                exists("spans", matches_candidate),
                features(candidate),
                hash_candidate_words(candidate),
            )
            .toDF("draw", "right", "features", "words")
            .orderBy("draw", "right", "features", "words")
            .limit(max_candidates)
        )
        held_out, labels, feature_matrix, word_buckets = _collect_training_arrays(
            sample_df
        )
        if held_out.all() or not held_out.any():
            raise ValueError(
                "too few annotated texts have candidate spans to fit and calibrate a model"
            )

        train_buckets = [
            context + value
            for (context, value), is_held_out in zip(word_buckets, held_out)
            if not is_held_out
        ]
        cues = _learn_cues(train_buckets, feature_matrix[~held_out], labels[~held_out])
        cue_scores = (
            [[_NEUTRAL_CUE, *(cues[bucket] for bucket in group)] for group in groups]
            for groups in word_buckets
        )
        cue_features = np.fromiter(
            (
                agg(group)
                for groups in cue_scores
                for group in groups
                for agg in (max, min)
            ),
            np.int8,
        )
        feature_matrix = np.column_stack(
            [feature_matrix, cue_features.reshape(len(feature_matrix), -1)]
        )
        trees = BoostedTrees.fit(feature_matrix[~held_out], labels[~held_out])

        feature_matrix, labels = feature_matrix[held_out], labels[held_out]
        margins = np.column_stack(
            [trees.margins(feature_matrix), np.ones(len(feature_matrix))]
        )
        coefficients = fit_logistic(margins, labels, penalty=1.0)
        probabilities = sigmoid(margins @ coefficients)
        kinds = feature_matrix[:, 0]
        operating_points = [
            _select_threshold(
                probabilities[kinds == kind], labels[kinds == kind], precision
            )
            for kind in range(len(PII_KINDS))
        ]
        metrics = {kind: point[1:] for kind, point in zip(PII_KINDS, operating_points)}
        return cls(
            cues,
            trees,
            *coefficients.tolist(),
            [point[0] for point in operating_points],
            metrics,
        )

    @classmethod
    def from_made_up_examples(cls, spark: SparkSession) -> "SpanModel":
        """Train a model for common formats. It is calibrated on synthetic sentences, not on a real corpus."""
        return cls.fit(generate_synthetic_annotations(spark))

    @classmethod
    def from_planted_examples(
        cls, documents: DataFrame, num_examples: int = NUM_EXAMPLES
    ) -> "SpanModel":
        """Train a model on `num_examples` synthetic PII examples and hard negatives injected into corpus excerpts."""
        return cls.fit(inject_synthetic_annotations(documents, num_examples))

    def spans(self, text: Column) -> Column:
        """Return the detected `(start, end, kind, certain, probability)` spans of a text, sorted by start and kind.

        Spans marked `certain` are always kept. Any other span is kept if it meets its threshold and is not
        contained in another selected span.
        """

        def get_cue_features(buckets: Column) -> Column:
            cue_scores = array_append(
                transform(
                    buckets,
                    lambda bucket: nested_literal(self.cues, "array<int>")[bucket],
                ),
                _NEUTRAL_CUE,
            )
            return let(
                cue_scores, lambda scores: F.array(array_max(scores), array_min(scores))
            )

        def score_candidate(candidate: Column) -> Column:
            feature_vector = concat(
                features(candidate),
                flatten(transform(hash_candidate_words(candidate), get_cue_features)),
            )
            calibrated = 1 / (
                1
                + exp(-self.slope * self.trees.margin(feature_vector) - self.intercept)
            )
            probability = (
                when(candidate["certain"], 1.0)
                .otherwise(calibrated)
                .alias("probability")
            )
            return struct(
                *(
                    candidate[name].alias(name)
                    for name in ("start", "kind", "end", "certain")
                ),
                probability,
            )

        def drop_nested_spans(sorted_spans: Column) -> Column:
            return let(
                _max_preceding_end(sorted_spans),
                lambda preceding_ends: F.filter(
                    sorted_spans,
                    lambda span, i: span["certain"] | (span["end"] > preceding_ends[i]),
                ),
            )

        def to_output_struct(span: Column) -> Column:
            fields = {
                "start": span["start"],
                "end": span["end"],
                "kind": _kind_name(span),
            }
            fields |= {"certain": span["certain"], "probability": span["probability"]}
            return struct(*(value.alias(name) for name, value in fields.items()))

        def meets_threshold(span: Column) -> Column:
            return span["probability"] >= lit(self.thresholds)[span["kind"]]

        accepted_spans = F.filter(
            transform(generate_candidates(text), score_candidate), meets_threshold
        )
        return transform(
            sort_array(let(_sort_outermost_first(accepted_spans), drop_nested_spans)),
            to_output_struct,
        )


def detect_pii(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Return one row per input row, with `doc_id` and the `spans` that `SpanModel.spans` detects in the full text.

    Null and empty texts have no spans. Rows are processed independently, so duplicate rows and null ids need no
    special handling. Among candidates with the same offsets, the highest probability wins, with ties going to the
    first kind. Extra columns are ignored, and empty input produces empty output.
    """
    return documents.select(
        doc_id(),
        expand_struct_once(struct(let(text_or_empty(), model.spans).alias("spans"))),
    )


def redact(
    documents: DataFrame, model: SpanModel, length_column: str | None = None
) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as `[EMAIL]`, keeping all rows and columns.

    Overlapping spans are merged into one placeholder. Rows with a null text or no spans are unchanged. In all
    other rows, `length_column` is set to the length of the redacted text.
    """

    def redact_text(text: Column) -> Column:
        return let(
            _sort_outermost_first(model.spans(text)),
            lambda spans: when(size(spans) > 0, _replace(text, spans)),
        )

    temp_column = unique_column_name(documents, "redacted")
    updates = {"text": coalesce(temp_column, "text")}
    if length_column:
        new_length = length(temp_column).cast(documents.schema[length_column].dataType)
        updates[length_column] = coalesce(new_length, length_column)
    redacted_df = documents.select(
        "*",
        expand_struct_once(
            struct(let(text_or_empty(), redact_text).alias(temp_column))
        ),
    )
    return redacted_df.withColumns(updates).drop(temp_column)


def _kind_name(span: Column) -> Column:
    return lit(list(PII_KINDS))[span["kind"]]


def _collect_training_arrays(
    sample_df: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple[array, ...]]]:
    """Collect each candidate's held-out flag, label, format features, and context and value word buckets.

    Rows are packed into arrays as they stream in. Python objects would use many times more memory, which the
    process would not release afterwards.
    """
    held_out = []
    labels = []
    format_features = array("b")
    word_buckets = []
    for row in sample_df.toLocalIterator():
        held_out.append(row.draw % _CALIBRATION_FOLDS == 0)
        labels.append(bool(row.right))
        format_features.extend(row.features)
        word_buckets.append(tuple(array("H", group) for group in row.words))
    return (
        np.array(held_out),
        np.array(labels),
        np.array(format_features).reshape(max(len(labels), 1), -1),
        word_buckets,
    )


def _learn_cues(
    word_buckets: list[array], format_features: np.ndarray, labels: np.ndarray
) -> list[int]:
    """Score each word bucket by the sign and relative size of the residual it explains in a format-only model."""
    baseline = sigmoid(
        BoostedTrees.fit(format_features, labels, trees=20).margins(format_features)
    )
    buckets = np.fromiter(chain.from_iterable(word_buckets), np.int64)
    row_indices = np.repeat(
        np.arange(len(word_buckets)), [len(row_buckets) for row_buckets in word_buckets]
    )
    residuals = np.bincount(buckets, (labels - baseline)[row_indices], WORD_BUCKETS)
    cutoff = _CUE_DEVIATIONS * np.sqrt(
        1 + np.bincount(buckets, (baseline * (1 - baseline))[row_indices], WORD_BUCKETS)
    )
    max_positive, max_negative = (
        np.bincount(buckets, bound[row_indices], WORD_BUCKETS) + 1
        for bound in (1 - baseline, baseline)
    )
    strength = np.select(
        [residuals > cutoff, residuals < -cutoff],
        [residuals / max_positive, residuals / max_negative],
        0,
    )
    return np.rint(_NEUTRAL_CUE * (1 + strength)).astype(int).tolist()


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> tuple[float, float, float]:
    """Return `(threshold, precision, recall)` for the best F1 that meets `min_precision`, taking the middle of any ties."""
    thresholds = np.arange(1, 100) / 100
    predictions = probabilities >= thresholds[:, None]
    true_positives = (predictions & labels).sum(axis=1)
    predicted_positives = np.maximum(predictions.sum(axis=1), 1)
    scores = np.where(
        true_positives >= min_precision * predicted_positives,
        true_positives / (predicted_positives + labels.sum()),
        0,
    )
    if not scores.any():
        return 1.0, 0.0, 0.0
    tied_indices = np.flatnonzero(scores == scores.max())
    best = tied_indices[len(tied_indices) // 2]
    return (
        float(thresholds[best]),
        float(true_positives[best] / predicted_positives[best]),
        float(true_positives[best] / labels.sum()),
    )


def _sort_outermost_first(spans: Column) -> Column:
    def with_sort_key(span: Column) -> Column:
        sort_key = struct(
            span["start"], -span["end"], ~span["certain"], -span["probability"]
        )
        return struct(sort_key.alias("order"), span.alias("span"))

    return sort_array(transform(spans, with_sort_key))["span"]


def _max_preceding_end(spans: Column) -> Column:
    """For each span, return the maximum end offset of the spans before it."""
    return exclusive_scan(spans["end"], lambda acc, end: greatest(acc, end))


def _replace(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders. The text is sliced as UTF-32, whose fixed width avoids a scan to each offset."""

    def slice_utf32(utf32: Column, start: Column, end: Column) -> Column:
        byte_order_mark = unhex(lit("0000FEFF"))
        return decode(
            concat(byte_order_mark, utf32.substr(4 * start + 1, 4 * (end - start))),
            "UTF-32",
        )

    def build_redacted_text(utf32: Column, preceding_ends: Column) -> Column:
        def build_chunk(span: Column, i: Column) -> Column:
            placeholder = format_string("[%s]", upper(span["kind"]))
            return when(
                span["start"] >= preceding_ends[i],
                concat(
                    slice_utf32(utf32, preceding_ends[i], span["start"]), placeholder
                ),
            )

        return concat_ws(
            "", transform(spans, build_chunk), substr(text, array_max(spans["end"]) + 1)
        )

    utf32_text = encode(make_valid_utf8(text), "UTF-32")
    return let(
        utf32_text,
        lambda utf32: let(
            _max_preceding_end(spans),
            lambda preceding_ends: build_redacted_text(utf32, preceding_ends),
        ),
    )
