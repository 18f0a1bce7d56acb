"""Exchange clustering: move each word to the class that maximizes the class-bigram likelihood.

Words are partitioned into groups. In each sweep, every group reassigns half of its words using a local copy of the
class-bigram counts, which are then recomputed (Martin, Liermann and Ney, 1998; Uszkoreit and Brants, 2008).

Bigram counts are partitioned into a square grid, keyed by the stripes of the first and second word. This spreads a
frequent word's neighbours across a whole row and column, and each partition needs the class assignments of only two
stripes. Partitions emit word-class co-occurrence counts. The assignments stay in a DataFrame; only the class-bigram
counts are collected to the driver.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    floor,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
)

from tallyshelf.llm.batches import (
    lengths_to_offsets,
    ranges,
    run_start_mask,
    slice_by_size,
)
from tallyshelf.llm.packs import int64_schema, pack_columns, unpack_int_columns
from tallyshelf.llm.tallies import PAYLOADS_SCHEMA, Tally, argsort_groups
from tallyshelf.sinks.staging import IterativeStaging, stage

TOKENS_PER_PART = 2_000_000
# Broadcast the class assignments for up to this many words. Larger vocabularies use a sort-merge join.
BROADCAST_WORDS = 1 << 23
_MAX_STRIPE_WORDS = 1 << 22
_MAX_STEP_WORDS = 32

# A bigram keyed by one of its words; `leads` is true if that word comes first.
CONTEXT_DTYPE = np.dtype(
    [("word", "<i4"), ("neighbour", "<i4"), ("leads", "?"), ("count", "<f8")]
)
# Compact form of `CONTEXT_DTYPE`, where `beside` encodes `2 * neighbour + leads`.
_NEIGHBOURS_SCHEMA = int64_schema("word", "beside", "count")
_BIGRAMS_SCHEMA = int64_schema("first", "second", "count")


@dataclass(frozen=True)
class Grid:
    """Partitioning scheme for zero-based word ids: word w is in stripe `w % stripes` and group `w % stripes**2`."""

    words: int
    stripes: int

    @classmethod
    def of(cls, words: int, tokens: int) -> "Grid":
        if words >= 2**31:
            raise ValueError(
                "too many words to cluster; ask for more occurrences of each"
            )
        return cls(
            words,
            max(math.isqrt(tokens // TOKENS_PER_PART), words // _MAX_STRIPE_WORDS) + 1,
        )

    @property
    def groups(self) -> int:
        return self.stripes**2

    @property
    def group_words(self) -> int:
        return self.words // self.groups + 1

    def deal_bigrams(self, first: np.ndarray, second: np.ndarray) -> pa.Array:
        """Count and partition one block's bigrams, returning a sender's `packs` column for `summed_bigrams`."""
        keys, counts = np.unique(first << 32 | second, return_counts=True)
        return self._by_part.deal(
            pa.table([keys >> 32, keys & 0xFFFFFFFF, counts], schema=_BIGRAMS_SCHEMA)
        )[0]

    def summed_bigrams(self, senders_df: DataFrame) -> DataFrame:
        return self._by_part.totals(
            senders_df, _serialize_group, "number long, contexts binary"
        )

    def lookup_side(self, classes: DataFrame) -> DataFrame:
        return classes.hint(
            "broadcast" if self.words <= BROADCAST_WORDS else "shuffle_merge"
        )

    @property
    def by_group(self) -> Tally:
        """Aggregator that sums contexts by group. Word ids must be contiguous within each group."""
        group_size = self.group_words
        return Tally.over(
            self.groups,
            _NEIGHBOURS_SCHEMA,
            ["word", "beside"],
            lambda rows: rows["word"].to_numpy() // group_size,
        )

    @property
    def _by_part(self) -> Tally:
        def get_partition_ids(rows: pa.Table) -> np.ndarray:
            return (
                rows["first"].to_numpy() % self.stripes * self.stripes
                + rows["second"].to_numpy() % self.stripes
            )

        return Tally.over(
            self.groups, _BIGRAMS_SCHEMA, ["first", "second"], get_partition_ids
        )


def run_exchange_clustering(
    parts: DataFrame,
    grid: Grid,
    seeds: Sequence[int],
    classes: int,
    num_pinned: int,
    sweeps: int,
    step_fraction: float,
) -> tuple[DataFrame, np.ndarray]:
    """Cluster the words and return `(symbol, word_class)` assignments and the class-bigram counts.

    `parts` is the staged output of `summed_bigrams`. Each seed starts in its own class and all other words start
    in the last class. The first `num_pinned` words stay in singleton classes. Concurrent moves can lower the
    likelihood, so the best assignment across all sweeps is returned.
    """
    assignment_df = stage(_initial_assignment(parts.sparkSession, grid, seeds, classes))
    context_staging = IterativeStaging()
    history = []
    for sweep in range(sweeps + 1):
        groups_df = context_staging.stage(
            _build_group_contexts(parts, assignment_df, grid, classes)
        )
        counts = _count_class_bigrams(groups_df, classes)
        history.append((assignment_df, counts))
        if sweep < sweeps:
            assignment_df = stage(
                _reassign_groups(
                    groups_df, grid, counts, sweep, num_pinned, step_fraction
                )
            )
    assignment_df, counts = max(
        history, key=lambda candidate: log_likelihood(candidate[1])
    )
    exploded_df = assignment_df.select(
        "number", posexplode("classes").alias("place", "word_class")
    )
    symbol = col("place").cast("long") * grid.groups + col("number")
    return (
        exploded_df.select(symbol.alias("symbol"), col("word_class").cast("long")),
        counts,
    )


def log_likelihood(counts: np.ndarray) -> float:
    """Return the class-dependent term of the corpus log-likelihood."""
    return float(_x_log_x(counts).sum() - 2 * _x_log_x(counts.sum(axis=0)).sum())


def reassign_words(
    contexts: np.ndarray,
    assignment: np.ndarray,
    counts: np.ndarray,
    is_movable: np.ndarray,
    num_pinned: int,
    step_fraction: float = 0.0,
) -> np.ndarray:
    """Move each movable word in a group to its best class, most frequent first, and return the new assignment.

    Counts are updated whenever the words processed since the last update account for `step_fraction` of all tokens.
    Frequent words therefore move sequentially, while rare words, which barely affect the counts, move in batches.
    """
    assignment, counts, contexts = (
        assignment.copy(),
        counts.copy(),
        contexts[is_movable[contexts["word"]]],
    )
    if not len(contexts):
        return assignment
    starts = np.flatnonzero(run_start_mask(contexts["word"]))
    lengths = np.diff(starts, append=len(contexts))
    tokens = np.add.reduceat(contexts["count"], starts) // 2
    order = np.argsort(-tokens, kind="stable")
    contexts, offsets = contexts[
        ranges(starts[order], lengths[order])
    ], lengths_to_offsets(lengths[order])
    for step in slice_by_size(tokens[order], max(int(step_fraction * counts.sum()), 1)):
        step_contexts, prev_assignment = (
            contexts[offsets[step.start] : offsets[step.stop]],
            assignment.copy(),
        )
        bounds = [*offsets[step][::_MAX_STEP_WORDS], offsets[step.stop]]
        best_classes = [
            find_best_classes(contexts[start:end], prev_assignment, counts, num_pinned)
            for start, end in pairwise(bounds)
        ]
        assignment[step_contexts["word"][run_start_mask(step_contexts["word"])]] = (
            np.concatenate(best_classes)
        )
        # A bigram of two moved words appears in the contexts of both, so avoid double-counting it.
        has_moved = assignment != prev_assignment
        changed = step_contexts[
            has_moved[step_contexts["word"]]
            & (step_contexts["leads"] | ~has_moved[step_contexts["neighbour"]])
        ]
        counts += _count_class_transitions(
            changed, assignment, len(counts)
        ) - _count_class_transitions(changed, prev_assignment, len(counts))
    return assignment


def find_best_classes(
    contexts: np.ndarray, assignment: np.ndarray, counts: np.ndarray, num_pinned: int
) -> np.ndarray:
    """Return the maximum-likelihood class for each word in `contexts`, holding all other words fixed."""
    left_counts, right_counts, self_counts = _count_neighbour_classes(
        contexts, assignment, len(counts)
    )
    source_classes = assignment[contexts["word"][run_start_mask(contexts["word"])]]
    is_source = source_classes[:, None] == np.arange(len(counts))
    diagonal_counts = left_counts + right_counts + self_counts[:, None]
    word_counts = (left_counts.sum(axis=1) + self_counts)[:, None]
    gains = _x_log_x_delta(
        counts.diagonal() - is_source * diagonal_counts, diagonal_counts
    )
    gains -= 2 * _x_log_x_delta(
        counts.sum(axis=0) - is_source * word_counts, word_counts
    )
    for side_counts, opposite_counts, counts_by_neighbour in (
        (left_counts, right_counts, counts),
        (right_counts, left_counts, counts.T),
    ):
        # One row per (word, neighbour class): that class's counts with every target class, excluding the word's own.
        word, neighbour_class = np.nonzero(side_counts)
        rows = np.arange(len(word))
        pair_counts = side_counts[word, neighbour_class]
        source_class = source_classes[word]
        remaining_counts = counts_by_neighbour[neighbour_class]
        remaining_counts[rows, source_class] -= pair_counts
        remaining_counts[neighbour_class == source_class] -= opposite_counts[
            word[neighbour_class == source_class]
        ]
        off_diagonal_gains = _x_log_x_delta(remaining_counts, pair_counts[:, None])
        off_diagonal_gains[rows, neighbour_class] = 0
        starts = np.flatnonzero(run_start_mask(word))
        gains[word[starts]] += np.add.reduceat(off_diagonal_gains, starts)
    return num_pinned + gains[:, num_pinned:].argmax(axis=1)


def _count_neighbour_classes(
    contexts: np.ndarray, assignment: np.ndarray, classes: int
) -> tuple[np.ndarray, ...]:
    """For each word, count how often each class precedes it, each class follows it, and it follows itself."""
    # Count self-bigrams under an extra class, because both of their tokens move together.
    neighbour_classes = np.where(
        contexts["neighbour"] == contexts["word"],
        np.int64(classes),
        assignment[contexts["neighbour"]],
    )
    word_indices = np.cumsum(run_start_mask(contexts["word"])) - 1
    flat_indices = neighbour_classes + (classes + 1) * (
        2 * word_indices + contexts["leads"]
    )
    counts_by_side = np.bincount(
        flat_indices, contexts["count"], (word_indices[-1] + 1) * (2 * classes + 2)
    ).reshape(-1, 2, classes + 1)
    return (
        counts_by_side[:, 0, :-1],
        counts_by_side[:, 1, :-1],
        counts_by_side[:, 1, -1],
    )


def _count_class_transitions(
    contexts: np.ndarray, assignment: np.ndarray, classes: int
) -> np.ndarray:
    word_class = assignment[contexts["word"]]
    neighbour_class = assignment[contexts["neighbour"]]
    flat_indices = np.where(
        contexts["leads"],
        word_class * classes + neighbour_class,
        neighbour_class * classes + word_class,
    )
    return np.bincount(flat_indices, contexts["count"], classes**2).reshape(
        classes, classes
    )


def _x_log_x_delta(counts: np.ndarray, increment: np.ndarray) -> np.ndarray:
    return _x_log_x(counts + increment) - _x_log_x(counts)


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _serialize_group(number: int, totals: pa.Table) -> pa.Table:
    return pa.table({"number": [number], "contexts": [pack_columns(totals)]})


def _initial_assignment(
    spark: SparkSession, grid: Grid, seeds: Sequence[int], classes: int
) -> DataFrame:
    """Return one row per group, with the initial `classes` of its words in word order."""
    positions = sequence(lit(0), lit(grid.group_words - 1))
    seed_ids = lit(list(seeds)).cast("array<long>")

    def get_initial_class(position: Column) -> Column:
        seed_position = array_position(
            seed_ids, position.cast("long") * grid.groups + col("number")
        )
        return pmod(seed_position - 1, lit(classes)).cast("int")

    return (
        spark.range(grid.groups)
        .toDF("number")
        .withColumn("classes", transform(positions, get_initial_class))
    )


def _build_group_contexts(
    parts: DataFrame, assignment_df: DataFrame, grid: Grid, classes: int
) -> DataFrame:
    """Build each group's contexts using group-local ids: one placeholder per class, followed by the group's words.

    Neighbours in other groups stay fixed while a group is updated, so they are replaced by their class placeholder.
    """
    group_size = grid.group_words
    num_local_ids = classes + grid.group_words

    def aggregate_contexts(
        words: np.ndarray,
        neighbours: np.ndarray,
        bigram_counts: np.ndarray,
        stripe: pa.Array,
        leads: int,
    ) -> pa.Table:
        class_lookup = np.zeros((grid.stripes, group_size), np.int32)
        rows = stripe.field("number").to_numpy() // grid.stripes
        class_lookup[rows] = (
            stripe.field("classes").flatten().to_numpy().reshape(len(rows), -1)
        )
        neighbour_ids = class_lookup.T.ravel()[neighbours // grid.stripes]
        is_same_group = (words - neighbours) % grid.groups == 0
        neighbour_ids[is_same_group] = (
            classes + neighbours[is_same_group] // grid.groups
        )
        order, starts = argsort_groups(
            words // grid.stripes * np.int64(num_local_ids) + neighbour_ids
        )
        unique_indices = order[starts]
        position, group_id = np.divmod(words[unique_indices], grid.groups)
        counts = np.add.reduceat(bigram_counts[order], starts)
        return pa.table(
            {
                "word": group_id * np.int64(group_size) + position,
                "beside": 2 * neighbour_ids[unique_indices] + leads,
                "count": counts,
            }
        )

    def aggregate_partitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, payload, first_stripe, second_stripe in zip(*batch.columns):
                *words, bigram_counts = unpack_int_columns(payload, 3)
                first, second = (column.astype(np.int32) for column in words)
                for leads, (word_ids, neighbours, stripe) in enumerate(
                    [(second, first, first_stripe), (first, second, second_stripe)]
                ):
                    payloads, _ = grid.by_group.deal(
                        aggregate_contexts(
                            word_ids, neighbours, bigram_counts, stripe.values, leads
                        )
                    )
                    yield pa.record_batch(
                        {"sender": [2 * number.as_py() + leads], "packs": payloads}
                    )

    def serialize_with_local_ids(group_id: int, totals: pa.Table) -> pa.Table:
        local_ids = totals["word"].to_numpy() + (classes - group_id * group_size)
        return _serialize_group(
            group_id, totals.set_column(0, "word", pa.array(local_ids))
        )

    number = col("number")
    stripes_df = assignment_df.groupBy(number % grid.stripes).agg(
        collect_list(struct("number", "classes"))
    )
    senders_df = (
        parts.withColumns(
            {"row": floor(number / grid.stripes), "column": number % grid.stripes}
        )
        .join(grid.lookup_side(stripes_df.toDF("row", "of_first")), "row")
        .join(grid.lookup_side(stripes_df.toDF("column", "of_second")), "column")
        .select("number", "contexts", "of_first", "of_second")
        .mapInArrow(aggregate_partitions, f"sender long, {PAYLOADS_SCHEMA}")
    )
    contexts_df = grid.by_group.totals(
        senders_df, serialize_with_local_ids, "number long, contexts binary"
    )
    return contexts_df.join(grid.lookup_side(assignment_df), "number")


def _iter_groups(
    batches: Iterator[pa.RecordBatch], classes: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the id, deserialized contexts and class assignment of each group."""
    for batch in batches:
        for number, word_classes, payload in zip(
            batch["number"].to_pylist(), batch["classes"], batch["contexts"]
        ):
            word, encoded_neighbour, counts = unpack_int_columns(payload, 3)
            contexts = np.asarray(
                np.rec.fromarrays(
                    [word, encoded_neighbour >> 1, encoded_neighbour & 1, counts],
                    CONTEXT_DTYPE,
                )
            )
            yield number, contexts, np.append(
                np.arange(classes), word_classes.values.to_numpy()
            )


def _count_class_bigrams(groups_df: DataFrame, classes: int) -> np.ndarray:
    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(classes**2)
        for _, contexts, assignment in _iter_groups(batches, classes):
            counts += _count_class_transitions(
                contexts[contexts["leads"]], assignment, classes
            ).ravel()
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = (
        groups_df.mapInArrow(compute_partial_counts, "cell long, count double")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    flat_indices, counts = (column.to_numpy() for column in totals.columns)
    return (
        np.bincount(flat_indices, counts, classes**2)
        .reshape(classes, classes)
        .astype(np.float64)
    )


def _reassign_groups(
    groups_df: DataFrame,
    grid: Grid,
    counts: np.ndarray,
    sweep: int,
    num_pinned: int,
    step_fraction: float,
) -> DataFrame:
    classes = len(counts)

    def reassign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, contexts, assignment in _iter_groups(batches, classes):
            position = np.arange(len(assignment)) - classes
            is_movable = ((position + sweep) % 2 == 0) & (
                position * grid.groups + number >= num_pinned
            )
            new_classes = reassign_words(
                contexts, assignment, counts, is_movable, num_pinned, step_fraction
            )[classes:]
            yield pa.record_batch(
                {"number": [number], "classes": [new_classes.astype(np.int32)]}
            )

    return groups_df.mapInArrow(reassign_batches, "number long, classes array<int>")
