"""Language-model scoring with class-based bigrams (Brown et al., 1992).

    P(word | previous word) = P(its class | the previous word's class) * P(word | its class)

Each text is tokenized into words, with A-Z lowercased, followed by an end token. Every word and bigram in the
training data is counted. All sufficiently frequent words, with no cap on vocabulary size, are clustered over
several sweeps of the exchange algorithm, and use the same class as both context and predicted word. Words too
rare to cluster reliably share one class, in which each keeps its own count and out-of-vocabulary words have a
count of one.

The vocabulary is a distributed table that is never loaded into a single task. In both training and scoring,
each block of texts sends one lookup request per distinct word and receives that word's vocabulary data.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from tallyshelf.llm.batches import (
    segment_sums,
    lengths_to_offsets,
    split_words,
    slice_texts,
)
from tallyshelf.llm.exchange import Grid, run_exchange_clustering
from tallyshelf.llm.expressions import doc_id, text_or_empty
from tallyshelf.llm.packs import int64_schema, pack_columns, unpack_int_columns
from tallyshelf.llm.tallies import (
    PAYLOADS_SCHEMA,
    Tally,
    with_sender_id,
    estimate_bucket_count,
    read_responses,
)
from tallyshelf.sinks.staging import (
    IterativeStaging,
    create_scratch_folder,
    scratch_scope,
    stage,
)

# Reserved symbols, each pinned to its own class. END also serves as the context for the first word of a text.
END, RARE = 0, 1
_NUM_PINNED_CLASSES = 2
_WORDS_PER_BUCKET = 250_000
_BATCHES_PER_SENDER = 16

_COUNTS_SCHEMA = pa.schema({"word": pa.binary(), "count": pa.int64()})
_ENTRIES_SCHEMA = _COUNTS_SCHEMA.append(pa.field("word_class", pa.int64()))
_SYMBOLS_SCHEMA = int64_schema("symbol")
_KNOWN_WORDS_SCHEMA = int64_schema("count", "word_class")


@dataclass(frozen=True)
class ClassBigramModel:
    """A class-based bigram language model.

    `vocabulary` has one `(word, count, word_class)` row per word, and `transitions[a, b]` counts how often
    class b follows class a.
    """

    vocabulary: DataFrame
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        num_classes: int = 48,
        sweeps: int = 6,
        min_count: int = 10,
        step_fraction: float = 1e-4,
    ) -> "ClassBigramModel":
        """Train on all texts. Null texts are treated as empty, and duplicate rows are counted each time.

        Only words that occur at least `min_count` times are clustered. Words that together account for less than
        `step_fraction` of all tokens are reassigned in one batch; set it to 0 to reassign one word at a time.
        """
        if num_classes < 1:
            raise ValueError("there must be at least one class")
        texts = documents.select(
            lit(None).cast("long").alias("doc_id"), text_or_empty().alias("text")
        )
        output_folder = create_scratch_folder(documents.sparkSession)
        with scratch_scope():
            tally = Tally.over(estimate_bucket_count(texts), _COUNTS_SCHEMA, ["word"])
            staging = IterativeStaging()
            blocks = staging.stage(
                with_sender_id(
                    _build_word_blocks(texts, tally, lambda counts: [counts])
                )
            )
            words, responses = _assign_word_ids(blocks, tally, min_count)
            max_symbol, num_tokens = words.agg(F.max("symbol"), F.sum("count")).first()
            grid = Grid.of((max_symbol or RARE) + 1, num_tokens or 0)

            def count_bigrams(block: pa.Table, block_responses: pa.Table) -> pa.Table:
                word_indices, offsets = _unpack_word_indices(block)
                symbols = np.insert(
                    read_responses(block_responses, _SYMBOLS_SCHEMA)[
                        "symbol"
                    ].to_numpy()[word_indices],
                    offsets[1:],
                    END,
                )
                return pa.table(
                    {
                        "sender": block["sender"],
                        "packs": grid.deal_bigrams(np.roll(symbols, 1), symbols),
                    }
                )

            cogrouped = blocks.drop("packs").groupBy("sender").cogroup(responses)
            bigram_counts = staging.stage(
                grid.summed_bigrams(
                    cogrouped.applyInArrow(
                        count_bigrams, f"sender long, {PAYLOADS_SCHEMA}"
                    )
                )
            )
            frequent_words = words.where(col("symbol") != RARE)
            seeds = [
                END,
                RARE,
                *(
                    row.symbol
                    for row in frequent_words.orderBy(desc("count"), "symbol").take(
                        num_classes
                    )
                ),
            ]
            assignments, transitions = run_exchange_clustering(
                bigram_counts,
                grid,
                seeds,
                num_classes + _NUM_PINNED_CLASSES,
                _NUM_PINNED_CLASSES,
                sweeps,
                step_fraction,
            )
            rare_words = words.where(col("symbol") == RARE).withColumnRenamed(
                "symbol", "word_class"
            )
            return cls(
                output_folder.write(
                    rare_words.unionByName(
                        frequent_words.join(assignments, "symbol").drop("symbol")
                    )
                ),
                transitions,
            )

    @property
    def train_tokens(self) -> int:
        return int(self.transitions.sum())

    def score(self, documents: DataFrame) -> DataFrame:
        """Return one row per input row: `doc_id`, `n_tokens`, `n_known`, `score`, `perplexity` and `unigram_score`.

        `score` is the log10 probability of the full text, and `unigram_score` is a baseline from a unigram
        model with add-one smoothing. Null and empty texts consist of just the end token. Duplicate rows and
        rows with a null `doc_id` are preserved. Extra columns are ignored, and empty input produces empty
        output. Scores are finite even if the model was trained on no data.
        """
        log_transitions = self.log_steps()
        end_count = int(self.transitions[:, END].sum())
        vocab_size = self.vocabulary.count()
        log_normalizer = math.log10(
            self.train_tokens + vocab_size + (end_count > 0) + 1
        )

        def score_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
            if not len(block):
                return pa.table({})
            word_indices, offsets = _unpack_word_indices(block)
            counts, classes = (
                column.to_numpy()
                for column in read_responses(
                    block_responses, _KNOWN_WORDS_SCHEMA
                ).columns
            )
            token_classes = np.insert(
                np.maximum(classes, RARE)[word_indices], offsets[1:], END
            )
            n_tokens = np.diff(offsets) + 1
            transition_scores = segment_sums(
                log_transitions[np.roll(token_classes, 1), token_classes],
                lengths_to_offsets(n_tokens),
            )
            unigram_scores = (
                segment_sums(np.log10(counts + 1)[word_indices], offsets)
                + math.log10(end_count + 1)
                - log_normalizer * n_tokens
            )
            return pa.table(
                {
                    "doc_id": block["doc_ids"][0].values,
                    "n_tokens": n_tokens,
                    "n_known": segment_sums((counts > 0)[word_indices], offsets).astype(
                        np.int64
                    )
                    + (end_count > 0),
                    "score": transition_scores
                    + segment_sums(
                        np.log10(np.maximum(counts, 1))[word_indices], offsets
                    ),
                    "unigram_score": unigram_scores,
                }
            )

        # Lookup by aggregation: texts contribute zeros, so summing by word returns that word's vocabulary entry.
        texts = documents.select(doc_id(), text_or_empty().alias("text"))
        tally = Tally.over(
            estimate_bucket_count(texts) + vocab_size // _WORDS_PER_BUCKET,
            _ENTRIES_SCHEMA,
            ["word"],
        )
        requests = _build_word_blocks(
            texts, tally, lambda counts: [np.zeros_like(counts)] * 2
        )
        blocks = stage(
            with_sender_id(
                requests.unionByName(
                    _pack_vocabulary(self.vocabulary, tally), allowMissingColumns=True
                )
            )
        )
        _, responses = tally.settle(
            blocks,
            lambda _, totals: totals.select(_KNOWN_WORDS_SCHEMA.names),
            _KNOWN_WORDS_SCHEMA,
        )
        cogrouped = (
            blocks.where("doc_ids IS NOT NULL")
            .drop("packs")
            .groupBy("sender")
            .cogroup(responses)
        )
        output_schema = "doc_id long, n_tokens long, n_known long, score double, unigram_score double"
        perplexity = F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity")
        scored = cogrouped.applyInArrow(score_block, output_schema)
        return scored.select(
            "doc_id", "n_tokens", "n_known", "score", perplexity, "unigram_score"
        )

    def log_steps(self) -> np.ndarray:
        """Return the matrix of log10(P(class b | class a) / token count of b).

        Multiplying the ratio by a word's count gives the word's probability. Transitions are smoothed toward the
        marginal class distribution with Witten-Bell interpolation. Entries for empty classes are 0.
        """
        class_counts = self.transitions.sum(axis=0)
        class_counts[[END, RARE]] += 1
        num_successors = np.maximum(np.count_nonzero(self.transitions, axis=1), 1)[
            :, None
        ]
        smoothed = self.transitions + num_successors * class_counts / class_counts.sum()
        smoothed /= smoothed.sum(axis=1, keepdims=True)
        class_counts[END] = 1
        return np.log10(
            smoothed / np.maximum(class_counts, 1),
            where=class_counts > 0,
            out=np.zeros_like(smoothed),
        )


def _build_word_blocks(
    texts: DataFrame, tally: Tally, value_fn: Callable[[np.ndarray], list[np.ndarray]]
) -> DataFrame:
    """Build one row per slice of texts, with a payload of its distinct words and `value_fn` of their local counts."""

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_texts(batch["text"]):
                words = split_words(batch["text"][row_slice])
                doc_ids = batch["doc_id"][row_slice]
                requests = pa.table(
                    [words.vocabulary, *value_fn(np.bincount(words.ids))],
                    schema=tally.schema,
                )
                payloads, response_indices = tally.deal(requests)
                yield pa.record_batch(
                    {
                        "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
                        "lengths": [pack_columns({"words": words.counts})],
                        "places": [
                            pack_columns({"place": response_indices[words.ids]})
                        ],
                        "packs": payloads,
                    }
                )

    return texts.mapInArrow(
        tokenize_batches,
        f"doc_ids array<long>, lengths binary, places binary, {PAYLOADS_SCHEMA}",
    )


def _unpack_word_indices(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's index into the block's responses, and the word offsets of the block's texts."""
    [word_indices], [lengths] = (
        unpack_int_columns(block[name][0], 1) for name in ("places", "lengths")
    )
    return word_indices, lengths_to_offsets(lengths)


def _assign_word_ids(
    blocks: DataFrame, tally: Tally, min_count: int
) -> tuple[DataFrame, GroupedData]:
    """Return all `(word, count, symbol)` rows and the symbol lookup responses. IDs are interleaved across buckets."""

    def assign_symbols(bucket: int, totals: pa.Table) -> pa.Table:
        frequent_indices = np.flatnonzero(totals["count"].to_numpy() >= min_count)
        symbols = np.full(len(totals), RARE)
        sorted_indices = frequent_indices[
            pc.sort_indices(totals["word"].take(frequent_indices)).to_numpy()
        ]
        symbols[sorted_indices] = (
            _NUM_PINNED_CLASSES
            + np.arange(len(frequent_indices)) * tally.buckets
            + bucket
        )
        return pa.table({"symbol": symbols})

    def add_symbol_column(bucket: int, totals: pa.Table) -> pa.Table:
        return totals.append_column("symbol", assign_symbols(bucket, totals)["symbol"])

    return tally.settle(
        blocks,
        assign_symbols,
        _SYMBOLS_SCHEMA,
        add_symbol_column,
        "word binary, count long, symbol long",
    )


def _pack_vocabulary(vocabulary: DataFrame, tally: Tally) -> DataFrame:
    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while batch_group := list(islice(batches, _BATCHES_PER_SENDER)):
            yield pa.record_batch(
                {
                    "packs": tally.deal(
                        pa.Table.from_batches(batch_group).cast(_ENTRIES_SCHEMA)
                    )[0]
                }
            )

    return vocabulary.select(_ENTRIES_SCHEMA.names).mapInArrow(
        pack_batches, PAYLOADS_SCHEMA
    )
