"""Reconstruct conversation threads from quoted text, for mail and forum archives without reply headers.

A line's leading `>` markers give its quote level. The paragraphs and sentences of each level are normalised
to letters and digits and hashed, so rewrapped and trimmed quotes still match. Each quoted passage is joined
to the latest earlier message that wrote it (its source), and casts a length-weighted vote for that message. Each
quoted character counts once: in its paragraph if the whole paragraph matches, and otherwise in its sentence.

Sentences like "Thanks." or "Any update?" are ambiguous, so a message is also keyed by its sentences paired with those
it quotes. When a quote has nested levels, these pair keys distinguish its source from later messages with the same text.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    desc,
    floor,
    format_string,
    inline,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    replace,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyshelf.bloom import BloomFilter
from tallyshelf.llm.expressions import text_or_empty
from tallyshelf.llm.quote_levels import NESTED_PARAGRAPH, parse_quotes
from tallyshelf.operators.ranking import with_global_rank, rank_within
from tallyshelf.sinks.staging import IterativeStaging, stage

# Quotes are first matched within spans of this many consecutive messages.
MESSAGES_PER_SPAN = 4096


def link_replies(
    messages: DataFrame, min_share: float = 0.4, span_messages: int = MESSAGES_PER_SPAN
) -> DataFrame:
    """Group `(message_id, sent_at, role, text)` rows into threads. `sent_at` may be of any orderable type.

    Returns `message_id`, `role`, `text` without quotes and their attribution lines, and:

    - `parent_id` and `quote_level`: the message that wrote the largest share (at least `min_share`) of the
      shallowest level that has such a message. A reply to a missing message thus links to its grandparent.
      Ties go to the later message, but an earlier one is preferred if it matches the deeper levels better.
      Both are null for the root of a conversation.
    - `conversation_id`: the chronological rank of the conversation's root message.
    - `depth` below the root, and a zero-based `turn`, ordered by depth and then time.

    Duplicate rows count as one message. Timestamp ties are broken by id, and null timestamps and ids sort
    first. Null text is treated as empty, and long texts are not truncated. Extra columns are ignored, and
    empty input produces empty output.
    """
    dedup_keys = ["sent_at", "message_id", "role", "digest"]
    parsed = stage(
        messages.select("message_id", "sent_at", "role", text_or_empty().alias("raw"))
        .withColumns({"digest": xxhash64("raw"), "parsed": parse_quotes(col("raw"))})
        .select(*dedup_keys, "parsed.*", monotonically_increasing_id().alias("row"))
    )
    deduplicated = parsed.groupBy(*dedup_keys).agg(F.min("row").alias("row"))
    nodes = stage(
        with_global_rank(deduplicated, dedup_keys).select(
            "row", "message_id", col("rank").alias("node")
        )
    )

    span_matches = stage(_match_within_spans(parsed.join(nodes, "row"), span_messages))
    parents = stage(
        _choose_parents(
            _deduplicate_quoted_passages(_match_across_spans(span_matches)), min_share
        )
    )
    thread_positions = _resolve_thread_roots(
        nodes.select("node").join(parents, "node", "left")
    )
    parent_ids = nodes.select(
        col("node").alias("parent"), col("message_id").alias("parent_id")
    )
    return (
        rank_within(thread_positions, ["conversation_id"], ["depth", "node"])
        .join(parents.join(parent_ids, "parent"), "node", "left")
        .join(nodes.select("node", "row"), "node")
        .join(parsed, "row")
        .withColumn("turn", col("rank") - 1)
        .select(
            "conversation_id",
            "turn",
            "depth",
            "message_id",
            "parent_id",
            "quote_level",
            "role",
            "text",
        )
    )


def format_chats(turns: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Format the output of `link_replies` as chat transcripts. Each turn is `<|role|>`, a newline, its text and `<|end|>`.

    Long conversations are split into multiple rows, numbered by `part`. A null role becomes `unknown`. In
    roles and texts, `<|` is escaped as `< |` so that a message cannot inject a turn.
    """

    def escape_delimiters(value: Column) -> Column:
        return replace(value.cast("string"), lit("<|"), lit("< |"))

    role = coalesce(escape_delimiters(col("role")), lit("unknown"))
    turn_text = format_string(
        "<|%s|>\n%s<|end|>\n", role, escape_delimiters(col("text"))
    ).alias("text")
    return (
        turns.groupBy(
            "conversation_id", floor(col("turn") / turns_per_part).alias("part")
        )
        .agg(
            sort_array(
                collect_list(struct("turn", "message_id", "parent_id", turn_text))
            ).alias("all")
        )
        .select(
            "conversation_id",
            "part",
            size("all").alias("n_turns"),
            col("all.message_id").alias("message_ids"),
            col("all.parent_id").alias("parent_ids"),
            array_join("all.text", "").alias("text"),
        )
    )


def _match_within_spans(messages: DataFrame, span_messages: int) -> DataFrame:
    """Match each quote to its latest earlier source (`writer`) in the same span, which resolves most replies.

    Matched quotes are aggregated to a sum of `letters` per message, level, paragraph and source. Only rows needed
    for cross-span matching retain `passage`: unmatched quotes, and each level-0 passage's last source in the span.
    """
    is_quote = col("level") > 0
    preceding_messages = (
        Window.partitionBy("span", "passage")
        .orderBy("node")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        messages.select(
            "node", "passages", floor(col("node") / span_messages).alias("span")
        )
        .repartition("span")
        .select("span", "node", inline("passages"))
        .withColumn(
            "near",
            when(
                is_quote, F.max(when(~is_quote, col("node"))).over(preceding_messages)
            ),
        )
        .groupBy(
            "span",
            "level",
            "paragraph",
            "whole",
            "near",
            when(is_quote, col("node")).alias("quoter"),
            when(col("near").isNull(), col("passage")).alias("passage"),
        )
        .agg(
            F.sum("letters").alias("letters"),
            F.max(when(~is_quote, col("node"))).alias("last"),
        )
        .withColumn("writer", coalesce("near", "last"))
        .drop("near", "last")
    )


def _match_across_spans(span_matches: DataFrame) -> DataFrame:
    """Return all quotes with their `node` and `parent`, resolving unmatched ones to the latest source in an earlier span.

    Even a very common passage has only two rows per span here, so it causes no skew. Few passages need a
    cross-span lookup, and a Bloom filter on those keeps nearly all other source rows out of the shuffle.
    """
    quotes = span_matches.where("level > 0")
    unmatched = quotes.where("writer IS NULL").drop("writer")
    lookup_keys = stage(unmatched.select("passage", "span").distinct())
    sources = span_matches.where("level = 0")
    if (n_keys := lookup_keys.count()) <= BloomFilter.capacity():
        sources = BloomFilter.of(lookup_keys, "passage", n_keys).thin_out(
            sources, "passage"
        )
    preceding_spans = (
        Window.partitionBy("passage")
        .orderBy("span")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    latest_sources = (
        sources.select("passage", "span", col("writer").alias("last"))
        .unionByName(lookup_keys, allowMissingColumns=True)
        .withColumn("writer", F.max("last").over(preceding_spans))
        .where("last IS NULL")
        .drop("last")
    )
    return (
        quotes.where("writer IS NOT NULL")
        .unionByName(unmatched.join(latest_sources, ["passage", "span"]))
        .selectExpr(
            "quoter AS node",
            "level",
            "paragraph",
            "whole",
            "letters",
            "writer AS parent",
        )
    )


def _deduplicate_quoted_passages(quotes: DataFrame) -> DataFrame:
    """Keep the paragraph row if the whole paragraph matched a source; otherwise keep its sentence rows."""
    has_paragraph_match = F.max(col("whole") & isnotnull("parent")).over(
        Window.partitionBy("node", "level", "paragraph")
    )
    return (
        quotes.repartition("node")
        .withColumn("is_written", has_paragraph_match)
        .where("whole = is_written")
    )


def _choose_parents(quotes: DataFrame, min_share: float) -> DataFrame:
    ranking_window = Window.partitionBy("node").orderBy(
        "level", desc("votes"), desc("parent")
    )
    level_window = Window.partitionBy("node").orderBy("level").rangeBetween(0, 0)
    return (
        quotes.groupBy("node", "level", "parent")
        .agg(
            F.sum("letters").alias("votes"),
            F.max(col("paragraph") == NESTED_PARAGRAPH).alias("fits_deeper"),
        )
        # The true parent has every pair key, so none resolves to an earlier message. The rarest gives the earliest match.
        .withColumn(
            "best_fit",
            F.min(when(col("fits_deeper"), col("parent"))).over(level_window),
        )
        .withColumn("share", col("votes") / F.sum("votes").over(level_window))
        .where(col("parent").isNotNull() & (col("share") >= min_share))
        .withColumn("place", row_number().over(ranking_window))
        .where("place = 1")
        .select(
            "node",
            least("parent", "best_fit").alias("parent"),
            col("level").alias("quote_level"),
        )
    )


def _resolve_thread_roots(edges: DataFrame) -> DataFrame:
    """Return each node's `conversation_id` and `depth` by pointer jumping, doubling the distance per iteration."""
    staging = IterativeStaging()
    ancestors = staging.stage(
        edges.selectExpr(
            "node",
            "coalesce(parent, node) AS top",
            "if(parent IS NULL, 0L, 1L) AS depth",
            "parent IS NULL AS done",
        )
    )
    while not ancestors.where("NOT done").isEmpty():
        next_hops = ancestors.selectExpr(
            "node AS top", "top AS next_top", "depth AS more", "done"
        )
        updated = ancestors.where("NOT done").drop("done").join(next_hops, "top")
        updated = updated.selectExpr("node", "next_top", "depth + more", "done")
        ancestors = staging.stage(ancestors.where("done").union(updated))
    return ancestors.select("node", col("top").alias("conversation_id"), "depth")
