"""Balance shards by bytes, tokens and rows, using the dot-product heuristic for vector bin packing.

Groups of identical texts are processed in descending order of size. Each goes to the shard whose residual
capacity has the highest dot product with the group's demand (Panigrahy et al., 2011). This is sequential, so
only the few heavy groups are packed against the full capacity. The rest are hash-partitioned into lanes, and
each lane independently packs its share of the remaining capacity.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    crc32,
    floor,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    sha2,
    unhex,
    xxhash64,
)

from tallyshelf.llm.expressions import (
    WORD_PATTERN,
    doc_id,
    unique_column_name,
    text_or_empty,
)
from tallyshelf.operators.ranking import rank_within
from tallyshelf.sinks.staging import stage

# Each dimension's weight in the dot product. Bytes take priority when all three cannot be balanced.
BALANCE_WEIGHTS = {"bytes": 16.0, "tokens": 1.0, "rows": 1.0}
# A group is heavy if it exceeds this fraction of a shard in any dimension, so there are at most 192 per shard.
HEAVY_GROUP_FRACTION = 1 / 64

_GROUP_KEYS = ["digest", "piece"]
_ASSIGNMENT_SCHEMA = "digest binary, piece long, shard int"


def assign_shards(
    documents: DataFrame,
    shards: int = 16,
    tokens: Column | None = None,
    lane_groups: int = 50_000,
    split_oversized: bool = True,
) -> DataFrame:
    """Return `doc_id`, `size`, `n_tokens`, `text_crc32`, `shard`, `slot` and `is_split` for each input row.

    `size` is the text's UTF-8 byte length plus one for a separator. `tokens` is a row's token count and
    defaults to its word count. `slot` is the zero-based position within a shard, ordered by id. Identical
    texts go to the same shard, which causes skew if their combined size exceeds a shard's capacity. With
    `split_oversized`, such groups are spread over the fewest shards that fit them and marked `is_split`.

    Null text is treated as empty, and long texts are never truncated. Duplicate rows and null ids get their
    own slots. Ties go to the lowest shard and digest, so the result is independent of partitioning. Extra
    columns are ignored, and empty input produces empty output.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    tokens = (
        regexp_count(text_or_empty(), lit(WORD_PATTERN)) if tokens is None else tokens
    )
    text_bytes = text_or_empty().cast("binary")
    doc_stats = stage(
        documents.select(
            doc_id(),
            (length(text_bytes).cast("long") + 1).alias("size"),
            coalesce(tokens.cast("long"), lit(0)).alias("n_tokens"),
            crc32(text_bytes).alias("text_crc32"),
            unhex(sha2(text_bytes, 256)).alias("digest"),
        )
    )
    rows = (
        _split_oversized_groups(doc_stats, shards)
        if split_oversized
        else doc_stats.withColumns(_unsplit_columns())
    )
    groups = stage(
        rows.groupBy(*_GROUP_KEYS).agg(
            F.sum("size").alias("bytes"),
            F.sum("n_tokens").alias("tokens"),
            count("*").alias("rows"),
        )
    )
    heavy_assignments, light_assignments = _place(groups, shards, lane_groups)
    # Broadcast the heavy groups' assignments so that their rows are never shuffled into a single task.
    joined = rows.join(broadcast(heavy_assignments), _GROUP_KEYS, "left")
    light_rows = (
        joined.where("shard IS NULL")
        .drop("shard")
        .join(stage(light_assignments), _GROUP_KEYS)
    )
    assigned = (
        joined.where("shard IS NOT NULL").unionByName(light_rows).drop(*_GROUP_KEYS)
    )
    ranked = rank_within(
        assigned, ["shard"], ["doc_id", "text_crc32", "size", "n_tokens"]
    )
    slot = (col("rank") - 1).alias("slot")
    return ranked.select(
        "doc_id", "size", "n_tokens", "text_crc32", "shard", slot, "is_split"
    )


def write_shards(documents: DataFrame, path: str, shards: int = 16) -> None:
    """Write the documents, with all columns, as Parquet to a new directory partitioned by `shard=N`.

    A shard may span several files so it can be written in parallel; reading them in name order gives id order.
    If the documents already have a `shard` column, an underscore is appended to the partition column name.
    Nulls are preserved, and null ids sort first. Duplicate rows are all written, always to the same
    shard. Empty input produces a directory with no partitions.
    """
    shard_col = unique_column_name(documents, "shard")
    key_col = unique_column_name(documents, "row_key")
    assignments = assign_shards(documents, shards).select(
        concat_ws(":", "doc_id", "text_crc32").alias(key_col),
        col("shard").alias(shard_col),
    )
    keyed = documents.withColumn(
        key_col, concat_ws(":", "doc_id", crc32(text_or_empty().cast("binary")))
    )
    (
        keyed.join(
            assignments.groupBy(key_col).agg(F.min(shard_col).alias(shard_col)), key_col
        )
        .drop(key_col)
        .repartitionByRange(shard_col, "doc_id")
        .sortWithinPartitions(shard_col, "doc_id")
        .write.partitionBy(shard_col)
        .parquet(path)
    )


def pack(demands: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Return the bin index for each demand vector, given a capacity vector per bin.

    Each dimension is normalised by its total residual capacity across all bins. The dimension that runs out
    first, usually bytes, therefore dominates the score and ends up the most balanced.
    """
    residual = capacity.astype(np.float64)
    total_residual = residual.sum(axis=0)
    weights = np.array(list(BALANCE_WEIGHTS.values()))
    bins = np.zeros(len(demands), np.int32)
    for item in np.argsort(
        -(demands * weights / np.maximum(total_residual, 1)).sum(axis=1), kind="stable"
    ):
        demand = demands[item]
        bins[item] = np.argmax(
            residual @ (demand * weights / np.maximum(total_residual, 1) ** 2)
        )
        residual[bins[item]] -= demand
        total_residual -= demand
    return bins


def _unsplit_columns() -> dict[str, Column]:
    return {"piece": lit(0).cast("long"), "is_split": lit(False)}


def _split_oversized_groups(doc_stats: DataFrame, shards: int) -> DataFrame:
    """Add `piece`, which is 0 except in groups too large for one shard. There are fewer such groups than shards."""
    capacity = (doc_stats.agg(F.sum("size")).first()[0] or 1) / shards
    n_pieces = ceil(count("*") / greatest(floor(capacity / F.max("size")), lit(1)))
    oversized = stage(
        doc_stats.groupBy("digest").agg(n_pieces.alias("pieces")).where("pieces > 1")
    )
    if oversized.isEmpty():
        return doc_stats.withColumns(_unsplit_columns())
    oversized_rows = stage(
        doc_stats.join(broadcast(oversized), "digest").withColumn(
            "row", monotonically_increasing_id()
        )
    )
    split_rows = rank_within(
        oversized_rows, ["digest"], ["doc_id", "n_tokens", "row"]
    ).select(
        *doc_stats.columns,
        (col("rank") % col("pieces")).alias("piece"),
        lit(True).alias("is_split"),
    )
    return (
        doc_stats.join(broadcast(oversized), "digest", "left_anti")
        .withColumns(_unsplit_columns())
        .unionByName(split_rows)
    )


def _place(
    groups: DataFrame, shards: int, lane_groups: int
) -> tuple[DataFrame, DataFrame]:
    """Return separate shard assignments for the few heavy groups and for the remaining groups."""
    n_groups, *totals = groups.agg(
        count("*"), *(coalesce(F.sum(name), lit(0)) for name in BALANCE_WEIGHTS)
    ).first()
    capacity = np.tile(np.maximum(totals, 1) / shards, (shards, 1))
    is_heavy = (
        greatest(
            *(
                col(name) / float(size)
                for name, size in zip(BALANCE_WEIGHTS, capacity[0])
            )
        )
        > HEAVY_GROUP_FRACTION
    )

    heavy_keys, heavy_demands = _in_order(groups.where(is_heavy).toArrow())
    bins = pack(heavy_demands, capacity)
    np.subtract.at(capacity, bins, heavy_demands)
    capacity = np.maximum(capacity, 1e-9)
    capacity_shares = capacity / capacity.sum(axis=0)

    def pack_lane(lane: pa.Table) -> pa.Table:
        keys, demands = _in_order(lane)
        return keys.append_column(
            "shard", pa.array(pack(demands, capacity_shares * demands.sum(axis=0)))
        )

    light_groups = groups.where(~is_heavy).withColumn(
        "lane", pmod(xxhash64(*_GROUP_KEYS), lit(n_groups // lane_groups + 1))
    )
    heavy_assignments = groups.sparkSession.createDataFrame(
        heavy_keys.append_column("shard", pa.array(bins)), _ASSIGNMENT_SCHEMA
    )
    return heavy_assignments, light_groups.groupBy("lane").applyInArrow(
        pack_lane, _ASSIGNMENT_SCHEMA
    )


def _in_order(groups: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return the group keys and demand vectors, sorted by key so the result is independent of input order."""
    groups = groups.sort_by([(name, "ascending") for name in _GROUP_KEYS])
    return groups.select(_GROUP_KEYS), np.column_stack(
        [groups[name].to_numpy() for name in BALANCE_WEIGHTS]
    )
