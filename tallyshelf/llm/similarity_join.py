"""Exact Jaccard self-join on word shingles, using prefix filtering under multiple global orderings.

Under any global token ordering, two similar sets share at least one prefix token. Candidate pairs
are generated from the prefixes under the rarest-first ordering, and are verified only if their
prefixes also overlap under every other ordering (Rong et al., "Efficient and Scalable Processing of
String Similarity Join", 2013).

Pairs are never materialized as rows:

- Rows of equal size that differ only in shingles unique to them, such as duplicates and filled-in
  templates, form an equivalence class and are joined as one set.
- A prefix token's leader is the class with the smallest node id that contains it. A set is shuffled
  once per leader instead of once per token. The classes sent to a leader are its followers.
- In a large follower group, the sets close to the group's consensus form a clique, whose links are
  counted without pairwise comparisons.
- The remaining work is split into tiles of bounded size, which return link counts and a spanning
  forest. Only followers outside the clique are compared with all the others.
- When link counts are not needed, sets known to be in the same component need no comparison. A large
  group is first connected using a few tiles per partition, and only the sets left unconnected are
  compared with all the others.
"""

import math
from collections.abc import Callable
from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_union,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    format_string,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tallyshelf.joins import lookup_side
from tallyshelf.llm.components import connected_components
from tallyshelf.llm.expressions import index_range, row_key, unique_column_name
from tallyshelf.llm.prefix_filter import cluster_tile, find_near_consensus_sets
from tallyshelf.llm.shingles import build_ordered_shingle_sets
from tallyshelf.sinks.staging import stage

# Approximate size of the blocks in which texts are shingled.
BLOCK_BYTES = 4 << 20
# A tile joins two partitions, each limited to about this many shingles or sets, whichever is reached first.
SHINGLES_PER_PARTITION = 1 << 18
PART_SETS = 512


def find_similarity_groups(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    orders: int = 3,
    count_links: bool = True,
) -> DataFrame:
    """Group documents into connected components by Jaccard similarity.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id`, `is_linked`, `n_links` and `text_hash`.

    Each text is represented by its distinct shingles of `width` words, with A-Z lower-cased and
    compared by 64-bit hash. A shorter text is a single shingle. Two rows are linked if their Jaccard
    similarity is at least `threshold`, evaluated in integer arithmetic. `component_id` is the smallest
    id in the component. With `count_links=False` the groups are the same but `n_links` is null, which
    is far cheaper for large groups of loosely similar texts, such as pages from one template.

    Null, empty and blank texts have no shingles and are never linked. Long texts are not truncated.
    Duplicate rows are linked like any other identical texts. A null id becomes the `component_id` only
    if its group has no other id. Extra columns are ignored, and empty input produces empty output.
    """
    if width < 1 or orders < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width and orders must be positive, and the threshold above 0 and at most 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    class_signature = concat(
        format_string("%d:", "n_shingles").cast("binary"), "shared"
    )
    sets = stage(
        build_ordered_shingle_sets(
            documents, width, min_similarity, BLOCK_BYTES
        ).withColumns(
            {
                "node": monotonically_increasing_id(),
                "class_key": unhex(sha2(class_signature, 256)),
            }
        )
    )
    joinable = sets.where(col("class_key").isNotNull())
    classes = stage(
        joinable.groupBy("class_key", "n_shingles", "n_shared").agg(
            F.min("node").alias("node"),
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("copies"),
        )
    )
    followers = stage(_find_candidate_classes(joinable, classes))
    cliques = stage(_find_cliques(joinable, followers, min_similarity))

    def cluster_tiles(tiles: DataFrame) -> DataFrame:
        grouped = tiles.groupBy("leader", "low", "high")
        output_schema = "node long, root long, links long"
        return stage(
            grouped.applyInArrow(
                lambda tile: cluster_tile(tile, min_similarity, orders), output_schema
            )
        )

    if not count_links:
        cliques = _merge_connected_cliques(joinable, followers, cliques, cluster_tiles)
    forest = cluster_tiles(_tiles(joinable, followers, cliques)).unionByName(cliques)
    return (
        joinable.join(
            _assign_class_components(classes, forest, min_similarity),
            "class_key",
            "left",
        )
        .unionByName(sets.where(col("class_key").isNull()), allowMissingColumns=True)
        .select(
            "doc_id",
            "n_shingles",
            coalesce("component_id", "doc_id").alias("component_id"),
            isnotnull("n_links").alias("is_linked"),
            when(lit(count_links), zeroifnull("n_links")).alias("n_links"),
            "text_hash",
        )
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each `find_similarity_groups` group, with all its columns.

    Rows without words belong to no group and are all kept. If several rows in a group share its
    smallest id, one is kept per distinct text.
    """
    key_col, keep_col, rank_col = (
        unique_column_name(documents, name) for name in ("row_key", "wins", "place")
    )
    linked = stage(
        find_similarity_groups(documents, width, threshold, count_links=False)
        .where("is_linked")
        .select(
            concat_ws(":", "doc_id", "text_hash").alias(key_col),
            col("doc_id").eqNullSafe(col("component_id")).alias(keep_col),
        )
    )
    linked_count = linked.count()
    keyed = documents.withColumn(key_col, row_key())
    dedup_window = Window.partitionBy(key_col).orderBy(xxhash64(to_json(struct("*"))))
    representatives = (
        keyed.join(
            lookup_side(linked.where(keep_col), linked_count), key_col, "left_semi"
        )
        .withColumn(rank_col, row_number().over(dedup_window))
        .where(col(rank_col) == 1)
    )
    return (
        keyed.join(lookup_side(linked, linked_count), key_col, "left_anti")
        .drop(key_col)
        .union(representatives.drop(key_col, rank_col))
    )


def _find_candidate_classes(sets: DataFrame, classes: DataFrame) -> DataFrame:
    """Return the classes that share a prefix token with another class, each with the `leaders` of those tokens."""
    postings = classes.join(sets.select("node", "prefix"), "node").select(
        "node", "copies", "n_shared", explode("prefix").alias("token")
    )
    leaders = postings.groupBy("token").agg(
        F.min("node").alias("leader"), F.count("*").alias("holders")
    )
    return (
        postings.join(leaders.where("holders > 1"), "token")
        .groupBy("node", "copies", "n_shared")
        .agg(collect_set("leader").alias("leaders"))
    )


def _partition_count_agg() -> Column:
    """Return an aggregate expression for the fractional number of partitions a group of followers needs."""
    shingles = least(
        greatest(col("n_shared"), lit(SHINGLES_PER_PARTITION // PART_SETS)),
        lit(SHINGLES_PER_PARTITION),
    )
    return F.sum(shingles) / SHINGLES_PER_PARTITION


def _find_cliques(
    sets: DataFrame, followers: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each clique member with the clique's smallest node as `root` and its `links` to the other classes."""
    with_min_leader = followers.withColumn("leader", array_min("leaders")).drop(
        "leaders"
    )
    large_groups = (
        with_min_leader.groupBy("leader")
        .agg(ceil(_partition_count_agg()).alias("parts"))
        .where("parts > 1")
    )
    target_partitions = when(col("part") == 0, index_range(col("parts"))).otherwise(
        array("part")
    )
    members = stage(
        stage(with_min_leader.join(large_groups, "leader"))
        .join(sets.select("node", "n_shingles", "shared"), "node")
        .withColumn("part", pmod(xxhash64("node"), "parts"))
        .withColumn("target", explode(target_partitions))
        .groupBy("leader", "target")
        .applyInArrow(
            lambda group: find_near_consensus_sets(group, threshold),
            "node long, copies long, leader long",
        )
    )
    totals = members.groupBy("leader").agg(
        F.min("node").alias("root"), F.sum("copies").alias("rows")
    )
    return members.join(totals, "leader").select(
        "node", "root", (col("rows") - col("copies")).alias("links")
    )


def _merge_connected_cliques(
    sets: DataFrame,
    followers: DataFrame,
    cliques: DataFrame,
    cluster_tiles: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Iteratively merge cliques into larger connected groups, shuffling each set only a few times per iteration.

    This is only an optimization: anything left unconnected is compared exhaustively afterwards. Iteration stops
    when the remaining sets of every group fit in one partition, or when an iteration fails to halve the remainder.
    """
    with_min_leader = followers.withColumn("leaders", array(array_min("leaders")))
    prev_open_partitions = math.inf
    for attempt in count():
        large_groups = stage(
            _plan_partitions(_explode_by_leader(with_min_leader, cliques)).where(
                "open_parts > 1"
            )
        )
        open_partitions = large_groups.agg(F.sum("open_parts")).first()[0]
        if not open_partitions or 2 * open_partitions > prev_open_partitions:
            return cliques
        members = with_min_leader.join(
            large_groups, col("leaders")[0] == col("leader"), "left_semi"
        )
        components = connected_components(
            cluster_tiles(_tiles(sets, members, cliques, attempt))
            .unionByName(cliques)
            .drop("links")
        )
        roots = components.select("root").distinct().withColumn("node", col("root"))
        cliques = stage(components.unionByName(roots).withColumn("links", lit(1)))
        prev_open_partitions = open_partitions


def _explode_by_leader(followers: DataFrame, cliques: DataFrame) -> DataFrame:
    return followers.join(cliques.select("node", "root"), "node", "left").withColumn(
        "leader", explode("leaders")
    )


def _plan_partitions(assignments: DataFrame) -> DataFrame:
    """Return each leader's `largest` clique and partition counts for it (`settled_parts`) and the rest (`open_parts`)."""
    largest_clique = F.max(when(col("root").isNotNull(), struct("load", "root")))
    clique_load = zeroifnull(largest_clique["load"])
    return (
        assignments.groupBy("leader", "root")
        .agg(_partition_count_agg().alias("load"))
        .groupBy("leader")
        .agg(
            largest_clique["root"].alias("largest"),
            ceil(clique_load).alias("settled_parts"),
            ceil(F.sum("load") - clique_load).alias("open_parts"),
        )
    )


def _tiles(
    sets: DataFrame,
    followers: DataFrame,
    cliques: DataFrame,
    attempt: int | None = None,
) -> DataFrame:
    """Replicate each class's set to every tile `(leader, low, high)` in which it may find a new match.

    Members of a leader's largest clique get dedicated ("settled") partitions, which are never compared with each
    other. If `attempt` is given, only a few tiles are generated: the other ("open") partitions are paired in a
    ring, and the settled partitions are assigned to them round-robin.
    """
    assignments = _explode_by_leader(followers, cliques)
    own_partition = col("part")
    open_partitions = col("open_parts")
    total_partitions = col("open_parts") + col("settled_parts")
    in_largest_clique = col("root") == col("largest")
    node_hash = xxhash64("node", lit(attempt))
    partition_id = when(
        in_largest_clique, open_partitions + pmod(node_hash, "settled_parts")
    ).otherwise(pmod(node_hash, open_partitions))
    if attempt is None:
        paired_partitions = index_range(
            when(in_largest_clique, open_partitions).otherwise(total_partitions)
        )
    else:
        ring_neighbors = array(
            pmod(own_partition - 1, open_partitions),
            (own_partition + 1) % open_partitions,
        )
        paired_if_open = array_union(
            ring_neighbors,
            sequence(own_partition, total_partitions - 1, open_partitions),
        )
        paired_partitions = when(
            in_largest_clique, array(own_partition % open_partitions)
        ).otherwise(paired_if_open)
    return (
        assignments.join(
            _plan_partitions(assignments).where("open_parts > 0"), "leader"
        )
        .join(sets.select("node", "n_shingles", "shared"), "node")
        .withColumn("part", partition_id)
        .withColumn("other", explode(paired_partitions))
        .select(
            "leader",
            least("part", "other").alias("low"),
            greatest("part", "other").alias("high"),
            "part",
            "node",
            coalesce("root", "node").alias("clique"),
            "copies",
            "n_shingles",
            "shared",
            F.filter("leaders", lambda leader: leader < col("leader")).alias(
                "earlier_leaders"
            ),
        )
    )


def _assign_class_components(
    classes: DataFrame, forest: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return `component_id` and `n_links` per `class_key` for the classes whose rows have at least one link."""
    union_size = 2 * col("n_shingles") - col("n_shared")
    similar_within_class = (
        col("n_shared") * threshold.denominator >= union_size * threshold.numerator
    )
    n_links = coalesce("links", lit(0)) + when(
        similar_within_class, col("copies") - 1
    ).otherwise(0)
    linked = (
        classes.join(
            forest.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(connected_components(forest.select("node", "root")), "node", "left")
        .select(
            "class_key",
            "first_id",
            coalesce("root", "node").alias("root"),
            n_links.alias("n_links"),
        )
        .where("n_links > 0")
    )
    component_ids = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return linked.join(component_ids, "root").select(
        "class_key", "component_id", "n_links"
    )
