"""Merkle manifest of a dataset: a single root hash covering all rows, plus a short inclusion proof per row.

H is SHA-256 in lowercase hex, and digests are hashed in that text form. A leaf is H of a row's fields, each encoded
as `-` if null and as `<UTF-8 byte length>:<value>` otherwise. Rows within a partition, such as a language, are sorted
by id. Each pair of consecutive nodes, or a trailing unpaired node, is hashed into a parent until one node remains:
the partition's subroot. The subroots, in byte order of their partition values with null first, are combined into
the root in the same way.

Proofs are built by pointer jumping. Each node starts with its sibling and a pointer to its parent. Each self-join
appends the ancestor's siblings and adopts its pointer, so a tree of height h needs log2(h) joins.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    get,
    length,
    lit,
    log2,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    unhex,
    when,
)

from tallyshelf.joins import salted_join
from tallyshelf.llm.expressions import doc_id, index_range
from tallyshelf.operators.ranking import rank_within
from tallyshelf.sinks.staging import (
    IterativeStaging,
    create_scratch_folder,
    scratch_scope,
    stage,
)

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Tree names. A non-null partition's tree is named "=<value>", which sorts after the null partition.
_TOP, _NULL_PART = "top", "-"
# Number of tree levels hashed per shuffle, which limits each group to 2**6 nodes.
_LEVELS_PER_TIER = 6
# A proof segment encodes each level as one byte for the sibling's side and 32 bytes for its digest.
_LEFT, _RIGHT, _STEP_BYTES = b"<", b">", 33


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Hash a row into a leaf. Length prefixes distinguish `("ab", "c")` from `("a", "bc")`, and null from empty."""
    values = [col(name).cast("string") for name in fields]
    encoded = [
        coalesce(concat(octet_length(value), lit(":"), value), lit("-"))
        for value in values
    ]
    return _sha256_concat(*encoded)


def build_manifest(
    documents: DataFrame, part_by: str = "lang", fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Build a manifest with `doc_id`, `part`, `position`, `leaf`, `subroot`, `root` and `proof` for each input row.

    `position` is zero-based within the partition. The proof lists the `left` and `right` sibling digests for each
    level from the leaf up: one of them is empty, or both for a trailing unpaired node. Texts are hashed in full,
    and null is distinct from empty in every field. Null ids sort first, ties on id are broken by leaf digest, and
    each duplicate row gets its own leaf. Extra columns are ignored, and empty input gives empty output.
    """
    manifest_folder = create_scratch_folder(documents.sparkSession)
    with scratch_scope():
        tree = coalesce(concat(lit("="), col(part_by).cast("string")), lit(_NULL_PART))
        hashed = documents.select(
            doc_id(), tree.alias("tree"), leaf_digest(fields).alias("digest")
        )
        leaves = _with_position(
            stage(hashed.withColumn("row", monotonically_increasing_id())),
            "doc_id",
            "digest",
            "row",
        )
        lower_nodes, subroots = _build_tree_levels(leaves)
        subroots = _with_position(
            subroots.withColumnRenamed("tree", "part").withColumn("tree", lit(_TOP)),
            "part",
        )
        upper_nodes, root_df = _build_tree_levels(subroots)
        root, upper_height = root_df.select("digest", "height").first() or (None, 0)
        lower_height = subroots.agg(F.max("height")).first()[0] or 0

        # Each subroot points to its leaf in the top tree, and the root points to itself.
        root_address = _node_address(lit(_TOP), "height", 0)
        subroot_links = _init_ancestor_pointers(
            subroots,
            _node_address("part", "height", 0),
            _node_address("tree", 0, "position"),
            "digest",
        )
        nodes = reduce(
            DataFrame.unionByName,
            [
                lower_nodes,
                subroot_links,
                upper_nodes,
                _init_ancestor_pointers(root_df, root_address, root_address),
            ],
        )
        paths = _jump_to_root(nodes, lower_height + 1 + upper_height)
        entries = manifest_folder.write(
            paths.join(leaves.drop("row"), ["tree", "position"])
        )
    return entries.select(
        "doc_id",
        when(col("tree") != _NULL_PART, substr("tree", lit(2))).alias("part"),
        "position",
        col("digest").alias("leaf"),
        "subroot",
        lit(root).cast("string").alias("root"),
        _decode_proof(col("segment")).alias("proof"),
    )


def verify(
    documents: DataFrame,
    manifest: DataFrame,
    trusted_root: str | None = None,
    fields: Sequence[str] = FIELDS,
) -> DataFrame:
    """Verify a dataset copy, returning each row's manifest entry, recomputed `folded_root` and `verified` flag.

    A row is verified if its recomputed root equals `trusted_root`, which defaults to the manifest's root. If entries
    have duplicate or null ids, a row is checked against the first entry with a matching leaf, falling back to the
    first entry for its id. A row whose id is not in the manifest has no entry and is not verified. Extra columns
    are ignored, and empty input gives empty output.
    """
    # Wrap the join keys in structs for null-safe equality.
    id_key = struct(doc_id()).alias("id")
    entry_key = struct("part", "position")
    manifest_keys = manifest.select(
        id_key, col("leaf").alias("found"), entry_key.alias("place")
    )
    matches = (
        documents.select(id_key, leaf_digest(fields).alias("found"))
        .join(
            manifest_keys.groupBy("id", "found").agg(F.min("place").alias("equal")),
            ["id", "found"],
            "left",
        )
        .join(
            manifest_keys.groupBy("id").agg(F.min("place").alias("first")), "id", "left"
        )
        .select("id.doc_id", "found", coalesce("equal", "first").alias("place"))
    )
    entries = matches.join(
        manifest.drop("doc_id").withColumn("place", entry_key).hint("shuffle_merge"),
        "place",
        "left",
    )
    recomputed = entries.select(
        *manifest.columns,
        compute_root_from_proof(col("found"), col("proof")).alias("folded_root")
    )
    expected_root = col("root") if trusted_root is None else lit(trusted_root)
    return recomputed.withColumn(
        "verified", coalesce(col("folded_root") == expected_root, lit(False))
    )


def find_missing_rows(
    documents: DataFrame, manifest: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Return the `doc_id` and `leaf` of entries missing or modified in a copy, one row per missing occurrence."""
    return manifest.select("doc_id", "leaf").exceptAll(
        documents.select(doc_id(), leaf_digest(fields))
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the Merkle root from a leaf and its inclusion proof."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: _sha256_concat(step["left"], node, step["right"]),
    )


def proof_digest(proof: Column) -> Column:
    """Return the SHA-256 of a proof's sibling digests, concatenated from the leaf up."""
    return _sha256_concat(
        transform(proof, lambda step: concat(step["left"], step["right"]))
    )


def _sha256_concat(*texts: Column) -> Column:
    return sha2(concat_ws("", *texts), 256)


def _with_position(nodes: DataFrame, *order_by: str) -> DataFrame:
    return stage(
        rank_within(nodes, ["tree"], order_by)
        .withColumn("position", col("rank") - 1)
        .drop("rank")
    )


def _node_address(
    tree: Column | str, level: Column | str | int, position: Column | str | int
) -> Column:
    level, position = (
        col(value) if isinstance(value, str) else lit(value)
        for value in (level, position)
    )
    return struct(tree, level, position).cast(
        "struct<tree: string, level: int, position: long>"
    )


def _init_ancestor_pointers(
    df: DataFrame, node: Column, ancestor: Column, subroot_col: str | None = None
) -> DataFrame:
    """Create nodes that point to their ancestor with an empty proof segment."""
    subroot = col(subroot_col) if subroot_col else lit(None).cast("string")
    return df.select(node, ancestor, lit(b""), subroot).toDF(
        "node", "ancestor", "segment", "subroot"
    )


def _build_tree_levels(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build trees from `(tree, position, digest)` leaves. Return non-root nodes and `(tree, height, digest)` roots."""
    nodes = []
    roots = []
    group_size = 1 << _LEVELS_PER_TIER
    for base_level in count(0, _LEVELS_PER_TIER):
        groups = leaves.groupBy(
            "tree", shiftright("position", _LEVELS_PER_TIER).alias("run")
        ).agg(
            sort_array(collect_list(struct("position", "digest")))["digest"].alias(
                "digests"
            )
        )
        # If the first group is not full, it contains all remaining nodes of its tree.
        is_last = (col("run") == 0) & (size("digests") < group_size)
        num_levels = when(is_last, ceil(log2(size("digests") - 0.25))).otherwise(
            _LEVELS_PER_TIER
        )
        levels = aggregate(
            index_range(num_levels),
            array("digests").cast("array<array<string>>"),
            _append_parent_level,
        )
        groups = stage(
            groups.select(
                "tree", "run", is_last.alias("is_last"), levels.alias("levels")
            )
        )

        nodes.append(_explode_non_root_nodes(groups, base_level))
        group_root = element_at("levels", -1)[0].alias("digest")
        roots.append(
            groups.where("is_last").select(
                "tree", (size("levels") + base_level - 1).alias("height"), group_root
            )
        )
        leaves = groups.where("NOT is_last").select(
            "tree", col("run").alias("position"), group_root
        )
        if leaves.isEmpty():
            return reduce(DataFrame.union, nodes), reduce(DataFrame.union, roots)


def _append_parent_level(levels: Column, level: Column) -> Column:
    children = levels[level]
    pairs = index_range(ceil(size(children) / 2))
    return array_append(
        levels,
        transform(
            pairs, lambda pair: _sha256_concat(F.slice(children, 2 * pair + 1, 2))
        ),
    )


def _explode_non_root_nodes(groups: DataFrame, base_level: int) -> DataFrame:
    """Return one row per non-root node of each group, with its parent as `ancestor` and its sibling as `segment`."""
    digests = col("digests")
    relative_level = col("rise")
    offset = col("offset")

    def encode_step(_: Column, index: Column) -> Column:
        side = when(index % 2 == 1, lit(_LEFT)).otherwise(lit(_RIGHT))
        return coalesce(
            concat(side, unhex(get(digests, index.bitwiseXOR(1)))),
            lit(bytes(_STEP_BYTES)),
        )

    position = (
        call_function("shiftleft", col("run"), _LEVELS_PER_TIER - relative_level)
        + offset
    )
    return (
        groups.select(
            "tree",
            "run",
            posexplode(F.slice("levels", 1, size("levels") - 1)).alias(
                "rise", "digests"
            ),
        )
        .select(
            "tree",
            "run",
            "rise",
            posexplode(transform(digests, encode_step)).alias("offset", "segment"),
        )
        .select(
            _node_address("tree", base_level + relative_level, position).alias("node"),
            _node_address(
                "tree", base_level + relative_level + 1, shiftright(position, 1)
            ).alias("ancestor"),
            "segment",
            lit(None).cast("string").alias("subroot"),
        )
    )


def _jump_to_root(nodes: DataFrame, height: int) -> DataFrame:
    """Return each leaf's proof `segment` up to the root, at most `height` hops away, and the `subroot` on its path."""
    level = col("node.level")
    is_top = col("node.tree") == _TOP
    staging = IterativeStaging()
    for distance in (1 << iteration for iteration in range((height - 1).bit_length())):
        nodes = staging.stage(nodes)
        # Leaf pointers only target levels that are multiples of the distance, so the other levels can be pruned.
        active_nodes = nodes.where(is_top | (level % (2 * distance) == 0))
        ancestors = nodes.where(is_top | (level % (2 * distance) == distance)).toDF(
            "ancestor", "next", "more", "passed"
        )
        if distance <= _LEVELS_PER_TIER:
            joined = active_nodes.join(ancestors, "ancestor")
        else:
            salt_key = struct(
                "node.tree", shiftright("node.position", _LEVELS_PER_TIER)
            )
            joined = salted_join(active_nodes, ancestors, ["ancestor"], salt_key)
        nodes = joined.select(
            "node",
            col("next").alias("ancestor"),
            concat("segment", "more").alias("segment"),
            coalesce("subroot", "passed").alias("subroot"),
        )
    return nodes.where(~is_top & (level == 0)).select(
        "node.tree", "node.position", "segment", "subroot"
    )


def _decode_proof(segment: Column) -> Column:
    def decode_step(level: Column) -> Column:
        start = level * _STEP_BYTES + 1
        side = substring(segment, start, 1)
        digest = lower(F.hex(substring(segment, start + 1, _STEP_BYTES - 1)))
        left, right = (
            when(side == lit(marker), digest).otherwise("")
            for marker in (_LEFT, _RIGHT)
        )
        return struct(left.alias("left"), right.alias("right"))

    return transform(index_range(length(segment) / _STEP_BYTES), decode_step)
