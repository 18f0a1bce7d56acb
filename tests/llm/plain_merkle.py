"""Pure-Python reference implementation of the Merkle manifest, built level by level."""

import hashlib
from functools import reduce


def sha256_hex(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row):
    values = (row[name] for name in ("doc_id", "source", "lang", "n_chars", "text"))
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def compute_root_from_proof(digest, proof):
    return reduce(
        lambda node, siblings: sha256_hex(siblings[0], node, siblings[1]), proof, digest
    )


def build_tree(nodes):
    """Return the root hash and each input node's proof: the (left, right) siblings on its path to the root."""
    proofs, level = [[] for _ in nodes], 0
    while len(nodes) > 1:
        for leaf_index, proof in enumerate(proofs):
            index = leaf_index >> level
            proof.append(
                (nodes[index - 1], "")
                if index % 2
                else ("", "".join(nodes[index + 1 : index + 2]))
            )
        nodes, level = [
            sha256_hex(*nodes[start : start + 2]) for start in range(0, len(nodes), 2)
        ], level + 1
    return nodes[0], proofs


def build_manifest(rows):
    langs = sorted(
        {row["lang"] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row["doc_id"] is not None, row["doc_id"] or 0, leaf(row))
    )
    partitions = [[row for row in sorted_rows if row["lang"] == lang] for lang in langs]
    subtrees = [build_tree([*map(leaf, partition)]) for partition in partitions]
    root, upper_proofs = build_tree([subroot for subroot, _ in subtrees])
    return [
        {
            "row": row,
            "position": position,
            "leaf": leaf(row),
            "subroot": subroot,
            "root": root,
            "proof": lower + upper,
        }
        for partition, (subroot, lower_proofs), upper in zip(
            partitions, subtrees, upper_proofs
        )
        for position, (row, lower) in enumerate(zip(partition, lower_proofs))
    ]
