"""Single-machine, sort-based reference implementation of the Merkle manifest."""

import hashlib
from collections import defaultdict


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    """Return the leaf digest of a ``(doc_id, source, lang, n_chars, text)`` row."""
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(digests: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root and each leaf's proof: its left and right sibling digests at every level."""
    proofs = [[] for _ in digests]
    positions = list(range(len(digests)))
    while len(digests) > 1:
        sibling_groups = [
            digests[start : start + 16] for start in range(0, len(digests), 16)
        ]
        for leaf_index, proof in enumerate(proofs):
            positions[leaf_index], offset = divmod(positions[leaf_index], 16)
            siblings = sibling_groups[positions[leaf_index]]
            proof.append(("".join(siblings[:offset]), "".join(siblings[offset + 1 :])))
        digests = [sha256(*siblings) for siblings in sibling_groups]
    return digests[0], proofs


def compute_root_from_proof(digest: str, proof: list[tuple[str, str]]) -> str:
    for left, right in proof:
        digest = sha256(left, digest, right)
    return digest


def build_manifest_entries(rows: list[tuple]) -> list[tuple]:
    """Return each row with its source's subtree root, the overall root and its inclusion proof."""
    by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf(row))
    ):
        by_source[row[1]].append(row)
    sources = sorted(
        by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    subtrees = [
        build_merkle_tree(list(map(leaf, by_source[source]))) for source in sources
    ]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in subtrees])
    return [
        (row, subroot, root, proof + subroot_proof)
        for source, (subroot, proofs), subroot_proof in zip(
            sources, subtrees, subroot_proofs
        )
        for row, proof in zip(by_source[source], proofs)
    ]
