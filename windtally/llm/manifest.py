"""A Merkle tree over a corpus, with one root digest and a short inclusion proof per document.

Digests are lower-case hex SHA-256, and parent nodes hash that hex text. Each source has its own
tree, whose leaves are its documents in ascending ``doc_id`` order. At each level, every group of 16
consecutive nodes (the last may be smaller) is hashed into one parent, until only the source's
subroot remains. The subroots, ordered by source, are combined the same way to produce the root.

Leaf positions come from rank queries on id bitmaps, and each level is a single aggregation into
16-slot arrays, so no task has to hold more than a few sibling groups of a source.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windtally.llm.bitmap_rank import rank_rows
from windtally.llm.columns import collect_by_slot
from windtally.operators.ordering import number_rows_by_range
from windtally.runtime.scratch import materialize

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_FAN_OUT_BITS = 4
_FAN_OUT = 1 << _FAN_OUT_BITS

# Tree names sort in source order (nulls first) and cannot collide with the top-level tree's name.
_NO_SOURCE = ""
_SOURCE_PREFIX = "+"
_TOP_TREE = "top"


@dataclass(frozen=True)
class Manifest:
    """The Merkle tree of a corpus: its ``leaves``, internal node ``levels`` and ``root`` digest."""

    root: str | None
    fields: Sequence[str]
    leaves: DataFrame
    levels: Sequence[DataFrame]

    def save(self, path: str) -> None:
        """Write the manifest to a new directory. The summary is written last to mark completion."""
        self.leaves.write.parquet(f"{path}/leaves")
        for i, level in enumerate(self.levels):
            level.write.parquet(f"{path}/level_{i}")
        summary = self.leaves.sparkSession.range(1, numPartitions=1).select(
            F.lit(self.root).cast("string").alias("root"),
            F.lit(list(self.fields)).alias("fields"),
            F.lit(len(self.levels)).alias("n_levels"),
        )
        summary.write.parquet(f"{path}/summary")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a manifest written by ``save``."""
        root, fields, n_levels = spark.read.parquet(f"{path}/summary").first()
        levels = [spark.read.parquet(f"{path}/level_{i}") for i in range(n_levels)]
        return cls(root, fields, spark.read.parquet(f"{path}/leaves"), levels)


def leaf_digest(fields: Sequence[str] = LEAF_FIELDS) -> Column:
    """Hash a row, encoding each field as ``<UTF-8 byte length>:<string value>``, or ``-`` if null."""

    def encode_field(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(
            F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-")
        )

    return F.sha2(F.concat(*map(encode_field, fields)), 256)


def build_manifest(docs: DataFrame, fields: Sequence[str] = LEAF_FIELDS) -> Manifest:
    """Hash the ``fields`` of every row in a single scan and build a Merkle tree over the digests.

    Every row becomes a leaf, including duplicates. Rows with a null source form their own tree,
    which sorts first. Within a source, null ids sort first and ties are broken by digest. Null and
    empty fields hash differently, and texts are never truncated. Empty input produces no leaves
    and a root of ``None``. Extra columns are ignored.
    """
    source = F.col("source").cast("string")
    tree_name = F.coalesce(F.concat(F.lit(_SOURCE_PREFIX), source), F.lit(_NO_SOURCE))
    digests = materialize(
        docs.select(
            *_leaf_key_columns(fields), source.alias("source"), tree_name.alias("tree")
        )
    )
    leaves = materialize(rank_rows(digests, "tree", "doc_id", tie="digest"))

    *lower_levels, subroots = _build_tree_levels(leaves)
    subroots = subroots.drop("position", "group_size").withColumn(
        "tree", F.lit(_TOP_TREE)
    )
    subroots = number_rows_by_range(subroots, ["tree"], [F.col("child_tree")])
    leaf_cols = {"position": F.col("position") - 1, "subroot": F.col("digest")}
    subroots = materialize(subroots.withColumns(leaf_cols))
    upper_levels = _build_tree_levels(subroots)
    root_row = upper_levels[-1].select("digest").first()
    return Manifest(
        root_row.digest if root_row else None,
        tuple(fields),
        leaves,
        [*lower_levels, subroots, *upper_levels],
    )


def add_inclusion_proofs(
    manifest: Manifest, leaves: DataFrame | None = None
) -> DataFrame:
    """Add ``subroot`` and ``proof`` columns to ``leaves`` (default: all leaves in the manifest).

    A proof has one step per hash on the path from leaf to root. Each step holds the concatenated
    sibling digests to the ``left`` and ``right`` of the path. Proofs are built top-down, so only
    one proof per sibling group is shuffled, rather than one per leaf.
    """
    *lower_levels, root_level = manifest.levels
    proofs = root_level.withColumn(
        "proof", F.array().cast("array<struct<left:string,right:string>>")
    )
    for level in reversed(lower_levels):
        proofs = _propagate_proofs(proofs, level)
    leaves = manifest.leaves if leaves is None else leaves
    return _propagate_proofs(
        proofs, leaves.withColumn("subroot", F.lit(None).cast("string"))
    )


def fold_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root digest from a leaf digest and its inclusion proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda acc, step: F.sha2(F.concat(step["left"], acc, step["right"]), 256),
    )


def compare_documents(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Return each (``doc_id``, ``digest``) whose count differs between the manifest and ``docs``.

    ``n_listed`` is the count in the manifest and ``n_found`` is the count in ``docs``. An added or
    removed row produces one entry, and a modified row produces two.
    """
    expected = manifest.leaves.select("doc_id", "digest", F.lit(True).alias("listed"))
    actual = docs.select(
        *_leaf_key_columns(manifest.fields), F.lit(False).alias("listed")
    )
    counts = (
        expected.union(actual)
        .groupBy("doc_id", "digest")
        .agg(
            F.count_if("listed").alias("n_listed"),
            F.count_if(~F.col("listed")).alias("n_found"),
        )
    )
    return counts.filter(F.col("n_listed") != F.col("n_found"))


def verify_documents(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Verify a copy of the corpus against the root digest, returning one row per manifest leaf.

    ``leaf``, ``subroot``, ``root`` and ``proof`` come from the manifest. ``folded_root`` is the
    root recomputed from the proof and the row in ``docs``, and ``verified`` is true if it equals
    ``root``. Each leaf is checked against its original row if ``docs`` still contains it, and
    otherwise against the smallest digest with the same id that is not in the manifest. If neither
    exists, ``folded_root`` is null. Added rows are reported only by ``compare_documents``.
    """
    differences = materialize(
        compare_documents(manifest, docs).withColumn("id", F.struct("doc_id"))
    )
    unexpected = (
        differences.filter("n_listed = 0")
        .groupBy("id")
        .agg(F.min("digest").alias("found"))
    )
    changes = differences.filter("n_found = 0").join(
        materialize(unexpected), "id", "left"
    )
    leaves = manifest.leaves.join(
        changes.select("digest", "n_found", "found"), "digest", "left"
    )

    actual_digest = F.when(F.col("n_found") == 0, F.col("found")).otherwise(
        F.col("digest")
    )
    recomputed = add_inclusion_proofs(manifest, leaves).select(
        "doc_id",
        "source",
        F.col("digest").alias("leaf"),
        "subroot",
        F.lit(manifest.root).cast("string").alias("root"),
        "proof",
        fold_proof(actual_digest, F.col("proof")).alias("folded_root"),
    )
    return recomputed.withColumn(
        "verified", F.col("folded_root").eqNullSafe(F.col("root"))
    )


def _leaf_key_columns(fields: Sequence[str]) -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        leaf_digest(fields).alias("digest"),
    ]


def _build_tree_levels(nodes: DataFrame) -> list[DataFrame]:
    """Build at least one level above ``nodes``, continuing until every tree has a single node.

    A tree that reaches its root early carries that node up unchanged, with null ``children``.
    """
    max_width = nodes.agg(F.max("group_size")).first()[0] or 1
    levels, width = [], F.col("group_size")
    while not levels or max_width > _FAN_OUT ** len(levels):
        sibling_groups = nodes.groupBy("tree", width, _parent_position().alias("run"))
        sibling_groups = sibling_groups.agg(
            collect_by_slot(_child_index(), F.col("digest"), _FAN_OUT).alias("slots")
        )
        child_digests = F.array_join("slots", "")
        parents = sibling_groups.select(
            F.col("tree").alias("child_tree"),
            "run",
            F.when(width > 1, F.col("slots")).alias("children"),
            "tree",
            F.col("run").alias("position"),
            F.shiftright(width + _FAN_OUT - 1, _FAN_OUT_BITS).alias("group_size"),
            F.when(width > 1, F.sha2(child_digests, 256))
            .otherwise(child_digests)
            .alias("digest"),
            F.lit(None).cast("string").alias("subroot"),
        )
        levels.append(nodes := materialize(parents))
    return levels


def _propagate_proofs(parents: DataFrame, nodes: DataFrame) -> DataFrame:
    """Copy each parent's subroot and proof to its children, prepending the child-to-parent step."""
    parent_proofs = parents.select(
        F.col("child_tree").alias("tree"),
        F.col("run").alias("parent"),
        F.col("children").alias("siblings"),
        F.col("subroot").alias("inherited"),
        "proof",
    )
    step = F.struct(
        F.array_join(F.slice("siblings", 1, _child_index()), "").alias("left"),
        F.array_join(F.slice("siblings", _child_index() + 2, _FAN_OUT), "").alias(
            "right"
        ),
    )
    proof = F.when(F.isnull("siblings"), F.col("proof")).otherwise(
        F.array_prepend("proof", step)
    )
    return (
        nodes.withColumn("parent", _parent_position())
        .join(parent_proofs, ["tree", "parent"])
        .withColumns({"subroot": F.coalesce("subroot", "inherited"), "proof": proof})
        .select(*nodes.columns, "proof")
    )


def _parent_position() -> Column:
    return F.shiftright("position", _FAN_OUT_BITS)


def _child_index() -> Column:
    return (F.col("position") % _FAN_OUT).cast("int")
