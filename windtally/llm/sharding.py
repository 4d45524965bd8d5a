"""Shard assignment by weighted rendezvous hashing over a hierarchy of regions and racks.

At each level, every child scores ``ln(u) / weight``, where ``u`` is a hash of the row's key and the
child's name, and the highest score is selected. A child is therefore selected in proportion to its
weight, and its score is independent of its siblings. Changing one weight only moves rows into or
out of that child, and no rows move outside its parent. All logic runs as Spark SQL expressions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windtally.llm.columns import typed_literal, unused_column_name, uniform_hash

# Number of window partitions used to assign slots, with a minimum of one per shard.
_SLOT_GROUPS = 1 << 16


@dataclass(frozen=True)
class Shard:
    """A leaf node, weighted relative to the other shards in its rack."""

    number: int
    weight: float = 1.0

    @property
    def name(self) -> str:
        return f"shard-{self.number}"


@dataclass(frozen=True)
class Branch:
    """A region or rack, weighted relative to its siblings; a weight of 0 drains it.

    The weight is independent of the children's weights. A new shard therefore only takes rows from
    its own rack, and no other rows move unless the rack's weight is also increased.
    """

    name: str
    children: Sequence["Branch | Shard"]
    weight: float = 1.0


def build_uniform_tree(
    n_shards: int, n_regions: int = 2, racks_per_region: int = 2
) -> list[Branch]:
    """Build equally weighted regions and racks, and distribute the shards round-robin.

    Shard sizes are balanced whenever the shard count is a multiple of the rack count.
    """
    n_racks = n_regions * racks_per_region
    racks = [
        Branch(
            f"rack-{rack}", [Shard(number) for number in range(rack, n_shards, n_racks)]
        )
        for rack in range(min(n_racks, n_shards))
    ]
    return [
        Branch(f"region-{n}", racks[n::n_regions])
        for n in range(min(n_regions, n_shards))
    ]


def shard_for_key(key: Column, regions: Sequence[Branch]) -> Column:
    """Return the shard number for a key. Null keys are hashed like any other value."""
    node_index = F.lit(0)
    for depth, level in enumerate(_build_tree_levels(regions)):
        children = typed_literal(
            level, "array<array<struct<name:string,weight:double,place:int>>>"
        )

        def score_child(child: Column) -> Column:
            score = (
                F.log(uniform_hash(key, F.lit(depth), child["name"])) / child["weight"]
            )
            return F.struct(score.alias("straw"), child["place"].alias("place"))

        node_index = F.array_max(F.transform(children[node_index], score_child))[
            "place"
        ]
    return node_index


def assign_shards(
    df: DataFrame,
    regions: Sequence[Branch],
    key: str = "doc_id",
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's contiguous 0-based index in its shard, in hash order.

    The shard depends only on the key and the tree, so text content and nulls in other columns have
    no effect. Rows with duplicate or null keys share a shard and get distinct slots, using the
    ``ties`` columns as tiebreakers. Empty input produces empty output. Existing ``shard`` and
    ``slot`` columns are overwritten; all other columns are preserved.
    """
    n_shards = sum(map(len, _build_tree_levels(regions)[-1]))
    group_col = unused_column_name(df, "slot_group")
    offset_col = unused_column_name(df, "first_slot")
    sort_hash = F.xxhash64(key, *ties)
    sharded_df = df.withColumns(
        {
            "shard": shard_for_key(F.col(key), regions),
            group_col: F.pmod(sort_hash, F.lit(max(_SLOT_GROUPS // n_shards, 1))),
        }
    )
    # Rank within groups so no task numbers a whole shard. The offsets table has one row per group.
    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy(group_col))
    counts_df = sharded_df.groupBy("shard", group_col).count()
    offsets_df = counts_df.select(
        "shard", group_col, (running_total - F.col("count")).alias(offset_col)
    )
    rank = F.row_number().over(
        Window.partitionBy("shard", group_col).orderBy(sort_hash, key, *ties)
    )
    joined_df = sharded_df.join(F.broadcast(offsets_df), ["shard", group_col])
    return joined_df.withColumn("slot", F.col(offset_col) + rank - 1).drop(
        group_col, offset_col
    )


def _build_tree_levels(regions: Sequence[Branch]) -> list[list[list[dict]]]:
    """List positive-weight children by level and parent, with next-level index or shard number."""
    levels, sibling_groups = [], [regions]
    while True:
        sibling_groups = [
            [child for child in group if child.weight > 0] for group in sibling_groups
        ]
        nodes = [child for group in sibling_groups for child in group]
        if not all(sibling_groups):
            raise ValueError(
                "the tree and each weighted branch need a child with positive weight"
            )
        if len({type(node) for node in nodes}) > 1:
            raise ValueError("all shards must lie at the same depth")
        is_leaf_level = isinstance(nodes[0], Shard)
        name_scopes = [nodes] if is_leaf_level else sibling_groups
        if any(
            len({child.name for child in scope}) < len(scope) for scope in name_scopes
        ):
            raise ValueError("shard numbers, and the names of siblings, must differ")
        indices = (node.number for node in nodes) if is_leaf_level else count()
        levels.append(
            [
                [
                    {"name": child.name, "weight": child.weight, "place": next(indices)}
                    for child in group
                ]
                for group in sibling_groups
            ]
        )
        if is_leaf_level:
            return levels
        sibling_groups = [node.children for node in nodes]
