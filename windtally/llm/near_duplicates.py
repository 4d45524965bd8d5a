"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Documents with identical shingle sets are deduplicated into one node.
2. Each node is indexed by all its (coordinate, value) pairs, and the posting lists are counted. Two
   signatures that agree in ``min_matches`` coordinates share one of their rarest
   ``n_hashes - min_matches + 1`` pairs, the prefix. Prefix filtering thus avoids merging the long
   posting lists of common passages, and prunes most nodes because no other prefix overlaps theirs.
3. Nodes are partitioned by anchor, the longest posting list in their prefix, which tends to
   co-locate duplicates. Each anchor is split into cells of bounded size. A task merges the posting
   lists of a cell, counts collisions, and verifies candidate pairs on their full shingle sets.
4. Each node then probes the other cells that index a pair from its prefix, unless it is already
   connected to every node there. A cell with many probe rows is replicated, and each replica
   handles a bounded share of them. After this step, every colliding pair has been covered.

If an anchor spans many cells, the shingles unique to each node are counted first. They give an
exact bound on similarity, so template variants that cannot match are pruned before probing.

Tasks emit only edges that merge two components, never all matching pairs.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windtally.llm.arrays import split_batches_by_bytes
from windtally.llm.columns import row_key, sanitize_text
from windtally.llm.components import connected_components, relabel
from windtally.llm.minhash import IndexEntry, PostingLists, SimilarityConfig
from windtally.runtime.scratch import broadcast_if_small, materialize

CELL_SIZE = 500_000

_BATCH_TEXT_BYTES = 1 << 20
_LINKS_PER_BATCH = 10_000
_FEW_CELLS = 8

# Sentinel ids for an anchor's non-core subgroups. The core subgroup uses its component label.
_REST, _REMOTE = -1, -2


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Text is split on ASCII whitespace and A to Z are lowercased. ``component_id`` is the smallest
    id in the document's connected component, and ``kept`` flags the document with that id. A task
    holds about ``cell_size`` shingles at a time; this setting does not affect the result.

    Null, empty or blank texts have no shingles and match nothing. Long texts are not truncated.
    Rows with duplicate ids are each compared by their own text. A row with a null id is kept only
    if all ids in its group are null. Empty input returns no rows, and other columns are ignored.
    """
    return _build_duplicate_groups(docs, similarity, cell_size).select(
        "key.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Keep one document per group from ``near_duplicate_groups``, with all columns of ``docs``.

    The document with the smallest id is kept. If several rows share that id, only one is kept.
    """
    duplicate_keys = (
        _build_duplicate_groups(docs, similarity, cell_size)
        .filter("key != winner")
        .select("key")
    )
    rows = docs.select(row_key().alias("key"), F.struct("*").alias("row"))
    return (
        rows.join(duplicate_keys, "key", "anti").dropDuplicates(["key"]).select("row.*")
    )


def _build_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig, cell_size: int
) -> DataFrame:
    texts = docs.select(row_key().alias("key"), sanitize_text().alias("text"))
    schema = "key struct<doc_id:long,text_hash:long>, n_shingles long, digest binary"
    sketches = texts.mapInArrow(
        partial(_sketch, similarity), f"{schema}, signature array<long>"
    )
    sketches = materialize(sketches.withColumn("row", F.monotonically_increasing_id()))
    by_digest = sketches.filter("n_shingles > 0").groupBy("digest")
    first_row = F.min(F.struct(F.col("row").alias("node"), "key", "n_shingles"))
    nodes = materialize(
        by_digest.agg(first_row.alias("first")).select("digest", "first.*")
    )
    signatures = by_digest.agg(
        F.min("row").alias("node"), F.first("signature").alias("signature")
    )

    candidates = _assign_anchors(
        _signature_prefixes(signatures, similarity.min_matches)
    )
    weight = (F.col("n_shingles") + similarity.n_hashes) / cell_size
    candidates = materialize(
        candidates.join(nodes.select("node", "key", weight.alias("weight")), "node")
    )
    candidate_keys = broadcast_if_small(materialize(candidates.select("node", "key")))
    candidate_texts = materialize(
        texts.join(candidate_keys, "key").drop("key").dropDuplicates(["node"])
    )

    def find_components(assignments: DataFrame, inner: bool) -> DataFrame:
        rows = assignments.join(candidate_texts, "node").select(
            "cell", "visits", "label", "prefix", "text"
        )
        sorted_rows = rows.repartition("cell").sortWithinPartitions("cell", "visits")
        edges = sorted_rows.mapInArrow(
            partial(_join_cells, similarity, inner), "a long, b long"
        )
        return connected_components(edges)

    candidates, anchors = candidates.withColumn(
        "remote", F.lit(False)
    ), _summarize_anchors(candidates)
    if not anchors.filter(F.col("n_cells") > _FEW_CELLS).isEmpty():
        candidates = materialize(
            candidates.drop("remote").join(
                _filter_link_candidates(candidate_texts, similarity), "node"
            )
        )
        anchors = _summarize_anchors(candidates)
    candidates = candidates.drop("key", "centrality").join(
        broadcast_if_small(anchors), "anchor"
    )
    local_components = find_components(_assign_home_cells(candidates), inner=True)
    cross_cell_components = find_components(
        _assign_probe_cells(candidates, local_components), inner=False
    )

    rows = sketches.drop("signature").join(
        nodes.select("digest", "node"), "digest", "left"
    )
    rows = rows.select("key", "n_shingles", F.coalesce("node", "row").alias("label"))
    rows = materialize(
        relabel(
            relabel(rows, "label", local_components), "label", cross_cell_components
        )
    )
    doc_id = F.col("key.doc_id")
    groups = rows.groupBy("label").agg(
        F.min(doc_id).alias("component_id"),
        F.min(F.struct(doc_id.isNull(), "key"))["key"].alias("winner"),
    )
    # Materializing the groups lets Spark split the skewed join for a very large group.
    is_kept = doc_id.eqNullSafe(F.col("component_id"))
    return rows.join(materialize(groups), "label").withColumn("kept", is_kept)


def _signature_prefixes(signatures: DataFrame, min_matches: int) -> DataFrame:
    """Return the shared part of each node's ``prefix`` and its ``centrality`` (total collisions)."""
    postings = signatures.select("node", F.explode("signature").alias("pair"))
    pair_counts = postings.groupBy("pair").count().filter("count > 1")
    shared_pairs = (
        postings.join(pair_counts, "pair")
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "pair")))["pair"].alias(
                "pairs"
            ),
            F.sum("count").alias("centrality"),
        )
        .filter(F.size("pairs") >= min_matches)
    )
    # A node's unshared pairs are its rarest, so they already occupy the first prefix positions.
    prefix = F.slice("pairs", 1, F.size("pairs") - min_matches + 1)
    return materialize(
        shared_pairs.select("node", "centrality", prefix.alias("prefix"))
    )


def _assign_anchors(prefixes: DataFrame) -> DataFrame:
    """Return the nodes whose prefix overlaps another prefix, each with its ``anchor``."""
    postings = prefixes.select("node", "centrality", F.explode("prefix").alias("pair"))
    pair_counts = postings.groupBy("pair").count().filter("count > 1")
    by_node = postings.join(pair_counts, "pair").groupBy("node", "centrality")
    anchor = F.max(F.struct("count", "pair"))
    return by_node.agg(F.collect_list("pair").alias("prefix"), anchor.alias("anchor"))


def _summarize_anchors(candidates: DataFrame) -> DataFrame:
    n_cells = F.ceil(F.sum("weight"))
    central_node = F.max_by("node", F.struct("centrality", "node"))
    return materialize(
        candidates.groupBy("anchor").agg(
            n_cells.alias("n_cells"), central_node.alias("centre")
        )
    )


def _filter_link_candidates(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the nodes that share enough shingles with other nodes for a match to be possible.

    A node is flagged ``remote`` if its unique shingles account for more than half of the allowed
    difference, so two remote nodes can never match.
    """
    shingles = texts.mapInArrow(
        partial(_shingles, similarity), "node long, size long, shingle long"
    )
    shingle_counts = shingles.groupBy("shingle").agg(
        F.count("*"), F.max("node"), F.max("size")
    )
    unique_shingles = shingle_counts.toDF("shingle", "owners", "node", "size").filter(
        "owners = 1"
    )
    size, n_unique = F.col("size"), F.col("count")
    scaled_shared = 100 * (size - n_unique)
    percent = similarity.percent
    node_flags = (
        unique_shingles.groupBy("node", "size")
        .count()
        .select(
            "node",
            (scaled_shared < percent * size).alias("alone"),
            (scaled_shared < percent * (size + n_unique)).alias("remote"),
        )
    )
    return (
        texts.select("node")
        .join(node_flags, "node", "left")
        .fillna(False)
        .filter("NOT alone")
    )


def _cell_index(n_cells: Column | str) -> Column:
    return F.pmod(F.xxhash64("node"), n_cells)


def _assign_home_cells(candidates: DataFrame) -> DataFrame:
    """Hash each node to a cell of its anchor, replicating the central node to connect the cells."""
    all_cells = F.sequence(F.lit(0), F.col("n_cells") - 1)
    cell_indices = F.when(F.expr("node = centre"), all_cells).otherwise(
        F.array(_cell_index("n_cells"))
    )
    return candidates.withColumn("number", F.explode(cell_indices)).withColumns(
        {
            "cell": F.xxhash64("anchor", "number"),
            "visits": F.lit(False),
            "label": F.col("node"),
        }
    )


def _assign_probe_cells(
    candidates: DataFrame, local_components: DataFrame
) -> DataFrame:
    """Assign probe and build rows to cells so that the remaining colliding pairs are co-located.

    An anchor's nodes are split into subgroups (the ``camp`` column): the core, which is connected
    to the central node, the remote nodes, and the rest. A node never probes a core it is already
    connected to, so a group of duplicates generates no probe rows.
    """
    labelled = relabel(
        candidates.withColumn("label", F.col("node")), "label", local_components
    )
    non_core_id = F.when(F.col("remote"), _REMOTE).otherwise(_REST)
    subgroup_id = F.when(F.expr("label = centre"), F.col("label")).otherwise(
        non_core_id
    )
    subgroup = F.struct("anchor", subgroup_id.alias("core")).alias("camp")
    members = relabel(labelled, "centre", local_components).select(
        "node",
        "label",
        "prefix",
        "weight",
        "remote",
        subgroup,
        (F.col("n_cells") > 1).alias("was_split"),
    )
    subgroup_sizes = members.groupBy("camp").agg(
        F.ceil(F.sum("weight")).alias("n_cells")
    )
    members = materialize(
        members.join(broadcast_if_small(materialize(subgroup_sizes)), "camp")
    )

    # The anchors in a posting list of n nodes each have at least n nodes, so there are at most
    # sqrt(total postings) of them.
    postings = members.withColumn("pair", F.explode("prefix")).drop("prefix")
    targets_by_pair = postings.groupBy("pair").agg(
        F.collect_set(F.struct("camp", "n_cells")).alias("hosts")
    )

    def should_probe(target: Column) -> Column:
        target_subgroup = target["camp"]
        not_compared = F.col("was_split") | (
            target_subgroup["anchor"] != F.col("camp.anchor")
        )
        can_skip = (target_subgroup["core"] == F.col("label")) | F.col("remote") & (
            target_subgroup["core"] == _REMOTE
        )
        return not_compared & ~can_skip & (target_subgroup >= F.col("camp"))

    probe_targets = postings.join(targets_by_pair, "pair").select(
        "node", F.filter("hosts", should_probe).alias("hosts")
    )
    distinct_targets = F.array_distinct(F.flatten(F.collect_list("hosts")))
    probe_targets = (
        probe_targets.filter(F.size("hosts") > 0)
        .groupBy("node")
        .agg(distinct_targets.alias("hosts"))
    )
    first_cell = F.when(F.expr("host.camp = camp"), _cell_index("n_cells")).otherwise(0)
    common_columns = ("node", "label", "prefix")
    probe_rows = materialize(
        members.join(probe_targets, "node")
        .withColumn("host", F.explode("hosts"))
        .withColumn(
            "number", F.explode(F.sequence(first_cell, F.col("host.n_cells") - 1))
        )
        .select(
            *common_columns, "weight", F.xxhash64("host.camp", "number").alias("cell")
        )
    )
    build_rows = members.select(
        *common_columns, F.xxhash64("camp", _cell_index("n_cells")).alias("cell")
    )
    return _split_into_tiles(probe_rows, build_rows)


def _split_into_tiles(probe_rows: DataFrame, build_rows: DataFrame) -> DataFrame:
    """Salt each probed cell into tiles, each with all build rows and a cell's worth of probe rows.

    Build rows are replicated once per cell's worth of probe rows, so this at most doubles the
    shuffle size.
    """
    tile_counts = probe_rows.groupBy("cell").agg(
        F.ceil(F.sum("weight")).alias("n_tiles")
    )
    tile_counts = broadcast_if_small(materialize(tile_counts))
    hashed_tile = F.pmod(F.xxhash64("cell", "node"), F.col("n_tiles"))
    all_tiles = F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1))

    def assign_tiles(rows: DataFrame, tile: Column, is_probe: bool) -> DataFrame:
        tiles = rows.join(tile_counts, "cell").withColumn("tile", tile)
        new_columns = {"cell": F.xxhash64("cell", "tile"), "visits": F.lit(is_probe)}
        return tiles.withColumns(new_columns).drop("tile", "n_tiles", "weight")

    return assign_tiles(probe_rows, hashed_tile, True).unionByName(
        assign_tiles(build_rows, all_tiles, False)
    )


def _sketch(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, _BATCH_TEXT_BYTES):
        shingle_sets = similarity.shingle_sets(batch["text"])
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * similarity.n_hashes
        yield pa.record_batch(
            {
                "key": batch["key"],
                "n_shingles": list(map(len, shingle_sets)),
                "digest": [
                    xxhash.xxh3_128_digest(shingles.tobytes())
                    for shingles in shingle_sets
                ],
                "signature": pa.ListArray.from_arrays(
                    offsets, similarity.signatures(shingle_sets).ravel()
                ),
            }
        )


def _shingles(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, _BATCH_TEXT_BYTES):
        shingle_sets = similarity.shingle_sets(batch["text"])
        sizes = list(map(len, shingle_sets))
        yield pa.record_batch(
            {
                "node": np.repeat(batch["node"].to_numpy(), sizes),
                "size": np.repeat(sizes, sizes),
                "shingle": np.concatenate(shingle_sets).view(np.int64),
            }
        )


def _join_cells(
    similarity: SimilarityConfig, inner: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index each cell's build rows and stream its probe rows against the index.

    If ``inner`` is true, also emit edges between the build rows.
    """

    def iter_edges() -> Iterator[tuple[int, int]]:
        indexed_cell = index = None
        for (cell, is_probe), rows in groupby(
            _entries(similarity, batches), itemgetter(0, 1)
        ):
            if not is_probe:
                indexed_cell = cell
                index = PostingLists([row[2] for row in rows], similarity)
                yield from index.inner_links() if inner else ()
            elif cell == indexed_cell:
                for _, _, probe_entry in rows:
                    yield from index.links_to(probe_entry)

    edges = iter_edges()
    while edge_batch := list(islice(edges, _LINKS_PER_BATCH)):
        yield pa.record_batch(list(np.array(edge_batch, np.int64).T), names=["a", "b"])


def _entries(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[int, bool, IndexEntry]]:
    for batch in split_batches_by_bytes(batches, _BATCH_TEXT_BYTES):
        shingle_sets = similarity.shingle_sets(batch["text"])
        prefixes = batch["prefix"].to_numpy(zero_copy_only=False)
        entries = map(
            IndexEntry,
            batch["label"].to_pylist(),
            prefixes,
            similarity.signatures(shingle_sets),
            shingle_sets,
        )
        yield from zip(batch["cell"].to_pylist(), batch["visits"].to_pylist(), entries)
