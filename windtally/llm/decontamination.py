"""Detect benchmark contamination in a corpus, including slightly edited passages.

The benchmark is written to shared storage in blocks of bounded size. The corpus is scanned once:
each task buffers a chunk of its documents and searches it against each block in turn, so the search
needs no shuffle or broadcast. See ``qgram_filter`` for the matching algorithm.
"""

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import islice

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windtally.llm.arrays import split_batches_by_bytes
from windtally.llm.columns import row_key, sanitize_text
from windtally.llm.qgram_filter import PassageIndex, MatchTolerance
from windtally.runtime import files
from windtally.runtime.scratch import (
    broadcast_if_small,
    create_scratch_folder,
    materialize,
)

BLOCK_CHARS = 4 << 20

# With this many slices per chunk, indexing a block takes a tenth as long as searching the chunk.
_TEXT_BYTES, _SLICES_PER_PORTION = 1 << 20, 64
_LEAKS_SCHEMA = (
    "key struct<doc_id:long,text_hash:long>, item_id long, n_passages long, item_share double,"
    " min_edits long, start long, end long"
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) that share a passage.

    Case, punctuation and spacing are ignored. ``n_passages`` counts the item's matched passages,
    ``item_share`` is the fraction of its passages that matched, and ``min_edits`` is the edit
    distance of the closest match. The code point range ``[start, end)`` of the document covers all
    matches. There is no minimum item length, so a trivial item such as "yes" matches wherever it
    occurs. ``block_chars`` is the approximate block size and does not affect the result.

    Null and empty texts on either side never match, and long texts are searched in full. Rows with
    null or duplicate ids are reported like any other. Either table may be empty, and other columns
    are ignored.
    """
    leaks = _scan_for_leaks(docs, benchmark, tolerance, block_chars)
    return leaks.select("key.doc_id", *leaks.columns[1:])


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_leaks`` reports, preserving all columns."""
    leaked_keys = materialize(
        _scan_for_leaks(docs, benchmark, tolerance, block_chars)
        .select("key")
        .distinct()
    )
    keyed_docs = docs.select(row_key().alias("key"), F.struct("*").alias("row"))
    return keyed_docs.join(broadcast_if_small(leaked_keys), "key", "anti").select(
        "row.*"
    )


def _scan_for_leaks(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance, block_chars: int
) -> DataFrame:
    texts = docs.select(row_key().alias("key"), sanitize_text().alias("text"))
    return texts.mapInArrow(
        partial(
            _search_partition,
            _write_benchmark_blocks(benchmark, block_chars),
            tolerance,
        ),
        _LEAKS_SCHEMA,
    )


def _write_benchmark_blocks(benchmark: DataFrame, block_chars: int) -> list[str]:
    """Write the distinct items as one Parquet file per block and return the file paths."""
    spark = benchmark.sparkSession
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    n_chars = items.agg(F.sum(F.length("text"))).first()[0] or 1
    folder = files.qualify_path(spark, create_scratch_folder(spark, "benchmark"))
    items.repartition(math.ceil(n_chars / block_chars)).write.mode("append").parquet(
        folder
    )
    file_names = files.children(spark, folder)
    return [f"{folder}/{name}" for name in file_names if name.startswith("part-")]


def _search_partition(
    blocks: list[str], tolerance: MatchTolerance, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    @lru_cache(1)
    def build_index(block_path: str) -> tuple[pa.Array, PassageIndex]:
        file_system, path = files.in_task(block_path)
        items = pq.ParquetFile(path, filesystem=file_system).read()
        texts = items["text"].to_pylist() or [""]
        return items["item_id"].combine_chunks(), PassageIndex(texts, tolerance)

    slices = split_batches_by_bytes(batches, _TEXT_BYTES)
    while chunk := list(islice(slices, _SLICES_PER_PORTION)):
        for item_ids, index in map(build_index, blocks):
            yield from (_find_batch_leaks(batch, item_ids, index) for batch in chunk)


def _find_batch_leaks(
    batch: pa.RecordBatch, item_ids: pa.Array, index: PassageIndex
) -> pa.RecordBatch:
    aggregations = [
        ("passage", "count_distinct"),
        ("edits", "min"),
        ("start", "min"),
        ("end", "max"),
    ]
    matches = pa.table(index.search(batch["text"].to_pylist()))
    leaks = matches.group_by(["row", "item"], use_threads=False).aggregate(aggregations)
    n_matched = leaks["passage_count_distinct"].to_numpy()
    item_indices = leaks["item"].to_numpy()
    return pa.record_batch(
        {
            "key": batch["key"].take(leaks["row"].to_numpy()),
            "item_id": item_ids.take(item_indices),
            "n_passages": n_matched,
            "item_share": n_matched / index.n_passages[item_indices],
            "min_edits": leaks["edits_min"].to_numpy(),
            "start": leaks["start_min"].to_numpy(),
            "end": leaks["end_max"].to_numpy(),
        }
    )
