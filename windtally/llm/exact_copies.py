"""Detect exact duplicate documents without shuffling the texts that are unique.

The first scan fingerprints each text, and a counting Bloom filter rules out those guaranteed to be
unique. The remaining candidate fingerprints are written to shared storage as lists partitioned by
the input part they came from. In the second scan, each task reads only the lists for its own rows
and emits only the candidate texts, so no broadcast is needed at any scale. Candidates are then
compared by their full text.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileType
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windtally.llm.columns import sanitize_text
from windtally.llm.counting_bloom import CountingBloom
from windtally.runtime import files
from windtally.runtime.scratch import create_scratch_folder, materialize

# An input part is a range of 2 ** 20 consecutive rows in one file.
_PART_BITS = 20


def flag_exact_duplicates(
    docs: DataFrame, details: Column, **bloom_options: int
) -> DataFrame:
    """Return ``doc_id``, ``details`` and ``is_copy``, true if a smaller id has the same text.

    ``details`` is computed during the first scan, which saves the caller an extra scan.
    ``bloom_options`` is passed to ``CountingBloom.sized_for`` and does not affect the result.

    Null text is treated as empty. A row with a null id is never flagged and never causes another
    row to be flagged. Rows that share the smallest id for their text all count as originals.
    ``docs`` is scanned twice, so it must be deterministic.
    """
    fingerprints, candidates, texts = find_duplicate_candidates(
        docs, details, **bloom_options
    )
    min_ids = texts.groupBy("text").agg(F.min("doc_id").alias("doc_id"))
    originals = min_ids.select(
        "doc_id", F.xxhash64("text").alias("fingerprint")
    ).distinct()
    flagged = fingerprints.join(
        candidates.withColumn("suspect", F.lit(True)), candidates.columns, "left"
    )
    originals = materialize(originals).withColumn("original", F.lit(True))
    flagged = flagged.join(originals, ["doc_id", "fingerprint"], "left")
    is_duplicate = F.isnotnull("doc_id") & F.isnotnull("suspect") & F.isnull("original")
    return flagged.select("doc_id", "details", is_duplicate.alias("is_copy"))


def find_duplicate_candidates(
    docs: DataFrame, details: Column, **bloom_options: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the fingerprinted rows without text, the candidate fingerprints, and their texts."""
    hashed_docs = _with_input_part(docs, details).withColumn(
        "fingerprint", F.xxhash64("text")
    )
    fingerprints = materialize(hashed_docs.drop("text"))
    bloom = CountingBloom.sized_for(fingerprints.count(), **bloom_options)
    list_no = F.pmod("input_part", bloom.n_slices)
    fingerprints = fingerprints.withColumn("list_no", list_no)

    spark = docs.sparkSession
    folder = files.qualify_path(spark, create_scratch_folder(spark, "suspects"))
    candidates = bloom.possible_repeats(
        bloom.count(fingerprints), fingerprints.select("list_no", "fingerprint")
    )
    candidates.repartition("list_no").write.mode("append").partitionBy(
        "list_no"
    ).parquet(folder)
    texts = hashed_docs.filter(
        _in_fingerprint_list(folder, list_no, F.col("fingerprint"))
    ).select("doc_id", "text")
    return fingerprints, spark.read.schema(candidates.schema).parquet(folder), texts


def _with_input_part(docs: DataFrame, details: Column) -> DataFrame:
    """Tag each row with its ``input_part``, materializing non-Parquet input first."""
    columns = [
        F.col("doc_id").cast("long"),
        sanitize_text().alias("text"),
        details.alias("details"),
    ]
    try:
        return docs.select(*columns, _input_part(docs))
    except AnalysisException:
        staged = materialize(docs.select(*columns))
        return staged.select("*", _input_part(staged))


def _input_part(df: DataFrame) -> Column:
    metadata = df.metadataColumn("_metadata")
    part_index = F.shiftright(metadata["row_index"], _PART_BITS)
    return F.xxhash64(metadata["file_path"], part_index).alias("input_part")


def _in_fingerprint_list(folder: str, list_no: Column, fingerprint: Column) -> Column:
    """Check whether list ``list_no`` contains ``fingerprint``.

    Only these two numbers are sent to the Python worker; the text stays in the JVM.
    """

    @F.arrow_udf("boolean")
    def is_candidate(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        read_list = lru_cache(2)(_read_fingerprint_list)
        for batch in batches:
            list_ids, fingerprints = (column.to_numpy() for column in batch)
            found = np.zeros(len(list_ids), bool)
            for list_id in np.unique(list_ids):
                candidates = read_list(f"{folder}/list_no={list_id}")
                mask = list_ids == list_id
                probes = fingerprints[mask]
                found[mask] = candidates.searchsorted(
                    probes, "right"
                ) > candidates.searchsorted(probes)
            yield pa.array(found)

    return is_candidate(list_no, fingerprint)


def _read_fingerprint_list(folder: str) -> np.ndarray:
    file_system, path = files.in_task(folder)
    if file_system.get_file_info(path).type == FileType.NotFound:
        return np.empty(0, np.int64)
    table = pq.read_table(path, columns=["fingerprint"], filesystem=file_system)
    return np.sort(table["fingerprint"].to_numpy())
