"""Compact binary storage for a tokenized corpus, with random access to each document.

A store is a folder containing ``tokens/*.pfor`` and a Parquet ``manifest`` that lists these files
in corpus order. Each file contains, in little-endian byte order:

1. the token ids of consecutive documents, encoded with ``patched_blocks``;
2. the block index: the word offset of each block, plus the end offset of the last one (64 bits);
3. the document index: id, token count, and a null flag for the id;
4. the footer: block count, document count and magic bytes.

Only files listed in the manifest belong to the store. Spark commits the manifest and each task
attempt uses unique file names, so a lost executor cannot add a partially written file to the store.
"""

import struct
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from windtally.llm.arrays import (
    to_binary_array,
    split_batches_by_bytes,
    offsets_of,
    run_starts,
)
from windtally.llm.columns import select_id_and_text
from windtally.llm.patched_blocks import (
    BLOCK_SIZE,
    WORD_DTYPE,
    decode_blocks,
    encode_blocks,
)
from windtally.llm.tokenizing import (
    TEXT_BYTES_PER_CALL,
    TOKEN_DTYPE,
    Encoder,
    make_text_encoder,
)
from windtally.runtime import files
from windtally.runtime.scratch import materialize

_MAGIC_BYTES = b"PFORTOK1"
_FOOTER_FORMAT = "<qq8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_BLOCK_OFFSET_DTYPE = np.dtype("<i8")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8"), ("no_id", "?")])
_TOKENS_PER_READ = 1 << 20

_Chunk = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    *,
    end_id: int,
    percentile: float = 90,
    tokens_per_file: int = 1 << 27,
) -> None:
    """Tokenize each text, append ``end_id`` and write the token ids in ``doc_id`` order.

    ``path`` must not already exist and must be accessible to PyArrow on the executors. In each
    block, ``percentile`` percent of the ids are bit-packed and the rest are stored as exceptions.

    A null or empty text is stored as just ``end_id``, and long texts are never truncated. Every row
    is stored: null ids sort first, and rows with duplicate ids are ordered by a hash of their text.
    Empty input produces an empty store. Other columns are ignored.
    """
    if not 0 <= percentile <= 100:
        raise ValueError("percentile must lie between 0 and 100")
    spark = docs.sparkSession
    encode = make_text_encoder(spark, tokenizer_file, end_id)
    root = files.get_qualified_folder(spark, files.ManagedFolder(spark, path).path)
    sort_keys = ("doc_id", F.xxhash64("text"))
    write_partition = partial(
        _write_partition, f"{root}/tokens", encode, percentile, tokens_per_file
    )
    file_stats_df = materialize(
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            write_partition,
            "part int, file string, n_documents long, n_tokens long, n_bytes long",
        )
    )
    # Both windows are small: the first has one row per task, the second one task's files.
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    partitions_df = file_stats_df.groupBy("part").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    partitions_df = partitions_df.select(
        "part", _sum_tokens_over(preceding_rows.orderBy("part")).alias("start")
    )
    start = F.col("start") + _sum_tokens_over(
        preceding_rows.partitionBy("part").orderBy("file")
    )
    manifest_df = (
        file_stats_df.join(partitions_df, "part")
        .withColumn("start", start)
        .drop("part")
    )
    manifest_df.write.parquet(f"{root}/manifest")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a store as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the corpus. ``ids`` is a binary column of unsigned
    little-endian 32-bit integers.
    """
    root = files.get_qualified_folder(spark, path)
    manifest_df = spark.read.parquet(f"{root}/manifest").select("file", "start")
    read_files = partial(_read_files, f"{root}/tokens")
    return manifest_df.repartition(max(manifest_df.count(), 1)).mapInArrow(
        read_files, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """Random-access reader for one token file, for Spark tasks and training data loaders."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        footer_offset = source.size() - _FOOTER_BYTES
        if footer_offset < 0 or not (
            footer := source.read_at(_FOOTER_BYTES, footer_offset)
        ).endswith(_MAGIC_BYTES):
            raise ValueError("not a complete token file")
        n_blocks, n_documents, _ = struct.unpack(_FOOTER_FORMAT, footer)
        document_index_offset = footer_offset - n_documents * _DOCUMENT_DTYPE.itemsize
        block_index_offset = (
            document_index_offset - (n_blocks + 1) * _BLOCK_OFFSET_DTYPE.itemsize
        )
        self._block_starts = self._array(
            _BLOCK_OFFSET_DTYPE, block_index_offset, n_blocks + 1
        )
        documents = self._array(_DOCUMENT_DTYPE, document_index_offset, n_documents)
        self.doc_ids = pa.array(
            documents["doc_id"].copy(), mask=documents["no_id"].copy()
        )
        self.offsets = offsets_of(documents["n_tokens"])

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, reading only the blocks that contain them."""
        if not 0 <= start <= end <= self.offsets[-1]:
            raise IndexError(f"the file has no tokens {start} to {end}")
        block_starts = self._block_starts[
            start // BLOCK_SIZE : (end + BLOCK_SIZE - 1) // BLOCK_SIZE + 1
        ]
        words = self._array(
            WORD_DTYPE,
            block_starts[0] * WORD_DTYPE.itemsize,
            block_starts[-1] - block_starts[0],
        )
        return decode_blocks(words, block_starts[:-1] - block_starts[0])[
            start % BLOCK_SIZE :
        ][: end - start]

    def _array(self, dtype: np.dtype, offset: int, count: int) -> np.ndarray:
        return np.frombuffer(
            self._source.read_at(count * dtype.itemsize, offset), dtype
        )


def _sum_tokens_over(window: WindowSpec) -> Column:
    return F.coalesce(F.sum("n_tokens").over(window), F.lit(0))


def _write_partition(
    folder: str,
    encode: Encoder,
    percentile: float,
    tokens_per_file: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    task = TaskContext.get()
    file_system, folder = files.in_task(folder)
    file_system.create_dir(folder)
    chunks = (
        (batch["doc_id"], *encode(batch["text"]))
        for batch in split_batches_by_bytes(
            batches, min(TEXT_BYTES_PER_CALL, tokens_per_file)
        )
    )
    # _write_file consumes chunks from this same iterator until the file is full.
    for file_index, first_chunk in enumerate(chunks):
        file_name = (
            f"part-{task.partitionId():07}-{file_index:05}-{task.taskAttemptId()}.pfor"
        )
        with file_system.open_output_stream(f"{folder}/{file_name}") as sink:
            file_stats = _write_file(
                sink, chain([first_chunk], chunks), percentile, tokens_per_file
            )
        yield pa.record_batch(
            [
                pa.array([task.partitionId()], pa.int32()),
                [file_name],
                *([stat] for stat in file_stats),
            ],
            names=["part", "file", "n_documents", "n_tokens", "n_bytes"],
        )


def _write_file(
    sink: pa.NativeFile,
    chunks: Iterator[_Chunk],
    percentile: float,
    tokens_per_file: int,
) -> tuple[int, int, int]:
    """Write one file and return its document, token and byte counts."""
    block_starts = [np.zeros(1, _BLOCK_OFFSET_DTYPE)]
    documents = []
    buffered_ids = np.empty(0, TOKEN_DTYPE)
    n_tokens = 0

    def write_blocks(ids: np.ndarray) -> None:
        if len(ids):
            words, offsets = encode_blocks(ids, percentile)
            sink.write(words.tobytes())
            block_starts.append(block_starts[-1][-1] + offsets[1:])

    for doc_ids, ids, offsets in chunks:
        fields = [doc_ids.fill_null(0), np.diff(offsets), doc_ids.is_null()]
        documents.append(
            np.rec.fromarrays(list(map(np.array, fields)), dtype=_DOCUMENT_DTYPE)
        )
        buffered_ids = np.concatenate([buffered_ids, ids])
        full_blocks, buffered_ids = np.split(
            buffered_ids, [len(buffered_ids) // BLOCK_SIZE * BLOCK_SIZE]
        )
        write_blocks(full_blocks)
        n_tokens += len(ids)
        if n_tokens >= tokens_per_file:
            break
    write_blocks(buffered_ids)

    block_index = np.concatenate(block_starts)
    document_index = np.concatenate(documents)
    sink.write(block_index.astype(_BLOCK_OFFSET_DTYPE).tobytes())
    sink.write(document_index.tobytes())
    sink.write(
        struct.pack(
            _FOOTER_FORMAT, len(block_index) - 1, len(document_index), _MAGIC_BYTES
        )
    )
    return len(document_index), n_tokens, sink.tell()


def _read_files(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, folder = files.in_task(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with file_system.open_input_file(f"{folder}/{entry['file']}") as source:
            token_file = TokenFile(source)
            batch_starts = run_starts(token_file.offsets[:-1] // _TOKENS_PER_READ)
            for start, end in pairwise([*batch_starts, len(token_file.doc_ids)]):
                offsets = token_file.offsets[start : end + 1]
                ids = token_file.tokens(offsets[0], offsets[-1]).astype(
                    TOKEN_DTYPE, copy=False
                )
                yield pa.record_batch(
                    {
                        "doc_id": token_file.doc_ids[start:end],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary_array(ids, offsets - offsets[0]),
                    }
                )
