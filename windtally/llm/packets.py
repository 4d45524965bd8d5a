"""Shuffle large numbers of small records by batching them into a few compressed rows.

Per-row overhead would be many times the size of a record. Records are therefore stored as uint64
columns, and all records that a task sends to one address are shuffled as a single row, a packet.
With more addresses than ``fan_out``, packets would degrade to single records, so the shuffle runs
in stages: records are routed to address ranges first, then repacked for ranges that are
``fan_out`` times narrower.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windtally.llm.arrays import run_starts
from windtally.runtime.session import get_shuffle_partitions

PACKET_SCHEMA = "address int, n_records int, payload binary"

_MAX_RECORDS_PER_CHUNK = 1 << 19
_CODEC = "zstd"


def compress_records(records: np.ndarray) -> bytes:
    """Split each column into byte planes (all first bytes, then all second, ...) and compress."""
    byte_planes = (
        np.ascontiguousarray(records, "<u8")[..., None].view(np.uint8).swapaxes(-1, -2)
    )
    return byte_planes.size.to_bytes(8) + pa.compress(
        byte_planes.tobytes(), _CODEC, asbytes=True
    )


def decompress_records(payload: bytes, n_records: int) -> np.ndarray:
    """Restore the columns passed to ``compress_records``. Requires at least one record."""
    raw = pa.decompress(payload[8:], int.from_bytes(payload[:8]), _CODEC, asbytes=True)
    byte_planes = np.frombuffer(raw, np.uint8).reshape(-1, 8, n_records)
    return np.stack(list(byte_planes.swapaxes(0, 1)), axis=-1).view("<u8")[..., 0]


@dataclass(frozen=True)
class PacketRouter:
    """Route records to the addresses, from 0 to ``n_addresses - 1``, given by ``address_of``.

    Records sent to one address in a single call arrive together and in order, unless ``combine``
    is set, in which case it reduces them at each repacking stage.
    """

    n_addresses: int
    address_of: Callable[[np.ndarray], np.ndarray]
    fan_out: int
    combine: Callable[[np.ndarray], np.ndarray] | None = None

    def send(self, records: np.ndarray) -> pa.RecordBatch:
        """Encode records as at most ``fan_out`` rows of ``PACKET_SCHEMA`` for a task to emit."""
        return self._packets(records, self._widths()[0])

    def deliver(
        self, packets: DataFrame, side_data: DataFrame | None = None
    ) -> DataFrame:
        """Shuffle packets to their addresses, to be read with ``iter_received_records``.

        ``side_data`` has an ``address`` column and at most one binary ``payload`` per address,
        holding the data needed to process that address's records.
        """
        for width, next_width in pairwise(self._widths()):
            # Salt each range across all of its addresses to keep the repacking load balanced.
            salted_address = F.col("address") + F.pmod(F.hash("payload"), F.lit(width))
            shuffled = _shuffle_by_address(
                packets.withColumn("address", salted_address), "payload"
            )
            packets = shuffled.mapInArrow(
                partial(self._repack, next_width), PACKET_SCHEMA
            )
        if side_data is not None:
            packets = packets.unionByName(side_data, allowMissingColumns=True)
        return _shuffle_by_address(packets, F.asc_nulls_first("n_records"), "payload")

    def _widths(self) -> list[int]:
        widths = [1]
        while widths[0] * self.fan_out < self.n_addresses:
            widths.insert(0, widths[0] * self.fan_out)
        return widths

    def _packets(self, records: np.ndarray, width: int) -> pa.RecordBatch:
        range_starts = self.address_of(records).astype(np.int32) // width * width
        order = np.argsort(range_starts, kind="stable")
        records, range_starts = records.take(order, axis=1), range_starts[order]
        offsets = np.append(run_starts(range_starts), len(range_starts))
        return pa.record_batch(
            {
                "address": range_starts[offsets[:-1]],
                "n_records": np.diff(offsets).astype(np.int32),
                "payload": [
                    compress_records(records[:, start:end])
                    for start, end in pairwise(offsets)
                ],
            }
        )

    def _repack(
        self, width: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for _, _, chunks in iter_received_records(batches):
            for records in chunks:
                yield self._packets(
                    self.combine(records) if self.combine else records, width
                )


def iter_received_records(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, bytes | None, Iterator[np.ndarray]]]:
    """Yield each address in a partition, its side data if any, and its records in bounded chunks."""
    for address, rows in groupby(_iter_packet_rows(batches), itemgetter(0)):
        first_row = _, n_records, payload = next(rows)
        if n_records is None:
            yield address, payload, _decompress_in_chunks(rows)
        else:
            yield address, None, _decompress_in_chunks(chain([first_row], rows))


def _shuffle_by_address(packets: DataFrame, *sort_columns) -> DataFrame:
    """Partition addresses evenly across tasks. Fully sorting keeps task retries deterministic."""
    n_partitions = get_shuffle_partitions(packets.sparkSession)
    return packets.repartitionById(n_partitions, "address").sortWithinPartitions(
        "address", *sort_columns
    )


def _iter_packet_rows(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, int | None, bytes]]:
    for batch in batches:
        payloads = (payload.as_py() for payload in batch["payload"])
        yield from zip(
            batch["address"].to_pylist(), batch["n_records"].to_pylist(), payloads
        )


def _decompress_in_chunks(
    rows: Iterable[tuple[int, int, bytes]],
) -> Iterator[np.ndarray]:
    buffer, n_buffered = [], 0
    for _, n_records, payload in rows:
        buffer.append(decompress_records(payload, n_records))
        n_buffered += n_records
        if n_buffered >= _MAX_RECORDS_PER_CHUNK:
            yield np.hstack(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield np.hstack(buffer)
