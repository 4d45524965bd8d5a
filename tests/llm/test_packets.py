"""Tests that packet routing delivers records intact with a row count bounded by the fan-out."""

import numpy as np
import pyarrow as pa
import pytest

from windtally.llm.arrays import splitmix64
from windtally.llm.packets import (
    PACKET_SCHEMA,
    PacketRouter,
    iter_received_records,
    compress_records,
    decompress_records,
)


@pytest.mark.parametrize("n_records", [1, 1000])
def test_compression_round_trip(n_records):
    records = splitmix64(np.arange(3 * n_records, dtype=np.uint64)).reshape(3, -1)
    assert np.array_equal(
        decompress_records(compress_records(records), n_records), records
    )


def test_packet_count_is_bounded_by_fan_out():
    addresses = np.arange(0, 13_000_000, 50, dtype=np.uint64)
    packets = PacketRouter(13_000_000, lambda records: records[0], 1024).send(
        addresses[None]
    )
    assert len(packets) <= 1024 and sum(packets["n_records"].to_pylist()) == len(
        addresses
    )


@pytest.mark.parametrize("fan_out", [3, 64])
def test_delivers_each_record_exactly_once_after_address_payload(spark, fan_out):
    router = PacketRouter(20, lambda records: records[0] % 19, fan_out)

    def send(batches):
        for batch in batches:
            yield router.send(batch["id"].to_numpy().astype(np.uint64)[None])

    def receive(batches):
        for address, payload, parts in iter_received_records(batches):
            values = sorted(int(value) for part in parts for value in part[0])
            yield pa.record_batch({"found": [repr((address, payload, values))]})

    payloads = {4: b"four", 19: b"unvisited"}
    payloads_df = spark.createDataFrame(payloads.items(), "address int, payload binary")
    delivered_df = router.deliver(
        spark.range(0, 500, 1, 5).mapInArrow(send, PACKET_SCHEMA), payloads_df
    )
    actual = [
        row.found for row in delivered_df.mapInArrow(receive, "found string").collect()
    ]
    expected = [
        (address, payloads.get(address), [n for n in range(500) if n % 19 == address])
        for address in range(20)
    ]
    assert sorted(actual) == sorted(map(repr, expected))
