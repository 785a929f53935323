"""Shuffle small integer records as compressed payloads.

Operators that emit a record per word or byte of a corpus would spend most of their time and disk on Spark's per-row
overhead. Instead, one row holds all of a batch's records for one bucket. Spark partitions and sorts those rows as
usual, and each task then processes one bucket at a time. Bucket size stays bounded as the corpus grows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from feeproof.llm.arrays import mix64, downcast_unsigned, run_boundaries
from feeproof.operators.joins import get_shuffle_partitions

PARCELS = "address long, parcel binary"
# Use one bucket per shuffle partition, as long as the bucket size stays within these bounds.
MIN_BUCKET_RECORDS = 2**15
MAX_BUCKET_RECORDS = 2**19
# Maximum payloads per batch. Higher bucket counts use multiple shuffle hops to keep payloads large.
MAX_FAN_OUT = 512

Handler = Callable[..., Iterable[pa.RecordBatch]]


@dataclass(frozen=True)
class Exchange:
    """A shuffle that co-locates records by key. Senders must ensure that no key has many records."""

    buckets: int
    hops: int = 1

    def send(self, keys: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        """Build the `PARCELS` rows that route each record in `columns` to its key's bucket. Must run inside a task."""
        records = [assign_buckets(keys, self.buckets), *columns]
        return _partition_records(
            records, self._spans()[0], TaskContext.get().partitionId()
        )

    def receive(
        self, payloads_df: DataFrame, handler: Handler, schema: str
    ) -> DataFrame:
        """Shuffle and apply `handler(bucket, *columns)` to each non-empty bucket. Record order is not guaranteed."""
        for span in self._spans()[1:]:
            payloads_df = _shuffle_and_apply(
                payloads_df, partial(_relay_records, span), PARCELS
            )
        return _shuffle_and_apply(
            payloads_df, lambda bucket, records: handler(bucket, *records[1:]), schema
        )

    def _spans(self) -> list[int]:
        """Return the number of adjacent buckets grouped together at each hop."""
        fan_out = math.ceil(self.buckets ** (1 / self.hops))
        return [fan_out**hop for hop in reversed(range(self.hops))]


def create_exchange(spark: SparkSession, records: int) -> Exchange:
    """Create an exchange sized for the estimated number of records."""
    min_buckets = math.ceil(records / MAX_BUCKET_RECORDS)
    max_buckets = math.ceil(records / MIN_BUCKET_RECORDS)
    buckets = max(1, min_buckets, min(get_shuffle_partitions(spark), max_buckets))
    return Exchange(buckets, max(1, math.ceil(math.log(buckets, MAX_FAN_OUT))))


def assign_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Hash each key to a bucket ID."""
    return (
        (mix64(keys).view(np.uint64) >> np.uint64(32)) * np.uint64(buckets)
        >> np.uint64(32)
    ).view(np.int64)


def order_by_bucket(buckets: np.ndarray) -> np.ndarray:
    """Return a stable argsort of small non-negative bucket IDs. NumPy sorts narrow integers in linear time."""
    return np.argsort(downcast_unsigned(buckets), kind="stable")


def compress_columns(*columns: np.ndarray) -> bytes:
    """Compress integer arrays as byte planes, delta-encoding ascending arrays and dropping unused high bytes."""
    header, planes = [len(columns)], []
    for column in columns:
        values = np.ascontiguousarray(column, np.int64)
        first_value = int(values[0]) if len(values) else 0
        is_ascending = not np.count_nonzero(values[1:] < values[:-1])
        if is_ascending:
            values = values - np.concatenate([values[:1], values[:-1]])
        width = (int(values.view(np.uint64).max(initial=0)).bit_length() + 7) // 8
        header += [len(values), width, is_ascending, first_value]
        planes += [
            plane.tobytes() for plane in values.view(np.uint8).reshape(-1, 8).T[:width]
        ]
    planes.insert(0, np.array(header, np.int64).tobytes())
    # Flush a block after each byte plane so that each plane gets its own entropy coding.
    stream = zstandard.ZstdCompressor(1).compressobj(sum(map(len, planes)))
    blocks = [
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join(blocks) + stream.flush()


def unpack(parcel: bytes) -> list[np.ndarray]:
    """Decompress a payload from `compress_columns` into int64 arrays."""
    raw = zstandard.decompress(parcel)
    header = np.frombuffer(raw, np.int64, 4 * int.from_bytes(raw[:8], "little"), 8)
    columns, offset = [], 8 + header.nbytes
    for length, width, is_ascending, first_value in header.reshape(-1, 4).tolist():
        values = np.zeros(length, np.int64)
        for plane in values.view(np.uint8).reshape(-1, 8).T[:width]:
            plane[:] = np.frombuffer(raw, np.uint8, length, offset)
            offset += length
        columns.append(first_value + values.cumsum() if is_ascending else values)
    return columns


def _partition_records(
    records: Sequence[np.ndarray], span: int, source: int
) -> pa.RecordBatch:
    """Build one payload per `span` buckets, salting its address with `source` to bound the data per address."""
    if (records[0][1:] < records[0][:-1]).any():
        order = order_by_bucket(records[0] // span)
        records = [downcast_unsigned(column).take(order) for column in records]
    addresses = records[0].astype(np.int64) // span * span + source % span
    boundaries = run_boundaries(addresses)
    payloads = [
        compress_columns(*(column[start:stop] for column in records))
        for start, stop in zip(boundaries, boundaries[1:])
    ]
    return pa.record_batch(
        {
            "address": addresses[boundaries[:-1]],
            "parcel": pa.array(payloads, pa.binary()),
        }
    )


def _relay_records(
    span: int, address: int, records: Sequence[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    yield _partition_records(records, span, address)


def _shuffle_and_apply(
    payloads_df: DataFrame, handler: Handler, schema: str
) -> DataFrame:
    def apply_per_address(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["address"].to_pylist(), batch["parcel"])
        )
        for address, group in groupby(rows, itemgetter(0)):
            records = [
                np.concatenate(parts)
                for parts in zip(*(unpack(payload.as_py()) for _, payload in group))
            ]
            yield from handler(address, records)

    return (
        payloads_df.repartition("address")
        .sortWithinPartitions("address")
        .mapInArrow(apply_per_address, schema)
    )
