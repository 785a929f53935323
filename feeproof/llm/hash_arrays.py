"""A lookup table from 64-bit hashes to a few counts, stored as sorted arrays in files that workers memory-map.

Each shard is one file. The top bits of a hash select a directory slot, and the next bits are stored in ascending
order. Most keys share the same few counts, so count rows are dictionary-encoded and each key stores only a code.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark import SparkFiles

from feeproof.llm import arrays
from feeproof.llm.exchange import assign_buckets, order_by_bucket

# Stay well below the usual per-process limit on memory mappings.
MAX_MAPPED_SHARDS = 2**12


class Shard(NamedTuple):
    """The arrays stored in one shard file."""

    directory: np.ndarray
    remainders: np.ndarray
    codes: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class ShardedHashTable:
    """A hash table with `columns` counts per key, stored under `folder`, a URI accessible to every worker.

    With `key_bytes=8`, full hashes are compared. With 4, the false positive rate is about one in a billion.
    """

    folder: str
    shards: int
    columns: int
    key_bytes: int = 4
    _mapped: dict[int, Shard] = field(default_factory=dict, compare=False, repr=False)

    def write(self, shard: int, keys: np.ndarray, counts: np.ndarray) -> None:
        """Write one bucket's distinct keys, given in `argsort_hashes` order, with one row of `counts` per column.

        The write is idempotent: a retried task produces the same file and moves it into place only once complete.
        """
        codes, _ = arrays.factorize(
            reduce(lambda acc, column: arrays.mix64(acc) + column, counts)
        )
        slot_bits = max(1, (len(keys) // 8).bit_length())
        slots, remainders = self._split(keys, slot_bits)
        directory = arrays.lengths_to_offsets(
            np.bincount(slots, minlength=2**slot_bits)
        )
        # Pad so that every directory slot can be read at the width of the longest one.
        remainders = np.append(
            remainders, np.zeros(np.diff(directory).max() + 1, remainders.dtype)
        )
        distinct_counts = counts[:, arrays.first_occurrence_indices(codes)].T.ravel()
        shard_data = Shard(
            arrays.downcast_unsigned(directory),
            remainders,
            arrays.downcast_unsigned(codes),
            arrays.downcast_unsigned(distinct_counts),
        )
        batch = pa.record_batch(
            [pa.ListArray.from_arrays([0, len(part)], part) for part in shard_data],
            Shard._fields,
        )

        file_system, path = _located(self._uri(shard))
        file_system.create_dir(os.path.dirname(path))
        temp_path = f"{path}.{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path) as stream, pa.ipc.new_file(
            stream, batch.schema
        ) as writer:
            writer.write_batch(batch)
        file_system.move(temp_path, path)

    def counts_in(self, shard: int) -> np.ndarray:
        """Return the first count column for every key in a shard."""
        shard_data = self._shard(shard)
        return (
            shard_data.counts.reshape(-1, self.columns)[:, 0]
            .astype(np.int64)
            .take(shard_data.codes)
        )

    def complete(self, shard: int) -> None:
        """Write an empty shard file if none exists. Call only after all buckets have been written."""
        file_system, path = _located(self._uri(shard))
        if file_system.get_file_info(path).type == fs.FileType.NotFound:
            self.write(
                shard, np.empty(0, np.int64), np.empty((self.columns, 0), np.int64)
            )

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Return a row of counts for each key, with zeros for missing keys."""
        buckets = assign_buckets(keys, self.shards)
        order = order_by_bucket(buckets)
        keys = keys.take(order)
        boundaries = arrays.run_boundaries(
            arrays.downcast_unsigned(buckets).take(order)
        )
        matched_indices = [np.empty(0, np.int64)]
        rows = [np.zeros((1, self.columns), np.int64)]
        for start, stop in zip(boundaries, boundaries[1:]):
            shard_data = self._shard(int(buckets[order[start]]))
            slots, probes = self._split(
                keys[start:stop], len(shard_data.directory).bit_length() - 1
            )
            slot_starts = shard_data.directory.take(slots)
            width = len(shard_data.remainders) - len(shard_data.codes)
            is_equal = _window_view(shard_data.remainders, width)[slot_starts].view(
                probes.dtype
            ) == probes.repeat(width)
            probe_indices, match_offsets = np.divmod(np.flatnonzero(is_equal), width)
            positions = slot_starts[probe_indices] + match_offsets
            is_in_slot = positions < shard_data.directory.take(slots[probe_indices] + 1)
            matched_indices.append(order[start + probe_indices[is_in_slot]])
            rows.append(
                shard_data.counts.reshape(-1, self.columns).take(
                    shard_data.codes.take(positions[is_in_slot]), axis=0
                )
            )
        row_indices = np.zeros(len(keys), np.int32)
        row_indices[np.concatenate(matched_indices)] = np.arange(1, sum(map(len, rows)))
        return np.concatenate(rows, dtype=np.int64).take(row_indices, axis=0)

    def _split(self, keys: np.ndarray, slot_bits: int) -> tuple[np.ndarray, np.ndarray]:
        unsigned = keys.view(np.uint64)
        remainders = (
            unsigned << np.uint64(slot_bits) >> np.uint64(64 - 8 * self.key_bytes)
        )
        return (unsigned >> np.uint64(64 - slot_bits)).view(
            np.int64
        ), remainders.astype(f"u{self.key_bytes}")

    def _uri(self, shard: int) -> str:
        return f"{self.folder}/{shard // 1000}/{shard}.arrow"

    def _shard(self, shard: int) -> Shard:
        if shard not in self._mapped:
            if len(self._mapped) >= MAX_MAPPED_SHARDS:
                self._mapped.popitem()
            with pa.memory_map(_ensure_local_path(self._uri(shard))) as mapped_file:
                batch = pa.ipc.open_file(mapped_file.read_buffer()).get_batch(0)
            self._mapped[shard] = Shard(
                *(column.values.to_numpy() for column in batch.columns)
            )
        return self._mapped[shard]


def _window_view(values: np.ndarray, width: int) -> np.ndarray:
    """View each sliding window of `width` values as one opaque item, so NumPy copies it in a single operation."""
    return np.ndarray(
        len(values) - width + 1,
        f"V{width * values.itemsize}",
        values,
        strides=values.strides,
    )


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _ensure_local_path(uri: str) -> str:
    """Return a local path to memory-map. Remote files are downloaded once to the `SparkFiles` root directory."""
    file_system, path = _located(uri)
    if isinstance(file_system, fs.LocalFileSystem):
        return path
    local_path = os.path.abspath(
        os.path.join(
            SparkFiles.getRootDirectory(), f"{xxhash.xxh3_128_hexdigest(uri)}.arrow"
        )
    )
    if not os.path.exists(local_path):
        temp_path = f"{local_path}.{uuid.uuid4().hex}"
        fs.copy_files(
            path,
            temp_path,
            source_filesystem=file_system,
            destination_filesystem=fs.LocalFileSystem(),
        )
        os.replace(temp_path, local_path)
    return local_path
