"""Array helpers for the work inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 4 * 2**20
# So many integers stay in the processor's cache from one operation to the next.
CACHED_ITEMS = 2**14


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each has at most `size` bytes in `column`, plus its last row. Rows are never cut."""
    for batch in batches:
        for start, stop in chunk_ranges(batch[column], size):
            yield batch.slice(start, stop - start)


def chunk_ranges(texts: pa.Array, size: int = BATCH_BYTES) -> Iterator[tuple[int, int]]:
    """The ranges of consecutive texts that begin within the same `size` bytes."""
    edges = run_boundaries(
        lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // size
    ).tolist()
    return zip(edges, edges[1:])


def get_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts end to end, without copying, and the offsets between which each text lies."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of `data` between `offsets`, as binary values."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of items laid end to end, the index of its item."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All of `arange(start, start + length)`, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows begins, and where the last one ends."""
    begins = np.ones(len(columns[0]) + 1, bool)
    begins[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(begins)


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and how often each occurs."""
    values = np.sort(values)
    edges = run_boundaries(values)
    return values[edges[:-1]], np.diff(edges)


def approx_argsort(values: np.ndarray) -> np.ndarray:
    """The order of values, taken as unsigned, by all but their lowest bits. Those carry the index through the sort."""
    index_mask = 2 ** len(values).bit_length() - 1
    return (
        np.sort((values & ~index_mask | np.arange(len(values))).view(np.uint64)).view(
            np.int64
        )
        & index_mask
    )


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """The exact order of hashes, taken as unsigned, in half the time of `argsort`."""
    order = approx_argsort(hashes)
    return order[np.argsort(hashes[order].view(np.uint64), kind="stable")]


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Integers in the smallest unsigned type that holds their bits."""
    unsigned = values.astype(np.int64, copy=False).view(np.uint64)
    return unsigned.astype(np.min_scalar_type(unsigned.max(initial=0)), copy=False)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the distinct values in order of first appearance. Returns each value's number, and the distinct values."""
    return pd.factorize(values)


def first_occurrence_indices(numbers: np.ndarray) -> np.ndarray:
    """Where each of the numbers given by `factorize` first appears."""
    return run_boundaries(np.maximum.accumulate(numbers))[:-1]


def lookup_sorted(ascending: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The index of each value in a sorted array, or -1."""
    if not len(ascending):
        return np.full(values.shape, -1)
    places = np.minimum(np.searchsorted(ascending, values), len(ascending) - 1)
    return np.where(ascending[places] == values, places, -1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, by the finalizer of SplitMix64."""
    bits = values.astype(np.int64, copy=False).view(np.uint64) + np.uint64(
        0x9E3779B97F4A7C15
    )
    for start in range(0, len(bits), CACHED_ITEMS):
        some = bits[start : start + CACHED_ITEMS]
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            some ^= some >> shift
            some *= factor
        some ^= some >> 31
    return bits.view(np.int64)


def chain_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ordered pair."""
    return mix64(mix64(left) + right)


def reduce_windows(
    values: np.ndarray, width: int, combine: Callable, covered: int = 1
) -> np.ndarray:
    """Reduce every window of `width` items, by doubling. Each value already stands for `covered` items."""
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def pack_byte_windows(data: np.ndarray, width: int = 8) -> np.ndarray:
    """Every `width` consecutive bytes, at most eight, as one integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(max(len(data) - width + 1, 0), "<i8", padded, strides=(1,))
    return words if width == 8 else words & (2 ** (8 * width) - 1)
