"""Rank suffixes by distributed prefix doubling, until each is unique or ranked by its first `threshold` bytes.

This is the prefix doubling of Manber and Myers, "Suffix Arrays" (1993), with the discarding of Dementiev et al.,
"Better External Memory Suffix Array Construction" (2008). A suffix's rank by its first 2w bytes is the rank of the pair
(its rank by w bytes, the rank w bytes further on). The last offset is shortened to end exactly at the threshold.

The text is split into blocks. In each iteration a block deduplicates its rank pairs before the shuffle, so frequent
strings cannot cause skew. The pairs are shuffled and sorted, and their new ranks are returned to the blocks. A pair
found in only one block gets no global rank and is excluded from later shuffles, as its equality can be resolved
locally. Pairs are hash-partitioned into buckets, so ranks identify equal prefixes but do not give lexicographic order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list

from feeproof.llm import arrays
from feeproof.llm.exchange import (
    PARCELS,
    Exchange,
    create_exchange,
    compress_columns,
    unpack,
)
from feeproof.sources.scratch import Workspace

BLOCK_BYTES = 2**20
# Approximate size of a rank pair and its response in shuffle files.
PAIR_BYTES = 14

BLOCKS = "block long, width long, n_open long, state binary"
ANSWERS = "block long, answer binary"
SPANS = "row long, start long, stop long"


@dataclass(frozen=True)
class SuffixBlock:
    """A block of excerpts sorted by age, with each suffix assigned a local id based on its first `width` bytes.

    `names` holds the prefix id of each suffix of at least that length, numbered in order of first appearance. `pairs`
    holds the prefix ids that may also occur in other blocks, with the left and right rank of each. In the first
    iteration that applies to every id and the ranks are the raw bytes, so `pairs` holds only the text.
    """

    number: int
    width: int
    row: np.ndarray
    age: np.ndarray
    start: np.ndarray
    size: np.ndarray
    names: np.ndarray
    pairs: list[np.ndarray]

    @classmethod
    def of_excerpts(
        cls, number: int, excerpts: pa.RecordBatch, half: int
    ) -> SuffixBlock:
        """Build a block, assigning each suffix a prefix id based on its first `2 * half` bytes."""
        excerpts = excerpts.sort_by("age")
        data, offsets = arrays.get_byte_buffers(excerpts["bytes"])
        size = np.diff(offsets)
        half_ids, _ = arrays.factorize(arrays.pack_byte_windows(data, half))
        positions = arrays.concat_ranges(offsets[:-1], size - 2 * half + 1)
        prefix_ids, _ = arrays.factorize(
            half_ids[positions] << 32 | half_ids[positions + half]
        )
        row, age, start = (
            excerpts[name].to_numpy() for name in ("row", "age", "start")
        )
        return cls(number, 2 * half, row, age, start, size, prefix_ids, [data])

    @classmethod
    def load(cls, record: dict) -> SuffixBlock:
        """Deserialize a block from a row with the `BLOCKS` schema."""
        row, age, start, size, deltas, *pairs = unpack(record["state"])
        return cls(
            record["block"],
            record["width"],
            row,
            age,
            start,
            size,
            deltas.astype(np.int32).cumsum(),
            pairs,
        )

    def store(self) -> pa.RecordBatch:
        """Serialize the block to a `BLOCKS` row. Prefix ids mostly increase by one, so their deltas compress well."""
        deltas = np.diff(self.names, prepend=0).astype(np.uint32)
        state = compress_columns(
            self.row, self.age, self.start, self.size, deltas, *self.pairs
        )
        n_open = self.names.max() + 1 if len(self.pairs) == 1 else len(self.pairs[0])
        return pa.record_batch(
            {
                "block": [self.number],
                "width": [self.width],
                "n_open": [n_open],
                "state": [state],
            }
        )

    def open_pairs(self) -> list[np.ndarray]:
        """Return the prefix ids that still need a global rank, with the left and right rank of each."""
        if len(self.pairs) > 1:
            return self.pairs
        half = self.width // 2
        half_ranks = arrays.pack_byte_windows(self.pairs[0].astype(np.uint8), half)
        positions = self._places(1, self.width)[
            arrays.first_occurrence_indices(self.names)
        ]
        return [
            np.arange(len(positions)),
            half_ranks[positions],
            half_ranks[positions + half],
        ]

    def doubled(
        self, shared_ids: np.ndarray, new_ranks: np.ndarray, threshold: int
    ) -> SuffixBlock:
        """Return the block with prefix ids recomputed for twice the width, capped at `threshold` bytes."""
        width = min(2 * self.width, threshold)
        positions = self._places(self.width, width)
        prefix_ids, id_pairs = arrays.factorize(
            self.names[positions] << 32 | self.names[positions + width - self.width]
        )
        ranks = np.full(self.names.max() + 1, -1)
        ranks[shared_ids] = new_ranks
        left = ranks[id_pairs >> 32]
        right = ranks[id_pairs & (2**32 - 1)]
        unresolved = np.flatnonzero((left >= 0) & (right >= 0))
        return replace(
            self,
            width=width,
            names=prefix_ids,
            pairs=[unresolved, left[unresolved], right[unresolved]],
        )

    def oldest(self) -> np.ndarray:
        """Return the minimum age at which each prefix id occurs in this block."""
        return np.repeat(self.age, self.size - self.width + 1)[
            arrays.first_occurrence_indices(self.names)
        ]

    def repeats(
        self, shared_ids: np.ndarray, global_min_ages: np.ndarray
    ) -> pa.RecordBatch:
        """Return the `SPANS` covered by runs of prefixes that also occur at a lower age."""
        min_ages = self.oldest()
        min_ages[shared_ids] = global_min_ages
        suffix_counts = self.size - self.width + 1
        excerpt_idx = arrays.parent_indices(suffix_counts)
        is_repeat = min_ages[self.names] < self.age[excerpt_idx]
        bounds = arrays.run_boundaries(excerpt_idx, is_repeat)
        first = bounds[:-1][is_repeat[bounds[:-1]]]
        length = np.diff(bounds)[is_repeat[bounds[:-1]]]
        start = arrays.concat_ranges(self.start, suffix_counts)[first]
        return pa.record_batch(
            {
                "row": self.row[excerpt_idx[first]],
                "start": start,
                "stop": start + length + self.width - 1,
            }
        )

    def _places(self, base_width: int, target_width: int) -> np.ndarray:
        """Return the indices of suffixes of at least `target_width` bytes among those of at least `base_width`."""
        return arrays.concat_ranges(
            arrays.lengths_to_offsets(self.size - base_width + 1)[:-1],
            self.size - target_width + 1,
        )


def find_repeated_spans(
    excerpts: DataFrame, threshold: int, scratch_bytes: int, workspace: Workspace
) -> DataFrame:
    """Find byte ranges (`row`, `start`, `stop`) covered by `threshold`-byte strings that also start at a lower `age`.

    Each row of `excerpts` holds at least `threshold` `bytes` of a source `row`, beginning at offset `start`. Ranges may
    overlap. The result does not depend on partitioning, but the job runs faster if similar excerpts are co-located.
    An iteration whose shuffle would exceed `scratch_bytes` runs in several passes, each over a subset of the pairs.
    """
    half = min(8, threshold // 2)
    blocks, width = (
        workspace.spool(
            excerpts.mapInArrow(partial(_build_initial_blocks, half), BLOCKS)
        ),
        2 * half,
    )
    while True:
        is_last = width == threshold
        n_open = blocks.agg(F.sum("n_open")).first()[0] or 0
        n_passes = max(1, math.ceil(n_open * PAIR_BYTES / scratch_bytes))
        exchange = create_exchange(blocks.sparkSession, n_open // n_passes)
        ranks = [
            workspace.spool(_rank_pairs(blocks, exchange, i, n_passes, is_last))
            for i in range(n_passes)
        ]
        ranks_by_block = (
            reduce(DataFrame.union, ranks)
            .groupBy("block")
            .agg(collect_list("answer").alias("answers"))
        )
        joined = blocks.join(ranks_by_block, "block", "left")
        result = workspace.spool(
            joined.mapInArrow(
                partial(_advance_blocks, threshold), SPANS if is_last else BLOCKS
            )
        )
        workspace.release(blocks, *ranks)
        if is_last:
            return result
        blocks, width = result, min(2 * width, threshold)


def _build_initial_blocks(
    half: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_number = TaskContext.get().partitionId() << 24
    for number, excerpts in enumerate(
        arrays.split_batches(batches, "bytes", BLOCK_BYTES), first_number
    ):
        yield SuffixBlock.of_excerpts(number, excerpts, half).store()


def _rank_pairs(
    blocks: DataFrame, exchange: Exchange, pass_idx: int, n_passes: int, is_last: bool
) -> DataFrame:
    """Sort one pass's pairs. Return the rank of each pair shared by blocks, or its minimum age if `is_last`."""

    def emit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in map(SuffixBlock.load, _iter_rows(batches)):
            prefix_ids, left, right = block.open_pairs()
            key = arrays.chain_hash(left, right)
            mask = key % n_passes == pass_idx
            age = (
                block.oldest()[prefix_ids[mask]]
                if is_last
                else np.zeros(mask.sum(), np.int64)
            )
            yield exchange.send(
                key[mask],
                np.full(len(age), block.number),
                prefix_ids[mask],
                left[mask],
                right[mask],
                age,
            )

    def rank_bucket(
        bucket: int, block_ids, prefix_ids, left, right, age
    ) -> Iterator[pa.RecordBatch]:
        pairs = arrays.factorize(left)[0] << 32 | arrays.factorize(right)[0]
        order = np.argsort(pairs)
        bounds = arrays.run_boundaries(pairs[order])
        n_blocks = np.diff(bounds)
        if is_last:
            group_values = np.minimum.reduceat(age[order], bounds[:-1])
        else:
            # Interleave ranks across passes and buckets to keep them globally unique.
            group_values = pass_idx + n_passes * (
                bucket + exchange.buckets * np.cumsum(n_blocks > 1)
            )
        is_shared = np.empty(len(order), bool)
        values = np.empty(len(order), np.int64)
        is_shared[order], values[order] = np.repeat(n_blocks > 1, n_blocks), np.repeat(
            group_values, n_blocks
        )
        yield exchange.send(
            block_ids[is_shared],
            block_ids[is_shared],
            prefix_ids[is_shared],
            values[is_shared],
        )

    def group_by_block(
        bucket: int, block_ids, prefix_ids, values
    ) -> Iterator[pa.RecordBatch]:
        for number in arrays.value_counts(block_ids)[0]:
            idx = np.flatnonzero(block_ids == number)
            idx = idx[np.argsort(prefix_ids[idx])]
            yield pa.record_batch(
                {
                    "block": [number],
                    "answer": [compress_columns(prefix_ids[idx], values[idx])],
                }
            )

    ranked = exchange.receive(
        blocks.filter("n_open > 0").mapInArrow(emit_pairs, PARCELS),
        rank_bucket,
        PARCELS,
    )
    return exchange.receive(ranked, group_by_block, ANSWERS)


def _advance_blocks(
    threshold: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for record in _iter_rows(batches):
        block = SuffixBlock.load(record)
        shared_ids, values = np.hstack(
            [np.empty((2, 0), np.int64), *map(unpack, record["answers"] or [])]
        )
        if block.width == threshold:
            yield block.repeats(shared_ids, values)
        else:
            yield block.doubled(shared_ids, values, threshold).store()


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for index in range(len(batch)):
            yield batch.slice(index, 1).to_pylist()[0]
