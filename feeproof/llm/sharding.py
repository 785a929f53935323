"""Partition documents into shards balanced by byte size, using a fixed number of virtual slots.

A document's slot depends only on its text hash. A small, versioned map assigns slots to shards, so rebalancing or
changing the shard count updates that map and moves only the reassigned slots. Identical texts share a slot, and
therefore a shard. The one exception is a skewed slot that is larger than an average shard: the map marks it as split,
and its documents are salted by id and rehashed across the slots.

All document processing uses built-in Spark expressions. Null text is treated as empty, null and duplicate ids are
allowed, and every row is assigned a shard. Empty input gives a valid map and empty output.
"""

from __future__ import annotations

import heapq
import json
from bisect import bisect_right, insort
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    from_json,
    get,
    lit,
    octet_length,
    pmod,
    row_number,
    when,
    xxhash64,
)

from feeproof.llm.documents import (
    null_as_empty,
    restore_passthrough_columns,
    alias_passthrough_columns,
)
from feeproof.sources.files import list_child_names, exists

SLOTS = 4096
# Limits the size of the slot map, and therefore of everything this module collects or broadcasts.
MAX_SLOTS = 2**18
ID_BYTES = 8
TOLERANCE = 0.01


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard mapping, including the set of split slots."""

    version: int
    shards: int
    owners: tuple[int, ...]
    split: frozenset[int] = frozenset()

    def shard(self) -> Column:
        """Return the shard expression for rows produced by `with_size_and_hash`."""
        return get(
            _array_literal(self.owners), _slot_expr(len(self.owners), self.split)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Add this version to the slot map table at `path`. An existing version is never overwritten."""
        slot = col("id").cast("int")
        spark.range(len(self.owners), numPartitions=1).select(
            slot.alias("virtual_slot"),
            get(_array_literal(self.owners), slot).alias("shard"),
            array_contains(_array_literal(self.split), slot).alias("is_split"),
            lit(self.shards).alias("shards"),
        ).write.parquet(f"{path}/version={self.version}")

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, version: int | None = None
    ) -> SlotMap:
        """Read one version from `path`, defaulting to the latest with a `_SUCCESS` marker."""
        if version is None:
            committed = [
                name
                for name in list_child_names(spark, path)
                if exists(spark, f"{path}/{name}/_SUCCESS")
            ]
            if not committed:
                raise FileNotFoundError(f"No slot map in {path}")
            version = max(int(name.removeprefix("version=")) for name in committed)
        rows = sorted(spark.read.parquet(f"{path}/version={version}").collect())
        split_slots = frozenset(row.virtual_slot for row in rows if row.is_split)
        return cls(
            version, rows[0].shards, tuple(row.shard for row in rows), split_slots
        )


def with_size_and_hash(docs: DataFrame) -> DataFrame:
    """Add the columns required for sharding: `size` (UTF-8 text bytes plus id bytes) and `text_hash`.

    The other functions take this output and scan it more than once, so materialize the narrow columns for planning.
    """
    new_cols = {
        "size": octet_length(null_as_empty()).cast("long") + ID_BYTES,
        "text_hash": xxhash64(null_as_empty()),
    }
    return restore_passthrough_columns(
        alias_passthrough_columns(docs, "text").withColumns(new_cols), docs, *new_cols
    )


def plan_shards(df: DataFrame, shards: int, n_slots: int = SLOTS) -> SlotMap:
    """Build the initial slot map by greedily assigning slots, largest first, to the least-loaded shard."""
    return rebalance(df, SlotMap(0, 0, (shards,) * min(n_slots, MAX_SLOTS + 1)), shards)


def rebalance(
    df: DataFrame,
    current: SlotMap,
    shards: int | None = None,
    tolerance: float = TOLERANCE,
) -> SlotMap:
    """Return the next slot map version, rebalanced for `df` and optionally for a new shard count.

    Slots of removed shards are reassigned first. Slots then move from overloaded shards to the least-loaded one until
    loads differ by at most `tolerance` times the mean or no move improves the balance. Ties go to the lower index.
    """
    shards = current.shards if shards is None else shards
    n_slots = len(current.owners)
    if not 0 < shards <= n_slots <= MAX_SLOTS:
        raise ValueError(
            f"There must be at least one shard, a slot for each, and at most {MAX_SLOTS} slots"
        )
    sizes, counts = _compute_slot_loads(df, n_slots, current.split)
    mean_bytes = sum(sizes) / shards
    mean_rows = sum(counts) / shards
    skewed_slots = {
        i
        for i in range(n_slots)
        if counts[i] > 1 and (sizes[i] > mean_bytes or counts[i] > mean_rows)
    }
    split_slots = current.split | skewed_slots
    if split_slots != current.split:
        sizes, _ = _compute_slot_loads(df, n_slots, split_slots)
    owners = _rebalance_slots(
        _assign_orphaned_slots(current.owners, sizes, shards),
        sizes,
        shards,
        tolerance * mean_bytes,
    )
    return SlotMap(current.version + 1, shards, tuple(owners), split_slots)


def assign_shards(df: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add or replace `virtual_slot`, `shard` and `position`, a contiguous zero-based index within each shard.

    Each shard is split into buckets (`lane`) that are numbered in parallel, offset by the row count of earlier buckets.
    """
    n_slots = len(slot_map.owners)
    assigned = alias_passthrough_columns(df, "doc_id", "text_hash").withColumns(
        {
            "virtual_slot": _slot_expr(n_slots, slot_map.split),
            "shard": slot_map.shard(),
            "lane": pmod(
                F.hash("doc_id", "text_hash"), lit(n_slots // slot_map.shards)
            ),
        }
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("shard").orderBy("lane")
    ) - col("count")
    offsets = (
        assigned.groupBy("shard", "lane")
        .count()
        .select("shard", "lane", preceding_count.alias("start"))
    )
    row_num = row_number().over(
        Window.partitionBy("shard", "lane").orderBy("doc_id", "text_hash")
    )
    numbered = assigned.join(broadcast(offsets), ["shard", "lane"]).withColumn(
        "position", col("start") + row_num - 1
    )
    return restore_passthrough_columns(
        numbered, df, "virtual_slot", "shard", "position"
    )


def find_moved_rows(df: DataFrame, old: SlotMap, new: SlotMap) -> DataFrame:
    """Return the rows that change shard between two slot map versions, with `old_shard` and `shard` added."""
    assigned = alias_passthrough_columns(df, "doc_id", "text_hash").withColumns(
        {"old_shard": old.shard(), "shard": new.shard()}
    )
    return restore_passthrough_columns(
        assigned.filter("old_shard != shard"), df, "old_shard", "shard"
    )


def write_shards(df: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write a new Parquet table partitioned by shard. Multiple tasks can write each shard."""
    slot = _slot_expr(len(slot_map.owners), slot_map.split)
    assigned = df.withColumns({"virtual_slot": slot, "shard": slot_map.shard()})
    assigned.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _array_literal(values: Iterable[int]) -> Column:
    """Build an integer array from a single literal to keep the query plan small."""
    return from_json(lit(json.dumps(list(values))), "array<int>")


def _slot_expr(n_slots: int, split_slots: frozenset[int]) -> Column:
    base_slot = pmod("text_hash", lit(n_slots))
    salted_slot = pmod(xxhash64("text_hash", "doc_id"), lit(n_slots))
    return (
        when(base_slot.isin(*split_slots), salted_slot).otherwise(base_slot).cast("int")
    )


def _compute_slot_loads(
    df: DataFrame, n_slots: int, split_slots: frozenset[int]
) -> tuple[list[int], list[int]]:
    """Return the total bytes and row count of each slot."""
    sizes, counts = [0] * n_slots, [0] * n_slots
    for slot, size, count in (
        df.groupBy(_slot_expr(n_slots, split_slots))
        .agg(F.sum("size"), F.count("*"))
        .collect()
    ):
        sizes[slot], counts[slot] = size, count
    return sizes, counts


def _assign_orphaned_slots(
    owners: Sequence[int], sizes: Sequence[int], shards: int
) -> list[int]:
    """Reassign slots whose shard does not exist. Empty slots are assigned round-robin to spread future growth."""
    owners, loads = list(owners), [0] * shards
    for slot, shard in enumerate(owners):
        if shard < shards:
            loads[shard] += sizes[slot]
    load_heap = sorted(zip(loads, range(shards)))
    orphans = sorted(
        (slot for slot, shard in enumerate(owners) if shard >= shards),
        key=lambda slot: -sizes[slot],
    )
    for slot in orphans:
        load, shard = load_heap[0]
        owners[slot] = shard if sizes[slot] else slot % shards
        heapq.heapreplace(load_heap, (load + sizes[slot], shard))
    return owners


def _rebalance_slots(
    owners: list[int], sizes: Sequence[int], shards: int, max_imbalance: float
) -> list[int]:
    """Move slots to the least-loaded shard, preferring the largest slot that takes neither shard past the mean."""
    slots_by_shard: list[list[tuple[int, int]]] = [[] for _ in range(shards)]
    for size, slot in sorted((size, slot) for slot, size in enumerate(sizes) if size):
        slots_by_shard[owners[slot]].append((size, slot))
    loads = [sum(size for size, _ in shard_slots) for shard_slots in slots_by_shard]
    mean = sum(loads) / shards
    source_shards = set(range(shards))
    while source_shards:
        source = max(sorted(source_shards), key=loads.__getitem__)
        target = min(range(shards), key=loads.__getitem__)
        imbalance = loads[source] - loads[target]
        if imbalance <= max_imbalance:
            break
        ideal_size = min(loads[source] - mean, mean - loads[target])
        candidate_idx = max(
            bisect_right(slots_by_shard[source], (ideal_size, len(sizes))) - 1, 0
        )
        if slots_by_shard[source][candidate_idx][0] >= imbalance:
            source_shards.remove(source)
            continue
        size, slot = slots_by_shard[source].pop(candidate_idx)
        insort(slots_by_shard[target], (size, slot))
        owners[slot], loads[source], loads[target] = (
            target,
            loads[source] - size,
            loads[target] + size,
        )
    return owners
