"""Test shard balance, contiguous positions, hot-key handling and updates to a persisted slot map."""

import re
from collections import Counter, defaultdict
from random import Random

import pytest

from feeproof.llm import sharding
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.rows import collect_sorted_tuples
from tests.sessions import get_query_plan


@pytest.fixture(scope="module")
def texts():
    rng = Random(1)
    return [generate_text(rng, rng.randint(1, 60)) for _ in range(3000)]


def get_shard_sizes(df, slot_map):
    return [
        size
        for (size,) in collect_sorted_tuples(
            df.groupBy(slot_map.shard()).sum("size"), "sum(size)"
        )
    ]


def test_assigns_each_row_a_unique_position_in_balanced_shards(spark, texts):
    input_rows = [
        *enumerate(texts + texts[:200] + EDGE_CASE_TEXTS),
        (None, "a"),
        (None, "a"),
        (5, "é" * 20_000),
    ]
    df = sharding.with_size_and_hash(
        add_conflicting_columns(documents(spark, input_rows))
    )
    sharded_df = sharding.assign_shards(df, sharding.plan_shards(df, 7))
    assert not re.search("Python|Pandas|Arrow", get_query_plan(sharded_df))
    assert_conflicting_columns_preserved(sharded_df, "size", "shard", "position")

    actual = collect_sorted_tuples(
        sharded_df, "doc_id", "text", "size", "shard", "position"
    )
    sizes, positions = Counter(), defaultdict(list)
    for _, text, size, shard, position in actual:
        assert size == len((text or "").encode()) + 8
        sizes[shard] += size
        positions[shard].append(position)
    assert Counter(row[:2] for row in actual) == Counter(input_rows)
    assert sorted(sizes) == list(range(7)) and max(sizes.values()) < 1.002 * min(
        sizes.values()
    )
    assert all(
        sorted(shard_positions) == list(range(len(shard_positions)))
        for shard_positions in positions.values()
    )
    assert len({(row[1], row[3]) for row in actual}) == len(
        {text for _, text in input_rows}
    )


def test_splits_duplicate_group_larger_than_a_shard(spark, texts):
    df = sharding.with_size_and_hash(
        documents(spark, enumerate(texts + texts[:1] * 1500))
    )
    slot_map = sharding.plan_shards(df, 12)
    sizes = get_shard_sizes(df, slot_map)
    assert len(slot_map.split) == 1 and max(sizes) < 1.01 * min(sizes)


def test_rebalance_limits_data_movement_and_retains_map_versions(
    spark, texts, tmp_path
):
    df = sharding.with_size_and_hash(documents(spark, enumerate(texts)))
    maps_dir = str(tmp_path / "maps")
    initial = sharding.plan_shards(df, 9)
    scaled_up = sharding.rebalance(df, initial, shards=10)
    scaled_down = sharding.rebalance(df, scaled_up, shards=8)
    assert sharding.rebalance(df, initial).owners == initial.owners
    moved_df = sharding.find_moved_rows(df, initial, scaled_up)
    assert sum(
        size for (size,) in collect_sorted_tuples(moved_df, "size")
    ) < 0.105 * sum(get_shard_sizes(df, initial))
    assert set(
        collect_sorted_tuples(
            sharding.find_moved_rows(df, scaled_up, scaled_down), "old_shard"
        )
    ) == {(8,), (9,)}

    for slot_map in (initial, scaled_up, scaled_down):
        sizes = get_shard_sizes(df, slot_map)
        assert len(sizes) == slot_map.shards and max(sizes) < 1.011 * min(sizes)
        slot_map.save(spark, maps_dir)
    (tmp_path / "maps" / "version=4").mkdir()
    assert (
        sharding.SlotMap.load(spark, maps_dir) == scaled_down
        and sharding.SlotMap.load(spark, maps_dir, 1) == initial
    )
    with pytest.raises(Exception, match="already exists"):
        initial.save(spark, maps_dir)

    sharding.write_shards(df, scaled_down, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_tuples(written_df, "text", "shard") == collect_sorted_tuples(
        sharding.assign_shards(df, scaled_down), "text", "shard"
    )


def test_empty_input_produces_uniform_slot_map(spark):
    df = sharding.with_size_and_hash(documents(spark, []))
    slot_map = sharding.plan_shards(df, 4)
    assert sharding.assign_shards(df, slot_map).isEmpty() and set(
        Counter(slot_map.owners).values()
    ) == {sharding.SLOTS // 4}
