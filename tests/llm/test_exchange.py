"""Tests for the compressed shuffle, the sharded hash table and word tokenization."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs

from feeproof.llm import arrays, hash_arrays
from feeproof.llm.exchange import (
    MAX_FAN_OUT,
    PARCELS,
    Exchange,
    assign_buckets,
    create_exchange,
    compress_columns,
    unpack,
)
from feeproof.llm.words import Words
from tests.llm.corpus import split_words

INTEGERS = st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300))


@settings(deadline=None)
@given(st.lists(INTEGERS | INTEGERS.map(sorted), min_size=1, max_size=4))
def test_integer_compression_round_trips(columns):
    assert [
        decoded.tolist()
        for decoded in unpack(
            compress_columns(*(np.array(column, np.int64) for column in columns))
        )
    ] == columns


@settings(deadline=None)
@given(INTEGERS)
def test_hashes_sort_as_unsigned_64_bit_integers(values):
    hashes = np.array(values, np.int64)
    assert hashes[arrays.argsort_hashes(hashes)].tolist() == sorted(
        values, key=lambda value: value % 2**64
    )


@settings(deadline=None)
@given(
    st.lists(st.text(" \t\n\x0b\x0c\r\x1c\x85 ab\0é😀"), min_size=1), st.integers(0, 1)
)
def test_words_split_on_ascii_whitespace_only(texts, slice_offset):
    words = Words(pa.array(["skipped"] * slice_offset + texts)[slice_offset:])
    assert words.vocabulary.take(words.codes).to_pylist() == [
        word for text in texts for word in split_words(text)
    ]
    assert words.lengths.tolist() == [len(split_words(text)) for text in texts]


@pytest.mark.parametrize("exchange", [Exchange(1), Exchange(29), Exchange(29, hops=3)])
def test_routes_each_record_to_its_bucket_exactly_once(spark, exchange):
    def send_batches(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield exchange.send(ids % 100, ids)

    def process_bucket(bucket, ids):
        yield pa.record_batch({"bucket": [bucket], "ids": [ids]})

    result_df = exchange.receive(
        spark.range(3000).mapInArrow(send_batches, PARCELS),
        process_bucket,
        "bucket long, ids array<long>",
    )
    buckets, ids = zip(*result_df.collect())
    assert len(set(buckets)) == len(buckets) and sorted(sum(ids, [])) == list(
        range(3000)
    )
    assert all(
        set(assign_buckets(np.array(record_ids) % 100, exchange.buckets)) == {bucket}
        for bucket, record_ids in zip(buckets, ids)
    )


def test_large_exchange_adds_hops_to_limit_fan_out(spark):
    exchange = create_exchange(spark, 10**13)
    assert exchange.hops == 3 and exchange.buckets <= MAX_FAN_OUT**3


@pytest.mark.parametrize("is_remote", [False, True])
def test_sharded_hash_table_returns_stored_values(
    spark, tmp_path, monkeypatch, is_remote
):
    if is_remote:
        filesystem = fs.SubTreeFileSystem("/", fs.LocalFileSystem())
        monkeypatch.setattr(
            hash_arrays,
            "_located",
            lambda uri: (filesystem, uri.removeprefix("file:/")),
        )
    table = hash_arrays.ShardedHashTable(f"file:{tmp_path}", shards=3, columns=2)
    keys = arrays.mix64(np.arange(5000))
    counts = np.stack([np.arange(5000) % 7 + 1, np.arange(5000) % 3 * 2**40])
    is_stored = (np.arange(5000) < 4000) & (assign_buckets(keys, 3) < 2)
    for shard in range(2):
        indices = np.flatnonzero(is_stored & (assign_buckets(keys, 3) == shard))
        indices = indices[arrays.argsort_hashes(keys[indices])]
        table.write(shard, keys[indices], counts[:, indices])
    table.complete(2)
    assert (table.lookup(keys).T == counts * is_stored).all()
