"""Find keys extracted from text, such as hashed shingles, that occur in more than one document."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from feeproof.llm.arrays import (
    split_batches,
    argsort_hashes,
    mix64,
    lookup_sorted,
    run_boundaries,
)
from feeproof.llm.exchange import PARCELS, create_exchange
from feeproof.sources.scratch import Workspace

# A key is hot if it occurs at least HOT_COUNT times, counting only batches with at least BATCH_REPEATS occurrences.
BATCH_REPEATS = 4
HOT_COUNT = 1000
# Caps the broadcast list of hot keys, at 24 bytes per key. Keys beyond the cap are counted as regular keys.
MAX_HOT_KEYS = 2**20

# Maps texts to parallel arrays: the keys, the index of each key's text, and any extra columns.
Extractor = Callable[[pa.Array], Sequence[np.ndarray]]


@dataclass(frozen=True)
class Occurrences:
    """All occurrences of shared keys in a set of documents, in no particular order.

    `name` is a unique integer id for the key. `count` is its number of occurrences, and `first_row` the lowest row that
    contains it. For a hot key both are estimates, but are consistent across all its occurrences.
    """

    row: np.ndarray
    name: np.ndarray
    count: np.ndarray
    first_row: np.ndarray
    details: Sequence[np.ndarray]


class KeyProfile:
    """A profiling pass over `texts` (`row`, `doc_id`, `text`) that counts keys per document and detects hot keys."""

    def __init__(
        self, texts: DataFrame, extract: Extractor, workspace: Workspace
    ) -> None:
        self._texts = texts.select("row", "text")
        self._extract = extract
        docs = texts.selectExpr("row", "bigint(doc_id)", "text")
        stats = workspace.spool(
            docs.mapInArrow(
                partial(_profile_keys, extract),
                "key long, doc_id long, row long, n long",
            )
        )
        #: `row`, `doc_id` and `size` (the key count) for each input row.
        self.sizes = stats.filter("key IS NULL").selectExpr(
            "row", "doc_id", "n AS size"
        )
        self.total = self.sizes.agg(F.sum("size")).first()[0] or 0
        key_counts = (
            stats.filter("key IS NOT NULL")
            .groupBy("key")
            .agg(F.sum("n").alias("n"), F.min("row").alias("row"))
        )
        hot_keys = (
            key_counts.filter(col("n") >= HOT_COUNT)
            .orderBy(desc("n"), "key")
            .limit(MAX_HOT_KEYS)
        )
        self._hot = [
            column.to_numpy() for column in hot_keys.toArrow().sort_by("key").columns
        ]

    def shared(
        self,
        project: Callable[[Occurrences], Sequence[np.ndarray]],
        finalize: Callable[..., Iterable[pa.RecordBatch]],
        schema: str,
        key_bits: int = 64,
    ) -> DataFrame:
        """Shuffle by key to find shared keys, then regroup by document and call `finalize(row, *projected_columns)`.

        There are no false negatives, but false positives are possible: hot keys are assumed to be shared without being
        grouped by key, and keys that collide in their lowest `key_bits` bits are treated as the same key.
        """
        spark = self._texts.sparkSession
        extract = self._extract
        hot_broadcast = spark.sparkContext.broadcast(self._hot)
        exchange = create_exchange(spark, self.total)
        mask = -1 if key_bits >= 64 else 2**key_bits - 1

        def emit_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, "text"):
                key, text_idx, *details = extract(batch["text"])
                row = batch["row"].to_numpy()[text_idx]
                hot_key_id = lookup_sorted(hot_broadcast.value[0], key) + 1
                key = np.where(hot_key_id, 0, key & mask)
                yield exchange.send(
                    np.where(hot_key_id, row, key), hot_key_id, key, row, *details
                )

        def count_keys(
            bucket: int, hot_key_id, key, row, *details
        ) -> Iterator[pa.RecordBatch]:
            hot_idx = np.flatnonzero(hot_key_id)
            regular_idx = np.flatnonzero(hot_key_id == 0)
            regular_idx = regular_idx[argsort_hashes(mix64(key[regular_idx]))]
            bounds = run_boundaries(key[regular_idx])
            counts = np.diff(bounds)
            first_rows = np.minimum.reduceat(row[regular_idx], bounds[:-1])
            is_shared = first_rows != np.maximum.reduceat(row[regular_idx], bounds[:-1])

            # Hot keys use their position in the broadcast list as id. Other ids follow, interleaved across buckets.
            _, hot_counts, hot_rows = hot_broadcast.value
            key_ids = (
                len(hot_counts) + bucket + exchange.buckets * np.arange(is_shared.sum())
            )
            hot_positions = hot_key_id[hot_idx] - 1
            shared_counts = counts[is_shared]
            shared_idx = np.concatenate(
                [hot_idx, regular_idx[np.repeat(is_shared, counts)]]
            )
            occurrences = Occurrences(
                row=row[shared_idx],
                name=np.concatenate([hot_positions, np.repeat(key_ids, shared_counts)]),
                count=np.concatenate(
                    [hot_counts[hot_positions], np.repeat(shared_counts, shared_counts)]
                ),
                first_row=np.concatenate(
                    [
                        hot_rows[hot_positions],
                        np.repeat(first_rows[is_shared], shared_counts),
                    ]
                ),
                details=[column[shared_idx] for column in details],
            )
            yield exchange.send(occurrences.row, occurrences.row, *project(occurrences))

        counted = exchange.receive(
            self._texts.mapInArrow(emit_keys, PARCELS), count_keys, PARCELS
        )
        return exchange.receive(
            counted, lambda bucket, *columns: finalize(*columns), schema
        )


def _profile_keys(
    extract: Extractor, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        key, text_idx, *_ = extract(batch["text"])
        rows = batch["row"].to_numpy()
        sizes = np.bincount(text_idx, minlength=len(rows))
        yield pa.record_batch(
            {
                "key": pa.nulls(len(rows), pa.int64()),
                "doc_id": batch["doc_id"],
                "row": rows,
                "n": sizes,
            }
        )

        order = argsort_hashes(key)
        bounds = run_boundaries(key[order])
        is_frequent = np.diff(bounds) >= BATCH_REPEATS
        key_idx = order[bounds[:-1][is_frequent]]
        null_ids = pa.nulls(len(key_idx), pa.int64())
        yield pa.record_batch(
            {
                "key": key[key_idx],
                "doc_id": null_ids,
                "row": rows[text_idx[key_idx]],
                "n": np.diff(bounds)[is_frequent],
            }
        )
