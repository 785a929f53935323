"""Idempotent Parquet sinks that give `foreachBatch` exactly-once semantics.

Each micro-batch writes to a directory named after its id. Spark retries a failed batch with the same id, so a retry
overwrites its earlier output without creating duplicates. Cleanup of obsolete directories is left to a retention policy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import LongType, StructField, StructType

from feeproof.operators.key_sets import KeySet
from feeproof.operators.ordering import Order, first_per_key
from feeproof.sources.files import list_child_names, exists

DEFAULT_COMPACTION_INTERVAL = 64


class BatchTable:
    """A table that each micro-batch either appends to or overwrites."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType | str
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's rows and read them back."""
        writer = df.selectExpr(*self.schema.names).write.mode("overwrite")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            self._path(batch_id)
        )
        return self.read([batch_id])

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return the ids of fully written batches in ascending order. Only the latest batch can be incomplete."""
        ids = [
            int(name.removeprefix("batch-"))
            for name in list_child_names(self.spark, self.folder)
        ]
        ids = [batch_id for batch_id in ids if before is None or batch_id < before]
        return (
            ids[:-1]
            if ids and not exists(self.spark, f"{self._path(ids[-1])}/_SUCCESS")
            else ids
        )

    def read(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the rows of the given batches."""
        if not batch_ids:
            return self.spark.range(0).select(
                *(lit(None).cast(f.dataType).alias(f.name) for f in self.schema)
            )
        return self.spark.read.schema(self.schema).parquet(*map(self._path, batch_ids))

    def read_all(self) -> DataFrame:
        """Read all completed batches of an append-only table."""
        return self.read(self.batch_ids())

    def read_last(self, before: int | None = None) -> DataFrame:
        """Read the latest batch, or the one preceding batch `before`, of a table that every batch overwrites."""
        return self.read((self.batch_ids() if before is None else range(before))[-1:])

    def _path(self, batch_id: int) -> str:
        return f"{self.folder}/batch-{batch_id:010d}"


class KeyedTable:
    """A merge-on-read table with one row per key, which micro-batches upsert into.

    Each batch writes only its own rows, so write cost does not grow with the table. Reads merge these changes with the
    latest snapshot, and compaction writes a new snapshot every `compact_every` batches. Rows with the same key are
    deduplicated by keeping the first in `precedence` order, with ties going to the latest batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: str,
        precedence: Order = (),
        compact_every: int = DEFAULT_COMPACTION_INTERVAL,
    ) -> None:
        storage_schema = StructType([*schema, StructField("batch_id", LongType())])
        self._changes = BatchTable(spark, f"{folder}/changes", storage_schema)
        # A snapshot's id is that of the first batch it does not include.
        self._copies = BatchTable(spark, f"{folder}/copies", storage_schema)
        self._key = key
        self._order = [*precedence, desc("batch_id")]
        self._compact_every = compact_every

    def seed(self, df: DataFrame) -> None:
        """Write `df` as the initial snapshot, unless the table already has a snapshot."""
        if not self._copies.batch_ids():
            self._copies.write(df.selectExpr("*", "-1L AS batch_id"), 0)

    def upsert(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch's rows and read them back."""
        written_df = self._changes.write(
            df.selectExpr("*", f"{batch_id}L AS batch_id"), batch_id
        )
        if (batch_id + 1) % self._compact_every == 0:
            snapshot_df, changes_df = self._layers(before=batch_id)
            self._copies.write(
                self._merged(snapshot_df, changes_df.union(written_df)), batch_id + 1
            )
        return written_df.drop("batch_id")

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        next_batch_id = max(self._changes.batch_ids(), default=-1) + 1
        return self._merged(*self._layers(before=next_batch_id)).drop("batch_id")

    def replaced_by(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Return the stored rows for the keys in `df`, as they were before batch `batch_id`.

        The table is not shuffled, and predicate pushdown lets Parquet skip data outside the range of those keys.
        """
        snapshot_df, changes_df = self._layers(before=batch_id)
        in_key_range = col(self._key).between(
            *map(lit, df.agg(F.min(self._key), F.max(self._key)).first())
        )
        versions_df = KeySet(df, self._key).keep(
            snapshot_df.union(changes_df).filter(in_key_range)
        )
        return first_per_key(versions_df, [self._key], self._order).drop("batch_id")

    def _layers(self, before: int) -> tuple[DataFrame, DataFrame]:
        """Return the latest snapshot and the changes made since, as of the start of batch `before`."""
        snapshot_ids = self._copies.batch_ids(before + 1)[-1:]
        return self._copies.read(snapshot_ids), self._changes.read(
            range(max(snapshot_ids, default=0), before)
        )

    def _merged(self, snapshot_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        changed_keys = KeySet(changes_df, self._key)
        return first_per_key(
            changes_df.union(changed_keys.keep(snapshot_df)), [self._key], self._order
        ).union(changed_keys.drop(snapshot_df))
