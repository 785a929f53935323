"""Base class and settings for streaming jobs: sources, sinks, query startup and checkpoint recovery."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feeproof.operators.ordering import Order
from feeproof.schemas import Feed
from feeproof.streaming.tables import (
    DEFAULT_COMPACTION_INTERVAL,
    BatchTable,
    KeyedTable,
)

# Corrections can arrive arbitrarily late, so no job sets a watermark and state never expires. Use RocksDB to keep state
# on disk instead of the heap, and changelog checkpointing to write only each batch's changes.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamSettings:
    """Configuration for a streaming job.

    input_dir: has one subdirectory per feed, named after the feed, where Parquet files of export lines land.
    output_dir: holds the job's tables and checkpoint; must not be shared with another job.
    max_bytes_per_batch: limits how many bytes a micro-batch reads from each feed.
    compact_every: number of batches between compactions of a keyed table.
    state_partitions: number of state partitions, fixed on first start; defaults to the shuffle partition count.
    """

    input_dir: str
    output_dir: str
    max_bytes_per_batch: int = 64 * 2**30
    compact_every: int = DEFAULT_COMPACTION_INTERVAL
    state_partitions: int | None = None


class StreamJob(ABC):
    """A streaming query with stored results. A job restarted on the same directories resumes from its checkpoint."""

    feeds: tuple[Feed, ...]
    output_mode: str

    def __init__(self, spark: SparkSession, settings: StreamSettings) -> None:
        self.spark = spark
        self.settings = settings

    @abstractmethod
    def transform(self, *feed_dfs: DataFrame) -> DataFrame:
        """Build the streaming transformation, given one DataFrame per entry in `feeds`."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of `transform` output. Must be idempotent, as a failed batch may be retried."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query with a `trigger_interval` such as '5 minutes'. If omitted, process available data and stop."""
        writer = (
            self.transform(*map(self._read, self.feeds))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.settings.output_dir}/checkpoint")
            .foreachBatch(self.store)
        )
        with _query_settings(self.spark, self.settings.state_partitions):
            return (
                writer.trigger(processingTime=trigger_interval)
                if trigger_interval
                else writer.trigger(availableNow=True)
            ).start()

    def catch_up(self) -> None:
        """Process all available data and block until the query terminates."""
        self.start().awaitTermination()

    def batch_table(self, name: str, schema: StructType | str) -> BatchTable:
        """Return a table in the job's output directory that batches append to or overwrite."""
        return BatchTable(self.spark, f"{self.settings.output_dir}/{name}", schema)

    def keyed_table(
        self, name: str, schema: StructType, key: str, precedence: Order = ()
    ) -> KeyedTable:
        """Return a table in the job's output directory that batches upsert into by `key`."""
        table_dir = f"{self.settings.output_dir}/{name}"
        return KeyedTable(
            self.spark, table_dir, schema, key, precedence, self.settings.compact_every
        )

    def _read(self, feed: Feed) -> DataFrame:
        reader = self.spark.readStream.option(
            "maxBytesPerTrigger", self.settings.max_bytes_per_batch
        )
        return reader.schema(feed.schema).parquet(
            f"{self.settings.input_dir}/{feed.name}"
        )


@contextmanager
def _query_settings(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Override the session config while a starting query copies it. User-set state store options are preserved."""
    with _QUERY_START_LOCK:
        overrides = {
            key: value
            for key, value in STATE_STORE_SETTINGS.items()
            if spark.conf.get(key, None) is None
        }
        if partitions:
            overrides["spark.sql.shuffle.partitions"] = str(partitions)
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
