"""Intermediate results stored in the shared `spark.checkpoint.dir` directory, so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from feeproof.sources.files import get_fs_and_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Parquet codec for operation rows, whose ids and amounts compress poorly with the default codec.
COMPACT_CODEC = "zstd"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it on the SparkContext if needed. Only local mode may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="feeproof-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path."""
    return f"{get_checkpoint_dir(spark)}/feeproof/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to truncate its lineage. Intended for narrow results that are read more than once."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def spool(
    df: DataFrame, prefix: str = "spool", compression: str | None = None
) -> DataFrame:
    """Materialize `df` as Parquet. Unlike `checkpoint`, this allows column pruning and accurate size estimates."""
    return _write_and_read_back(
        df, new_scratch_path(df.sparkSession, prefix), compression
    )


class Workspace:
    """Tracks one call's spooled DataFrames, deleting their files on release or when the `with` block exits.

    A workspace only deletes directories that it created.
    """

    def __init__(self, prefix: str, compression: str | None = None) -> None:
        self._purpose = prefix
        self._compression = compression
        self._spools: dict[int, tuple[DataFrame, str]] = {}

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release(*(df for df, _ in self._spools.values()))

    def spool(self, df: DataFrame) -> DataFrame:
        """Write `df` to a scratch directory and read it back."""
        path = new_scratch_path(df.sparkSession, self._purpose)
        spooled_df = _write_and_read_back(df, path, self._compression)
        self._spools[id(spooled_df)] = spooled_df, path
        return spooled_df

    def keep(self, df: DataFrame) -> DataFrame:
        """Exclude a spooled DataFrame from cleanup so it can be returned to the caller."""
        return self._spools.pop(id(df))[0]

    def release(self, *dfs: DataFrame) -> None:
        """Delete the files of any `dfs` spooled by this workspace. They must not be read afterwards."""
        for df in dfs:
            if id(df) in self._spools:
                fs, spool_path = get_fs_and_path(
                    df.sparkSession, self._spools.pop(id(df))[1]
                )
                fs.delete(spool_path, True)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as each action finishes instead of waiting for garbage collection."""
    was_disabled = spark.conf.get(SHUFFLE_CLEANUP_KEY) != "true"
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(SHUFFLE_CLEANUP_KEY, "false")


def _write_and_read_back(
    df: DataFrame, path: str, compression: str | None
) -> DataFrame:
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
