"""Helpers for the document schema shared by all corpus operators: an integer `doc_id` and a `text`, both nullable."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    isnull,
    lit,
    when,
    xxhash64,
)

from feeproof.llm.arrays import BATCH_BYTES
from feeproof.operators.joins import lookup
from feeproof.sources.scratch import spool

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NUM_FOLDS = 5
MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap Arrow batches sent to Python at `BATCH_BYTES`, unless the session already sets a limit.

    Several copies of each batch are held outside the JVM heap, where Spark neither tracks nor spills them.
    """
    was_unset = spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None
    if was_unset:
        spark.conf.set(MAX_BATCH_BYTES_KEY, BATCH_BYTES)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(MAX_BATCH_BYTES_KEY)


def null_as_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def in_fold(fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `NUM_FOLDS`, equals `fold`. Null IDs are in no fold."""
    return (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(fold)


def alias_passthrough_columns(docs_df: DataFrame, *input_cols: str) -> DataFrame:
    """Give all columns except `input_cols` positional aliases to avoid collisions with an operator's own columns."""
    return docs_df.toDF(
        *(
            name if name in input_cols else f"_other_{i}"
            for i, name in enumerate(docs_df.columns)
        )
    )


def restore_passthrough_columns(
    result_df: DataFrame, docs_df: DataFrame, *output_cols: str
) -> DataFrame:
    """Undo `alias_passthrough_columns` and append `output_cols`, which replace `docs_df` columns of the same name."""
    columns = [
        col(f"_other_{i}" if f"_other_{i}" in result_df.columns else name).alias(name)
        for i, name in enumerate(docs_df.columns)
        if name.lower() not in output_cols
    ]
    return result_df.select(*columns, *output_cols)


def with_row_key(docs_df: DataFrame) -> DataFrame:
    """Add `row`, a numeric key for joining results back to their document.

    The key is `doc_id`, or a hash of ID and text when `doc_id` is null or duplicated. Rows share a key only if both
    their ID and text match.
    """
    ambiguous_ids_df = (
        docs_df.groupBy("doc_id")
        .agg(count("*").alias("row"))
        .filter("row > 1 OR doc_id IS NULL")
    )
    if not ambiguous_ids_df.count():
        return docs_df.withColumn("row", col("doc_id").cast("long"))
    key = when(isnull("row"), col("doc_id")).otherwise(
        xxhash64("doc_id", null_as_empty())
    )
    return lookup(
        docs_df, spool(ambiguous_ids_df, "ids"), ["doc_id"], spread_by="text"
    ).withColumn("row", key.cast("long"))


def get_consistent_labels(labels_df: DataFrame, label_col: str) -> DataFrame:
    """Return `doc_id` and a boolean `label` for each ID whose 0/1 values in `label_col` all agree."""
    valid_df = (
        labels_df.select("doc_id", col(label_col).cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .dropna()
    )
    label_range_df = valid_df.groupBy("doc_id").agg(
        F.min("label").alias("low"), F.max("label").alias("high")
    )
    return label_range_df.filter("low = high").selectExpr("doc_id", "low = 1 AS label")
