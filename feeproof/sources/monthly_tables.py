"""Catalog tables of operations, partitioned by month so that a correction rewrites only the affected partitions."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from feeproof.functions.calendar import MONTH
from feeproof.operators.joins import fits_broadcast
from feeproof.operators.key_sets import KeySet
from feeproof.sources.catalog import (
    DYNAMIC_OVERWRITE_OPTIONS,
    validate_identifier,
    prepare_table,
)
from feeproof.sources.scratch import COMPACT_CODEC, spool

LAYOUT = f"{DYNAMIC_OVERWRITE_OPTIONS} PARTITIONED BY (month)"
# Spark's partition value for rows with a null date.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
# A task that writes more partitions than this falls back to sorting its remaining rows.
MAX_CONCURRENT_WRITERS = 36
# One session entry per in-progress write for which MAX_WRITERS_KEY was enabled.
_active_write_sessions: list[SparkSession] = []
_active_write_sessions_lock = Lock()


def replace_monthly_table(rows: DataFrame, name: str) -> None:
    """Overwrite the whole table with `rows`, adding a `month` partition column derived from the operation date.

    The write needs no shuffle. New files are staged and replace the old ones only once all are written, so a failure
    during the write leaves the table unchanged.
    """
    spark = rows.sparkSession
    monthly_df = rows.withColumn("month", expr(MONTH))
    prepare_table(monthly_df, name, LAYOUT)
    _require_layout(spark, name)
    old_versions = get_month_versions(spark, name)
    _write_month_partitions(monthly_df, name)
    for month, _ in (
        old_versions.items() & get_month_versions(spark, name).items()
        if old_versions
        else ()
    ):
        _drop_month_partition(spark, name, month)


def get_month_versions(spark: SparkSession, name: str) -> dict[str, str]:
    """Return a hash of each month partition's file names, which changes whenever the partition is rewritten."""
    digests = defaultdict(hashlib.sha256)
    for path in sorted(spark.table(name).inputFiles()):
        *_, partition_dir, file_name = path.split("/")
        digests[partition_dir.removeprefix("month=")].update(file_name.encode())
    return {month: digest.hexdigest() for month, digest in digests.items()}


def get_stored_months(spark: SparkSession, name: str) -> Column:
    """Return the table's months as an array literal, using only catalog metadata."""
    partitions = spark.sql(f"SHOW PARTITIONS {validate_identifier(name)}").collect()
    return lit([row.partition.removeprefix("month=") for row in partitions]).cast(
        "array<date>"
    )


def in_months(months: Iterable[date]) -> Column:
    """Build a filter on `months` that allows partition pruning."""
    return col("month").isin([expr(f"DATE '{month}'") for month in months])


def upsert_operations(updates_df: DataFrame, name: str) -> DataFrame:
    """Upsert operations, rewriting only the month partitions that change.

    `updates_df` has the table's columns plus `before`, a struct of the existing row that is null for a new operation.
    Returns the rows of `updates_df` that are new or changed.
    """
    spark = updates_df.sparkSession
    _require_layout(spark, name)
    columns = [column for column in updates_df.columns if column != "before"]
    changes_df = spool(
        updates_df.filter(f"NOT (before <=> struct({', '.join(columns)}))"),
        "changes",
        COMPACT_CODEC,
    )
    month_pairs = (
        changes_df.selectExpr("trunc(before.operation_date, 'month')", MONTH)
        .distinct()
        .collect()
    )
    target_months = {new for _, new in month_pairs}
    source_only_months = {
        old for old, _ in month_pairs if old is not None
    } - target_months
    if not target_months:
        return changes_df

    merged_df = _merge_changes(
        spark.table(name).filter(in_months(target_months | source_only_months)),
        changes_df,
    )
    non_empty_months = (
        merged_df.filter(in_months(source_only_months))
        .select("month")
        .distinct()
        .collect()
        if source_only_months
        else []
    )
    _write_month_partitions(merged_df, name)
    # Dynamic partition overwrite skips partitions with no output rows, so drop the emptied ones explicitly.
    for month in source_only_months - {row.month for row in non_empty_months}:
        _drop_month_partition(spark, name, month)
    return changes_df


def _merge_changes(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    upserts_df = changes_df.drop("before").withColumn("month", expr(MONTH))
    if fits_broadcast(changes_df.select("operation_id")):
        # Rebalance a small change set by month so that each task does not write a small file to every partition.
        upserts_df = upserts_df.hint("rebalance", "month")
    # Inserts replace nothing, so only the ids of updates need to be looked up in the existing rows.
    updated_keys = KeySet(
        changes_df.select("before.operation_id").filter("operation_id IS NOT NULL")
    )
    # Unchanged rows are already partitioned by month and are rewritten without a shuffle.
    return updated_keys.drop(existing_df).unionByName(upserts_df)


def _write_month_partitions(rows: DataFrame, name: str) -> None:
    """Overwrite partitions with one open writer per month in each task, avoiding a sort by month and its spill."""
    with _enable_concurrent_writers(rows.sparkSession):
        rows.write.insertInto(name, overwrite=True)


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Enable MAX_WRITERS_KEY until the last overlapping write finishes, unless the session sets its own limit.

    A write planned with this setting has no sort step, and fails if the setting is reset before its tasks start.
    """
    with _active_write_sessions_lock:
        should_override = (
            spark in _active_write_sessions or spark.conf.get(MAX_WRITERS_KEY) == "0"
        )
        if should_override:
            spark.conf.set(MAX_WRITERS_KEY, MAX_CONCURRENT_WRITERS)
            _active_write_sessions.append(spark)
    try:
        yield
    finally:
        if should_override:
            with _active_write_sessions_lock:
                _active_write_sessions.remove(spark)
                if spark not in _active_write_sessions:
                    spark.conf.set(MAX_WRITERS_KEY, 0)


def _require_layout(spark: SparkSession, name: str) -> None:
    """Raise unless the table uses dynamic partition overwrite; without it, writing some months deletes the rest."""
    ddl = spark.sql(f"SHOW CREATE TABLE {validate_identifier(name)}").collect()[0][0]
    if "'partitionoverwritemode' = 'dynamic'" not in ddl.lower():
        raise ValueError(
            f"{name} was not created as a monthly table; it was left as it is"
        )


def _drop_month_partition(spark: SparkSession, name: str, month: date | str) -> None:
    spark.sql(f"ALTER TABLE {name} DROP PARTITION (month = '{month}')")
