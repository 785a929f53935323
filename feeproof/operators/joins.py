"""Joins between a large fact table and a lookup table whose size is not known in advance."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import StringType

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 64 * 2**20

# Bounds on the number of values returned by the frequent-items sketch.
MIN_HOT_KEYS = 200
MAX_HOT_KEYS = 100_000
MAX_SALTS = 2048


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def row_size_sql(df: DataFrame) -> str:
    """Build a SQL expression that estimates the in-memory size of a flat row, in bytes."""
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return " + ".join(
        [
            str(16 * len(df.schema)),
            *(f"coalesce(octet_length(`{name}`), 0L)" for name in string_columns),
        ]
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether `df` is within the broadcast row and size limits. The scan stops once it exceeds the row limit."""
    limited = df.coalesce(1).limit(MAX_BROADCAST_ROWS + 1)
    row_count, size_bytes = limited.selectExpr(
        "count(*)", f"coalesce(sum({row_size_sql(df)}), 0)"
    ).first()
    return row_count <= MAX_BROADCAST_ROWS and size_bytes <= MAX_BROADCAST_BYTES


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | str | None = None,
) -> DataFrame:
    """Join on null-safe equality of `keys` and the optional `where` condition, keeping the left key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    if where is not None:
        condition &= expr(where) if isinstance(where, str) else where
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def lookup(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | str | None = None,
    spread_by: str = "operation_id",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Run a `null_safe_join` for facts whose join keys may be skewed. `how` is left, inner, left_semi or left_anti.

    Broadcasts `table` if it is small enough, which avoids shuffling the facts. Otherwise falls back to `salted_join`.
    """
    if fits_broadcast(table):
        return null_safe_join(facts, broadcast(table), keys, how, where)
    return salted_join(facts, table, keys, how, where, spread_by, keys_from)


def salted_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | str | None = None,
    spread_by: str = "operation_id",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Run a `null_safe_join` that salts hot keys with a hash of `spread_by` to distribute their rows across tasks.

    Only the lookup rows for hot keys are replicated. Detecting hot keys requires a scan of the facts' join keys. If
    `facts` is expensive to compute, pass the stored table its keys come from as `keys_from`.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    hot_keys = _hot_values(facts if keys_from is None else keys_from, key_hash)
    if not hot_keys:
        return null_safe_join(facts, table, keys, how, where)

    max_salts = min(4 * get_shuffle_partitions(facts.sparkSession), MAX_SALTS)
    # Salt counts are proportional to each key's row share, rounded up to a power of two to keep the expression short.
    keys_by_salt_count = defaultdict(list)
    for value, share in hot_keys.items():
        keys_by_salt_count[
            min(max_salts, 2 ** math.ceil(share * max_salts).bit_length())
        ].append(f"{value}L")
    cases = " ".join(
        f"WHEN {key_hash} IN ({', '.join(values)}) THEN {n}"
        for n, values in keys_by_salt_count.items()
    )
    salt_count_expr = f"CASE {cases} ELSE 1 END"
    salted_facts = facts.selectExpr(
        "*", f"int(pmod(xxhash64({spread_by}), {salt_count_expr})) AS _salt"
    )
    replicated_table = table.selectExpr(
        "*", f"explode(sequence(0, {salt_count_expr} - 1)) AS _salt"
    )
    return null_safe_join(
        salted_facts, replicated_table, [*keys, "_salt"], how, where
    ).drop("_salt")


def _hot_values(df: DataFrame, expression: str) -> dict[int, float]:
    """Estimate the row share of each value exceeding half a shuffle partition, using a frequent-items sketch."""
    num_half_partitions = 2 * get_shuffle_partitions(df.sparkSession)
    top_k = min(max(num_half_partitions, MIN_HOT_KEYS), MAX_HOT_KEYS)
    row_count, frequent_items = df.selectExpr(
        "count(*)", f"approx_top_k({expression}, {top_k}, {10 * top_k})"
    ).first()
    return {
        value: count / row_count
        for value, count in frequent_items
        if count > max(1, row_count / num_half_partitions)
    }
