"""Skew-resistant row numbers, running totals and lag values.

A plain window function sends each group to a single task, or the whole table if there are no partition keys. These
operators return the same results without that bottleneck.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    broadcast,
    col,
    concat,
    desc,
    expr,
    format_string,
    from_json,
    get,
    lag,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from feeproof.operators.joins import (
    fits_broadcast,
    null_safe_join,
    row_size_sql,
    get_shuffle_partitions,
)
from feeproof.sources.scratch import checkpoint, spool

Order = Sequence[Column | str]

SAMPLES_PER_SLICE = 100
# Target input size per sort task.
SORT_BYTES = 64 * 2**20
EXACT_JSON = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


class Descending(str):
    """A column name marked for descending sort order, with nulls last."""


def to_sort_columns(order_by: Sequence[str]) -> list[Column]:
    """Convert column names to Spark sort expressions, ascending unless marked `Descending`."""
    return [
        desc(str(name)) if isinstance(name, Descending) else asc(name)
        for name in order_by
    ]


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row per key. Each task deduplicates before the shuffle, so hot keys do not cause skew."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def estimate_sort_partitions(spark: SparkSession, size: int) -> int:
    """Estimate the number of partitions needed to sort `size` bytes, as measured by `row_size_sql`.

    Spark would use the much smaller shuffle size, producing partitions too large to sort without spilling.
    """
    return max(get_shuffle_partitions(spark), math.ceil(size / SORT_BYTES))


def sort_with_encoded_labels(
    df: DataFrame, order_by: Sequence[str], labels: Sequence[str]
) -> DataFrame:
    """Sort a materialized DataFrame for writing, dictionary-encoding `labels` as one integer during the shuffle.

    `labels` are columns outside `order_by` with low combined cardinality. Encoding is skipped if the dictionary is
    too large to broadcast or the input is small.
    """
    sort_cols = to_sort_columns(order_by)
    if fits_broadcast(df.select(*map(str, order_by))):
        return df.orderBy(sort_cols)
    label_sizes = df.groupBy(*labels).agg(expr(f"sum({row_size_sql(df)}) AS _bytes"))
    label_stats = checkpoint(
        label_sizes.withColumn("_code", monotonically_increasing_id())
    )
    codes = label_stats.drop("_bytes")
    num_partitions = estimate_sort_partitions(
        df.sparkSession, label_stats.agg(F.sum("_bytes")).first()[0]
    )
    if not fits_broadcast(codes):
        return df.repartitionByRange(num_partitions, *sort_cols).sortWithinPartitions(
            sort_cols
        )
    encoded = (
        null_safe_join(df, broadcast(codes), labels)
        .drop(*labels)
        .repartitionByRange(num_partitions, *sort_cols)
    )
    # Sort after decoding: a broadcast join preserves range partitioning, but Spark would optimize away an earlier sort.
    return (
        encoded.join(broadcast(codes), "_code")
        .select(*df.columns)
        .sortWithinPartitions(sort_cols)
    )


def add_running_columns(
    df: DataFrame,
    order_by: Sequence[str],
    *,
    by: Sequence[str] = (),
    running: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add `position`, the 1-based row number within each `by` group. `order_by` must produce no ties.

    `running` maps new running total columns to their non-null source columns.
    `previous` maps new lag columns to their source columns; they are null on the first row of each group.

    The data is split into equal-sized range partitions, so a large group spans many of them. Windows are evaluated
    per partition, then adjusted with the carry-over from earlier partitions. `df` is computed once and shuffled once.
    """
    sums = {"position": None, **(running or {})}
    previous = previous or {}

    num_partitions = get_shuffle_partitions(df.sparkSession)
    keys = [*by, *order_by]
    materialized = spool(df, "scan")
    bounds = _sample_range_bounds(
        materialized.select(*map(str, keys)), keys, num_partitions
    )
    partitioned = materialized.withColumn(
        "_slice", _range_partition_index(bounds, keys, num_partitions)
    )

    group_window = Window.partitionBy("_slice", *by).orderBy(*to_sort_columns(order_by))
    running_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    windowed = partitioned.repartitionById(num_partitions, col("_slice")).withColumns(
        {
            "position": F.row_number().over(group_window).cast("long"),
            **{
                name: F.sum(column).over(running_window)
                for name, column in sums.items()
                if column
            },
            **{
                name: lag(column).over(group_window)
                for name, column in previous.items()
            },
        }
    )

    # Only the group at a partition's upper bound continues into the next partition. That leaves one row per
    # partition, which limits the size of both the window below and the broadcast.
    bound = get(bounds, col("_slice"))
    tail_rows = partitioned.filter(
        reduce(
            and_, (col(name).eqNullSafe(bound[name]) for name in by), bound.isNotNull()
        )
    )
    totals = tail_rows.groupBy("_slice", *by).agg(
        *(expr(f"sum({src or 1}) AS {name}") for name, src in sums.items())
    )
    if previous:
        reverse_order = [
            str(name) if isinstance(name, Descending) else Descending(name)
            for name in order_by
        ]
        last = first_per_key(tail_rows, ["_slice"], to_sort_columns(reverse_order))
        totals = totals.join(
            last.selectExpr(
                "_slice", *(f"{src} AS {name}" for name, src in previous.items())
            ),
            "_slice",
        )
    carryover_window = (
        f"({'PARTITION BY ' + ', '.join(by) if by else ''} ORDER BY _slice)"
    )
    carryover = totals.selectExpr(
        *by,
        "_slice + 1 AS _slice",
        *(f"sum({name}) OVER {carryover_window} AS _carried_{name}" for name in sums),
        *(f"{name} AS _carried_{name}" for name in previous),
    )

    dtypes = dict(windowed.dtypes)
    return null_safe_join(
        windowed, broadcast(carryover), ["_slice", *by], "left"
    ).selectExpr(
        *(f"`{column}`" for column in df.columns),
        *(
            f"CAST({name} + coalesce(_carried_{name}, 0) AS {dtypes[name]}) AS {name}"
            for name in sums
        ),
        *(f"IF(position = 1, _carried_{name}, {name}) AS {name}" for name in previous),
    )


def with_serial_ids(
    df: DataFrame, order_by: Sequence[str], name: str, prefix: str, digits: int
) -> DataFrame:
    """Prepend a column of consecutive IDs such as ADJ_0000001. Numbers longer than `digits` are not truncated."""
    serial_id = concat(lit(prefix), format_string(f"%0{digits}d", "position"))
    return add_running_columns(df, order_by).select(serial_id.alias(name), *df.columns)


def _sample_range_bounds(
    df: DataFrame, order_by: Sequence[str], num_partitions: int
) -> Column:
    """Return a sorted, constant array of partition lower bounds, estimated from a sample of bounded size."""
    fraction = min(SAMPLES_PER_SLICE * num_partitions / max(df.count(), 1), 1.0)
    sample = (
        df.sample(fraction, seed=0)
        .repartition(1)
        .sortWithinPartitions(*to_sort_columns(order_by))
    )
    rows = [
        row_json
        for (row_json,) in sample.select(to_json(struct("*"), EXACT_JSON)).collect()
    ]
    bounds = dict.fromkeys(
        rows[len(rows) * i // num_partitions] for i in range(1, num_partitions) if rows
    )
    return from_json(lit(f"[{','.join(bounds)}]"), ArrayType(df.schema), EXACT_JSON)


def _range_partition_index(
    bounds: Column, order_by: Sequence[str], num_partitions: int
) -> Column:
    """Return a row's partition index: the number of bounds at or before it, found by binary search."""

    def search_step(index: Column, step: Column) -> Column:
        bound = get(bounds, index + step - 1)
        # Structs compare field by field, nulls first. Swap the operands for descending columns.
        pairs = [
            (bound[str(key)], col(str(key)))[
                :: -1 if isinstance(key, Descending) else 1
            ]
            for key in order_by
        ]
        left, right = (
            struct(*(value.alias(f"key{n}") for n, value in enumerate(side)))
            for side in zip(*pairs)
        )
        return when(bound.isNotNull() & (left <= right), index + step).otherwise(index)

    steps = [
        2**power for power in reversed(range(max(num_partitions - 1, 1).bit_length()))
    ]
    return aggregate(lit(steps), lit(0), search_step)
