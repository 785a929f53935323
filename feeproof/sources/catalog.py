"""Helpers for managing namespaces and Parquet tables in the Spark catalog."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DecimalType, StructField, StructType

from feeproof.operators.key_sets import reduce_duplicates
from feeproof.sources.scratch import COMPACT_CODEC, new_scratch_path

RAW = "raw"
MART = "mart"

GENERATION_PROPERTY = "feeproof.generation"
COMPRESSION_OPTIONS = f"OPTIONS (compression '{COMPACT_CODEC}')"
# Dynamic partition overwrite replaces only the partitions being written, and only after all of them are written.
DYNAMIC_OVERWRITE_OPTIONS = (
    f"OPTIONS (compression '{COMPACT_CODEC}', partitionOverwriteMode 'dynamic')"
)

STATISTICS_SCHEMA = pa.schema(
    {
        "table_name": pa.string(),
        "column_name": pa.string(),
        "row_count": pa.int64(),
        "null_count": pa.int64(),
        "distinct_estimate": pa.int64(),
        "min_value": pa.string(),
        "max_value": pa.string(),
    }
)


def validate_identifier(name: str) -> str:
    """Return `name` after checking that it is a plain, optionally qualified identifier safe to interpolate into SQL."""
    if not re.fullmatch(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*){0,2}", name, re.ASCII):
        raise ValueError(f"{name!r} is not an identifier")
    return name


def create_namespace(spark: SparkSession, name: str) -> None:
    """Create a namespace if it does not exist."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {validate_identifier(name)}")


def create_scratch_namespace(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named namespace in the shared scratch directory and return its name."""
    name = validate_identifier(f"{prefix}_{uuid.uuid4().hex}")
    location = new_scratch_path(spark, prefix).replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE NAMESPACE {name} LOCATION '{location}'")
    return name


def create_table(
    spark: SparkSession, name: str, schema: StructType, layout: str = ""
) -> None:
    """Create a table if it does not exist. Jobs overwrite rather than drop tables to preserve grants and views."""
    columns_ddl = ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {validate_identifier(name)} ({columns_ddl}) USING parquet {layout or COMPRESSION_OPTIONS}"
    )


def prepare_table(df: DataFrame, name: str, layout: str = "") -> None:
    """Create the target table if it does not exist and validate that its schema matches `df`."""
    create_table(df.sparkSession, name, df.schema, layout)
    if df.sparkSession.table(name).dtypes != df.dtypes:
        raise ValueError(
            f"{name} exists with other columns than {df.schema.simpleString()}; it was left as it is"
        )


def bucketed_layout(num_buckets: int) -> str:
    """Return the DDL to bucket by `operation_id`. Tables with equal bucket counts join on it without a shuffle."""
    return f"{COMPRESSION_OPTIONS} CLUSTERED BY (operation_id) SORTED BY (operation_id) INTO {int(num_buckets)} BUCKETS"


def replace_table(df: DataFrame, name: str) -> None:
    """Overwrite a table's contents with `df`."""
    prepare_table(df, name)
    num_buckets = _describe_table(df.sparkSession, name).get("Num Buckets")
    # Repartition by the bucket key; otherwise every task would write a file for every bucket.
    (
        df.repartition(int(num_buckets), "operation_id") if num_buckets else df
    ).write.insertInto(name, overwrite=True)


def append_new(
    df: DataFrame,
    name: str,
    keys: Sequence[str],
    key_source_df: DataFrame | None = None,
) -> None:
    """Deduplicate `df` and append the rows whose `keys` are not yet in the table. The keys must be numeric.

    Only existing rows within the incoming key range are compared; Parquet predicate pushdown skips the rest.
    Duplicate candidates are found by the last key, which should have the highest cardinality. If `df` is
    expensive to compute, pass the stored table it was selected from as `key_source_df`.
    """
    prepare_table(df, name)
    existing_df = df.sparkSession.table(name)
    source_df = df if key_source_df is None else key_source_df
    new_df = reduce_duplicates(
        df, keys[-1], lambda duplicates_df: duplicates_df.distinct(), source_df
    )
    if existing_df.inputFiles():
        key_ranges = source_df.selectExpr(
            *(f"array(min({key}), max({key}))" for key in keys)
        ).first()
        for key, (min_value, max_value) in zip(keys, key_ranges):
            existing_df = existing_df.filter(
                col(key).between(lit(min_value), lit(max_value))
            )
        if not existing_df.isEmpty():
            new_df = new_df.join(existing_df, list(keys), "left_anti")
    new_df.selectExpr(*df.columns).write.insertInto(name)


def archive_table(spark: SparkSession, name: str) -> None:
    """Rename a table with a timestamp suffix, if it exists, so that it can be recreated under its original name."""
    if spark.catalog.tableExists(validate_identifier(name)):
        spark.sql(
            f"ALTER TABLE {name} RENAME TO {name}_until_{datetime.now(UTC):%Y%m%d_%H%M%S_%f}"
        )


def generation(spark: SparkSession, name: str) -> int:
    """Return the generation number of the full load that populated a table, or 0 if there is none."""
    if not spark.catalog.tableExists(validate_identifier(name)):
        return 0
    return int(
        dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(
            GENERATION_PROPERTY, 0
        )
    )


def set_generation(spark: SparkSession, name: str, number: int) -> None:
    """Store the generation number of the full load that populated a table as a table property."""
    spark.sql(
        f"ALTER TABLE {validate_identifier(name)} SET TBLPROPERTIES ('{GENERATION_PROPERTY}' = '{int(number)}')"
    )


def refresh_statistics(spark: SparkSession, name: str) -> None:
    """Compute table and column statistics and store them in the catalog for the optimizer."""
    spark.sql(
        f"ANALYZE TABLE {validate_identifier(name)} COMPUTE STATISTICS FOR ALL COLUMNS"
    )


def read_statistics(spark: SparkSession, name: str) -> DataFrame:
    """Return a table's catalog statistics, one row per column, without scanning its data."""
    row_count_match = re.search(
        r"(\d+) rows", _describe_table(spark, name).get("Statistics", "")
    )
    if row_count_match is None:
        raise LookupError(f"{name} has no statistics; refresh them first")
    table_stats = {
        "table_name": name.rpartition(".")[2],
        "row_count": int(row_count_match[1]),
    }
    rows = [
        table_stats | _get_column_statistics(spark, name, field)
        for field in spark.table(name).schema
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, STATISTICS_SCHEMA))


def _describe_table(spark: SparkSession, name: str) -> dict[str, str]:
    return {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE EXTENDED {validate_identifier(name)}").collect()
    }


def _get_column_statistics(
    spark: SparkSession, name: str, field: StructField
) -> dict[str, object]:
    column_stats = dict(spark.sql(f"DESCRIBE EXTENDED {name} `{field.name}`").collect())

    def format_bound(value: str) -> str | None:
        if value == "NULL":
            return None
        return (
            f"{Decimal(value):.{field.dataType.scale}f}"
            if isinstance(field.dataType, DecimalType)
            else value
        )

    return {
        "column_name": field.name,
        "null_count": int(column_stats["num_nulls"]),
        "distinct_estimate": int(column_stats["distinct_count"]),
        "min_value": format_bound(column_stats["min"]),
        "max_value": format_bound(column_stats["max"]),
    }
