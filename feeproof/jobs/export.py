"""Export the six raw tables as CSV files compatible with the strict load, along with a dataset summary."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StringType, StructType

from feeproof.jobs.concurrency import run_concurrently
from feeproof.operators.stacking import union_with_label
from feeproof.schemas import INCIDENTS, RAW_TABLES, Table
from feeproof.sources.csv_files import csv_path, read_typed, write_csv

SUMMARY_NAME = "dataset_summary"
SUMMARY_SCHEMA = StructType().add("metric", StringType()).add("value", DoubleType())


def dataset_summary(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Compute eight metrics: each table's row count, the confirmed issue rate, and the total confirmed loss."""
    metrics = {
        **{table.name: (table, "count(*)") for table in RAW_TABLES},
        "confirmed_issue_rate": (INCIDENTS, "avg(real_issue)"),
        "confirmed_loss_total": (INCIDENTS, "sum(confirmed_loss)"),
    }
    metric_dfs = {
        metric: tables[table].selectExpr(f"double(coalesce({aggregate}, 0)) AS value")
        for metric, (table, aggregate) in metrics.items()
    }
    return union_with_label(metric_dfs, "metric")


def export_dataset(
    spark: SparkSession, tables: Mapping[Table, DataFrame], output_dir: str
) -> None:
    """Write the six raw tables and their summary to `output_dir`, overwriting any previous export."""
    outputs = {table.name: tables[table] for table in RAW_TABLES}
    export_csv(
        spark,
        {**outputs, SUMMARY_NAME: dataset_summary(tables).coalesce(1)},
        output_dir,
    )


def export_csv(
    spark: SparkSession,
    outputs: Mapping[str, DataFrame],
    output_dir: str,
    compression: str | None = None,
) -> None:
    """Write each DataFrame as `<name>.csv`. Part files are uncompressed unless `compression` specifies a codec."""
    write = partial(write_csv, compression=compression)
    run_concurrently(
        spark,
        (
            partial(write, df, csv_path(output_dir, name))
            for name, df in outputs.items()
        ),
    )


def read_summary(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the dataset summary of an export."""
    return read_typed(spark, csv_path(output_dir, SUMMARY_NAME), SUMMARY_SCHEMA)
