"""Queries that run the raw table load and export jobs against scratch locations."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from feeproof.jobs import export, load
from feeproof.jobs.concurrency import run_concurrently
from feeproof.operators.stacking import union_all, union_with_label
from feeproof.plans.dataset import Dataset
from feeproof.schemas import ADJUSTMENTS, FEEDS, OPERATIONS, RAW_TABLES
from feeproof.sources.catalog import read_statistics, create_scratch_namespace
from feeproof.sources.csv_files import csv_path, read_inferred, read_typed
from feeproof.sources.scratch import new_scratch_path


def inferred_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read operations from a CSV export using schema inference."""
    return read_inferred(
        spark, csv_path(Dataset(spark, data_dir).as_csv(OPERATIONS), OPERATIONS.name)
    )


def typed_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read adjustments, including free-text fields, from a CSV export using the declared schema."""
    csv_dir = Dataset(spark, data_dir).as_csv(ADJUSTMENTS)
    return read_typed(spark, csv_path(csv_dir, ADJUSTMENTS.name), ADJUSTMENTS.schema)


def filled_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the typed raw tables, load them directly from Parquet, and return their control totals."""
    raw_namespace = create_scratch_namespace(spark, "raw")
    load.create_raw_tables(
        spark, raw_namespace, create_scratch_namespace(spark, "mart")
    )
    load.store_tables(
        spark,
        Dataset(spark, data_dir).read_all(RAW_TABLES),
        raw_namespace,
        statistics=False,
    )
    return load.control_totals(spark, raw_namespace)


def raw_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the six raw tables from CSV twice to exercise a full refresh, and return their control totals."""
    input_dir = Dataset(spark, data_dir).as_csv(*RAW_TABLES)
    raw_namespace = create_scratch_namespace(spark, "raw")
    mart_namespace = create_scratch_namespace(spark, "mart")
    load.load_raw_tables(spark, input_dir, raw_namespace, mart_namespace)
    load.load_raw_tables(spark, input_dir, raw_namespace, mart_namespace)
    return load.control_totals(spark, raw_namespace)


def strict_load_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to overwrite three populated tables from the feeds; return validation results, outcome and row counts."""
    dataset = Dataset(spark, data_dir)
    raw_namespace = create_scratch_namespace(spark, "raw")
    seed_tables = partial(
        load.store_tables,
        spark,
        dataset.read_all(feed.table for feed in FEEDS),
        raw_namespace,
        statistics=False,
    )
    _, input_dir = run_concurrently(
        spark, [seed_tables, partial(dataset.as_csv, *FEEDS)]
    )
    try:
        validation_results, accepted = (
            load.load_feeds(spark, input_dir, raw_namespace),
            True,
        )
    except load.LoadRefused as exc:
        validation_results, accepted = exc.findings, False
    row_counts = {
        feed.name: spark.table(f"{raw_namespace}.{feed.table.name}").selectExpr(
            "count(*) AS rows_after"
        )
        for feed in FEEDS
    }
    return validation_results.withColumn("accepted", lit(accepted)).join(
        union_with_label(row_counts), "table_name"
    )


def table_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six raw tables and return the catalog statistics for their declared columns."""
    raw_namespace = create_scratch_namespace(spark, "raw")
    load.store_tables(
        spark, Dataset(spark, data_dir).read_all(RAW_TABLES), raw_namespace
    )
    stats_dfs = run_concurrently(
        spark,
        (
            partial(read_statistics, spark, f"{raw_namespace}.{table.name}")
            for table in RAW_TABLES
        ),
    )
    return union_all(
        df.filter(col("column_name").isin(table.columns))
        for table, df in zip(RAW_TABLES, stats_dfs)
    )


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the six raw tables, the confirmed issue rate and the total confirmed loss."""
    return export.dataset_summary(Dataset(spark, data_dir).read_all(RAW_TABLES))


def dataset_export_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the six raw tables to CSV and return the summary written alongside them."""
    output_dir = new_scratch_path(spark, "export")
    export.export_dataset(
        spark, Dataset(spark, data_dir).read_all(RAW_TABLES), output_dir
    )
    return export.read_summary(spark, output_dir)
