"""Data quality queries for the feeds and raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feeproof.jobs.intake import admit, quarantine_table
from feeproof.operators import feeds, quality
from feeproof.operators.stacking import union_with_label
from feeproof.plans.dataset import Dataset
from feeproof.schemas import (
    ADJUSTMENTS,
    CHARGE_FEED,
    CHARGES,
    FEEDS,
    OPERATION_FEED,
    OPERATIONS,
    RAW_TABLES,
    TARIFF_FEED,
    TARIFF_RULES,
)
from feeproof.sources.catalog import create_scratch_namespace
from feeproof.sources.csv_files import csv_path, read_text


def current_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the operation feed and return the latest record for each operation."""
    return feeds.get_latest_records(
        Dataset(spark, data_dir).read(OPERATION_FEED), OPERATION_FEED
    )


def current_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the charge feed and return the latest record for each operation."""
    return feeds.current_charges(Dataset(spark, data_dir).read(CHARGE_FEED))


def current_tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the tariff feed and return the latest record for each rule."""
    return feeds.get_current_tariffs(Dataset(spark, data_dir).read(TARIFF_FEED))


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the three feeds and return the quarantined lines with their invalid columns."""
    raw_namespace = create_scratch_namespace(spark, "raw")
    admit(spark, Dataset(spark, data_dir).read_all(FEEDS), raw_namespace)
    return union_with_label(
        {
            feed.name: spark.table(quarantine_table(raw_namespace, feed)).select(
                "line_id", "bad_columns"
            )
            for feed in FEEDS
        }
    )


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and missing primary keys in the three feeds."""
    dataset = Dataset(spark, data_dir)
    return union_with_label(
        {
            feed.name: quality.find_duplicate_keys(dataset.read(feed), feed)
            for feed in FEEDS
        }
    )


def not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each feed's required columns after parsing."""
    dataset = Dataset(spark, data_dir)
    return union_with_label(
        {
            feed.name: quality.count_nulls(
                feeds.parse_lines(dataset.read(feed), feed), feed.table
            )
            for feed in FEEDS
        }
    )


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key violations in the raw tables."""
    return quality.find_foreign_key_violations(
        Dataset(spark, data_dir).read_all(RAW_TABLES)
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of four tables from their CSV exports alone."""
    tables = (OPERATIONS, TARIFF_RULES, CHARGES, ADJUSTMENTS)
    csv_dir = Dataset(spark, data_dir).as_csv(*tables)
    return union_with_label(
        {
            table.name: quality.infer_column_types(
                read_text(spark, csv_path(csv_dir, table.name))
            )
            for table in tables
        }
    )
