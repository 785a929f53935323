"""Queries that build each ledger of a billing run, write it to Parquet and read it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feeproof.operators import ledgers
from feeproof.plans.dataset import Dataset
from feeproof.sources.parquet import publish
from feeproof.sources.scratch import new_scratch_path


def charge_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the charge ledger from the billing results."""
    dataset = Dataset(spark, data_dir)
    return publish(
        ledgers.charge_ledger(dataset.billing_results, dataset.operations),
        new_scratch_path(spark, "ledger"),
    )


def adjustment_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ledger of waivers, promotions and corrections, with sequential IDs."""
    dataset = Dataset(spark, data_dir)
    ledger = ledgers.adjustment_ledger(
        dataset.billing_results, dataset.operations, dataset.prices
    )
    return publish(ledger, new_scratch_path(spark, "ledger"))


def incident_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ledger of review outcomes, with sequential IDs."""
    dataset = Dataset(spark, data_dir)
    ledger = ledgers.incident_ledger(
        dataset.billing_results, dataset.operations, dataset.prices
    )
    return publish(ledger, new_scratch_path(spark, "ledger"))
