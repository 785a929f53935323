"""Replay runs of the streaming jobs. Each processes the feeds in several batches, restarting the job between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feeproof.plans.dataset import Dataset
from feeproof.sources.scratch import new_scratch_path
from feeproof.streaming.control import LiveControl, LiveDailySummary, LiveTopCases
from feeproof.streaming.ingest import ChargesUpsert, PricedOperations
from feeproof.streaming.job import StreamJob, StreamSettings
from feeproof.streaming.monitors import FeedHealth, OverdueCharges, ZeroFeeBursts
from feeproof.streaming.replay import replay

LINES_PER_STATE_PARTITION = 5_000_000


def stream_priced_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each accepted operation record on arrival and write it exactly once."""
    dataset = Dataset(spark, data_dir)
    return _replay_job(dataset, PricedOperations, dataset.prices)


def stream_charges_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new, late-arriving and corrected charges into the stored charges."""
    dataset = Dataset(spark, data_dir)
    return _replay_job(dataset, ChargesUpsert, dataset.charges)


def stream_control_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the control status of each operation in the feed as charges and corrections arrive."""
    dataset = Dataset(spark, data_dir)
    return _replay_job(dataset, LiveControl, dataset.prices).select(
        "operation_id",
        "tariff_rule_id",
        "expected_fee",
        "actual_fee",
        "fee_diff",
        "control_status",
        "has_charge",
    )


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a summary by day and product, with corrections superseding earlier records."""
    dataset = Dataset(spark, data_dir)
    return _replay_job(dataset, LiveDailySummary, dataset.prices)


def stream_top_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a review queue of the 100 largest deviations."""
    dataset = Dataset(spark, data_dir)
    return _replay_job(dataset, LiveTopCases, dataset.prices)


def stream_overdue_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for posted operations that were not charged within 48 hours."""
    dataset = Dataset(spark, data_dir)
    return _replay_job(dataset, OverdueCharges, dataset.charges)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid and backdated operation feed records over sliding 24-hour windows."""
    return _replay_job(Dataset(spark, data_dir), FeedHealth)


def stream_zero_fee_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of zero fees charged under non-free rules, an early sign of a billing outage."""
    dataset = Dataset(spark, data_dir)
    return _replay_job(dataset, ZeroFeeBursts, dataset.rules)


def _replay_job(
    dataset: Dataset, job_class: type[StreamJob], *job_args: object
) -> DataFrame:
    spark = dataset.spark
    feed_dfs = dataset.read_all(job_class.feeds)
    # Each state partition adds overhead to every batch, so use one per core unless the feed volume requires more.
    required_partitions = (
        sum(df.count() for df in feed_dfs.values()) // LINES_PER_STATE_PARTITION
    )
    num_partitions = max(spark.sparkContext.defaultParallelism, required_partitions)
    settings = StreamSettings(
        new_scratch_path(spark, "deliveries"),
        new_scratch_path(spark, "stream"),
        state_partitions=num_partitions,
    )
    return replay(job_class(spark, settings, *job_args), feed_dfs)
