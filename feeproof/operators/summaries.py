"""Deviation summaries and the review queue, both derived from the control table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from feeproof.functions.classification import IS_DEVIATION
from feeproof.functions.measures import rollup_measures, measures
from feeproof.operators.ordering import (
    Descending,
    add_running_columns,
    sort_with_encoded_labels,
    to_sort_columns,
)
from feeproof.schemas import TARIFF_KEY

DEFAULT_TOP_N = 100

SUMMARY_ORDER = (Descending("total_potential_loss"), Descending("deviations"))
REVIEW_ORDER = (Descending("priority_amount"), "operation_id")
CONTROL_LABELS = (
    *TARIFF_KEY,
    "region",
    "operation_status",
    "tariff_rule_id",
    "control_status",
)


def summarize(control: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate the ten measures over all rows of each group. Null grouping values form their own group."""
    return control.groupBy(*by).agg(*measures())


def roll_up(summary: DataFrame, by: Sequence[str]) -> DataFrame:
    """Re-aggregate a summary to a coarser grain without rescanning the control table."""
    return summary.groupBy(*by).agg(*rollup_measures())


def summary_order(by: Sequence[str]) -> list[Column]:
    """Return the summary sort order: largest loss, then most deviations, then the grouping columns."""
    return to_sort_columns([*SUMMARY_ORDER, *by])


def ranked_summary(control: DataFrame, by: Sequence[str]) -> DataFrame:
    """Summarize groups and rank them in `position`, worst first. Scales to high-cardinality keys such as customer."""
    return add_running_columns(summarize(control, by), [*SUMMARY_ORDER, *by])


def review_order() -> list[Column]:
    """Return the review sort order: highest priority amount first, with ties broken by operation ID."""
    return to_sort_columns(REVIEW_ORDER)


def sort_for_review(control: DataFrame) -> DataFrame:
    """Sort a materialized control table in review order."""
    return sort_with_encoded_labels(control, REVIEW_ORDER, CONTROL_LABELS)


def deviations(control: DataFrame) -> DataFrame:
    """Filter to undercharges, overcharges and operations without a tariff rule."""
    return control.filter(IS_DEVIATION)


def top_cases(control: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top `n` deviations by priority amount. Each task keeps a local top `n`, avoiding a global sort."""
    if n < 0:
        raise ValueError(f"The number of cases must be zero or more, not {n}")
    return deviations(control).orderBy(*review_order()).limit(n)


def build_review_queue(control: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return `top_cases` with a `position` rank. The unpartitioned window processes at most `n` rows."""
    position_sql = "bigint(row_number() OVER (ORDER BY priority_amount DESC, operation_id)) AS position"
    return top_cases(control, n).selectExpr("*", position_sql)


def priority_ranking(control: DataFrame) -> DataFrame:
    """Rank all control rows in review order and add a running total of the priority amount."""
    priorities = control.select("operation_id", "control_status", "priority_amount")
    return add_running_columns(
        priorities, REVIEW_ORDER, running={"running_amount": "priority_amount"}
    )
