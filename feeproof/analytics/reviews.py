"""Analyses of manual deviation reviews: outcomes, backlog, latency and work queues."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, desc, expr

from feeproof.analytics.adjustments import IS_APPROVED
from feeproof.functions.classification import IS_DEVIATION
from feeproof.functions.measures import cast_money_total, total
from feeproof.functions.statistics import histogram_quantile
from feeproof.operators.joins import null_safe_join, lookup
from feeproof.operators.ordering import first_per_key
from feeproof.operators.series import fill_gaps
from feeproof.operators.summaries import deviations
from feeproof.sources.scratch import checkpoint


def get_latest_reviews(incidents: DataFrame) -> DataFrame:
    """Return the latest review of each reviewed operation, which supersedes earlier ones."""
    latest_reviews = first_per_key(
        incidents, ["operation_id"], [desc("review_date"), desc("case_id")]
    )
    return latest_reviews.selectExpr(
        "operation_id", "real_issue = 1 AS is_real", "issue_type", "confirmed_loss"
    )


def calculate_review_agreement(control: DataFrame, incidents: DataFrame) -> DataFrame:
    """Compute each product's confusion matrix, precision and recall of flagged deviations against review outcomes."""
    confusion_matrix = (
        control.join(get_latest_reviews(incidents), "operation_id", "left")
        .groupBy("product_type")
        .agg(
            expr(f"count_if({IS_DEVIATION} AND is_real) AS true_alarms"),
            expr(f"count_if({IS_DEVIATION} AND NOT is_real) AS false_alarms"),
            expr(f"count_if(NOT ({IS_DEVIATION}) AND is_real) AS missed"),
            expr(f"count_if(NOT ({IS_DEVIATION}) AND NOT is_real) AS cleared"),
            expr(f"count_if({IS_DEVIATION} AND is_real IS NULL) AS unreviewed"),
            total("confirmed_loss", where="is_real").alias("confirmed_loss"),
        )
    )
    return confusion_matrix.selectExpr(
        "* EXCEPT (confirmed_loss)",
        "try_divide(true_alarms, true_alarms + false_alarms) AS alarm_precision",
        "try_divide(true_alarms, true_alarms + missed) AS alarm_recall",
        "confirmed_loss",
    )


def find_overturned_reviews(incidents: DataFrame) -> DataFrame:
    """Find operations whose first and latest reviews disagree on whether the issue is real or on its type."""
    review_struct = "struct(review_date, case_id, real_issue = 1 AS is_real, issue_type, confirmed_loss)"
    return (
        incidents.groupBy("operation_id")
        .agg(
            expr("count(*) AS reviews"),
            expr(f"min({review_struct}) AS first"),
            expr(f"max({review_struct}) AS last"),
        )
        .filter("first.is_real != last.is_real OR first.issue_type != last.issue_type")
        .select(
            "operation_id",
            "reviews",
            expr("first.case_id AS first_case_id"),
            expr("first.issue_type AS first_issue_type"),
            expr("last.case_id AS last_case_id"),
            expr("last.issue_type AS last_issue_type"),
            expr("datediff(last.review_date, first.review_date) AS days_between"),
            cast_money_total("last.confirmed_loss - first.confirmed_loss").alias(
                "loss_change"
            ),
        )
    )


def calculate_review_backlog(
    control: DataFrame, incidents: DataFrame, overdue_after_days: int = 30
) -> DataFrame:
    """Calculate the backlog of deviations awaiting their first review, per product and day.

    Each case emits at most three events (opened, overdue, closed), and the backlog is their running sum. This avoids
    exploding a case into one row per day it is open.
    """
    reviews = incidents.select("operation_id", "review_date").distinct()
    cases = (
        deviations(control)
        .join(reviews, "operation_id", "left")
        .groupBy("operation_id", "product_type", "operation_date", "priority_amount")
        .agg(
            expr(
                "min(review_date) FILTER (WHERE review_date >= operation_date) AS closed_on"
            )
        )
        .withColumn("due_on", date_add("operation_date", overdue_after_days + 1))
    )
    events = cases.selectExpr(
        "product_type",
        """stack(3,
               operation_date,                        1, 0,  priority_amount, 0,
               IF(closed_on <= due_on, NULL, due_on), 0, 0,  NULL,            1,
               closed_on,                             0, 1, -priority_amount, IF(closed_on > due_on, -1, 0)
           ) AS (day, opened, closed, amount, overdue)""",
    )
    daily_deltas = (
        events.filter("day IS NOT NULL")
        .groupBy("product_type", "day")
        .agg(
            *(
                F.sum(metric).alias(metric)
                for metric in ("opened", "closed", "amount", "overdue")
            )
        )
    )
    running_window = "OVER (PARTITION BY product_type ORDER BY day)"
    return (
        fill_gaps(daily_deltas, ["product_type"], "day", "DAY")
        .select(
            "product_type",
            "day",
            "opened",
            "closed",
            expr(f"sum(opened - closed) {running_window} AS open_cases"),
            cast_money_total(f"sum(amount) {running_window}").alias("open_amount"),
            expr(f"sum(overdue) {running_window} AS overdue_cases"),
            expr(
                "max(IF(opened + closed > 0, day, NULL)) OVER (PARTITION BY product_type) AS last_day"
            ),
        )
        .filter("day <= last_day")
        .drop("last_day")
    )


def calculate_review_latency(incidents: DataFrame, operations: DataFrame) -> DataFrame:
    """Calculate exact percentiles of operation-to-review latency from a histogram of whole days.

    Reviews dated before their operation are counted as `backdated` and excluded from the other statistics.
    """
    partition_keys = "product_type, issue_type"
    latency_expr = "IF(review_date >= operation_date, datediff(review_date, operation_date), NULL) AS days"
    # Pre-aggregate so that an operation with very many reviews does not skew the join.
    review_counts = incidents.groupBy(
        "operation_id", "issue_type", "review_date"
    ).count()
    histogram = (
        review_counts.join(operations, "operation_id")
        .groupBy("product_type", "issue_type", expr(latency_expr))
        .agg(expr("sum(count) AS count"))
        .selectExpr("*", "IF(days IS NULL, 0, count) AS n")
        .selectExpr(
            "*",
            f"sum(n) OVER (PARTITION BY {partition_keys} ORDER BY days) AS up_to",
            f"sum(n) OVER (PARTITION BY {partition_keys}) AS size",
        )
    )
    return histogram.groupBy("product_type", "issue_type").agg(
        expr("sum(count - n) AS backdated"),
        expr("sum(n) AS reviews"),
        histogram_quantile("days", Fraction(1, 2), running="up_to", size="size").alias(
            "median_days"
        ),
        histogram_quantile("days", Fraction(9, 10), running="up_to", size="size").alias(
            "p90_days"
        ),
        expr("max(days) AS max_days"),
        expr("try_divide(sum(days * n), sum(n)) AS mean_days"),
    )


def build_branch_review_queues(
    control: DataFrame, adjustments: DataFrame, incidents: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return each branch's `top_n` largest unreviewed, unapproved deviations and its total count of such cases."""
    handled_ids = (
        incidents.select("operation_id")
        .union(adjustments.filter(IS_APPROVED).select("operation_id"))
        .distinct()
    )
    cases = checkpoint(
        deviations(control)
        .join(handled_ids, "operation_id", "left_anti")
        .select("branch_id", "operation_id", "control_status", "priority_amount")
    )
    # The rank filter lets each task keep only its local top N rows per branch before the shuffle.
    queues = cases.selectExpr(
        "branch_id",
        "row_number() OVER (PARTITION BY branch_id ORDER BY priority_amount DESC, operation_id) AS position",
        "* EXCEPT (branch_id)",
    ).filter(f"position <= {top_n}")
    return null_safe_join(
        queues,
        cases.groupBy("branch_id").agg(expr("count(*) AS branch_cases")),
        ["branch_id"],
    )


def case_files(
    matched: DataFrame,
    customers: DataFrame,
    adjustments: DataFrame,
    incidents: DataFrame,
) -> DataFrame:
    """Build one record per deviation in the `match_charges` output, with its adjustments and reviews in date order."""
    cases = checkpoint(
        deviations(matched).select(
            "operation_id",
            "customer_id",
            "control_status",
            "fee_diff",
            "applied_tariff_rule_id",
        )
    )
    # Semi-join first so that lists are collected only for operations that appear in the result.
    case_operation_ids = cases.select("operation_id")
    adjustment_history = (
        lookup(
            adjustments,
            case_operation_ids,
            ["operation_id"],
            "left_semi",
            spread_by="adjustment_id",
        )
        .groupBy("operation_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(adjustment_date, adjustment_id))).adjustment_id AS adjustment_ids"
            ),
            expr("sum(adjustment_amount) AS adjusted_total"),
        )
    )
    review_history = (
        lookup(
            incidents,
            case_operation_ids,
            ["operation_id"],
            "left_semi",
            spread_by="case_id",
        )
        .groupBy("operation_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(review_date, case_id))).case_id AS case_ids"
            ),
            expr(
                "max_by(resolution_status, struct(review_date, case_id)) AS resolution_status"
            ),
        )
    )
    return (
        lookup(cases, customers.select("customer_id", "risk_profile"), ["customer_id"])
        .join(adjustment_history, "operation_id", "left")
        .join(review_history, "operation_id", "left")
        .select(
            "operation_id",
            "control_status",
            "fee_diff",
            "risk_profile",
            "applied_tariff_rule_id",
            expr("coalesce(adjustment_ids, array()) AS adjustment_ids"),
            cast_money_total("adjusted_total").alias("adjusted_total"),
            expr("coalesce(case_ids, array()) AS case_ids"),
            "resolution_status",
        )
    )
