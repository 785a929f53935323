"""Deviation patterns: dimensional subtotals, hotspots and clusters of related deviations."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from feeproof.functions.calendar import MONTH
from feeproof.functions.classification import IS_DEVIATION
from feeproof.functions.measures import rollup_measures, total
from feeproof.operators.components import connected_components
from feeproof.operators.joins import null_safe_join, lookup
from feeproof.operators.summaries import deviations, roll_up, summarize
from feeproof.sources.scratch import checkpoint, spool

CUBE_DIMENSIONS = ("product_type", "channel", "client_segment", "region")
SLICE_DIMENSIONS = ("operation_type", "channel", "client_segment", "branch_id", "month")


def cube(control: DataFrame) -> DataFrame:
    """Compute the ten measures and the exact distinct count of affected customers for all sixteen grouping sets.

    Rows are pre-aggregated, keeping the customer id only for deviations. The sixteen-fold expansion then runs over the
    finest-grain groups for the measures, and over customer ids alone for the distinct count.
    """
    with_affected = control.withColumn(
        "affected", expr(f"IF({IS_DEVIATION}, customer_id, NULL)")
    )
    cells = spool(summarize(with_affected, [*CUBE_DIMENSIONS, "affected"]), "cells")
    level = expr("int(grouping_id()) AS level")
    subtotals = (
        roll_up(cells, CUBE_DIMENSIONS)
        .cube(*CUBE_DIMENSIONS)
        .agg(level, *rollup_measures())
    )
    customer_counts = cells.cube(*CUBE_DIMENSIONS).agg(
        level, expr("count(DISTINCT affected) AS affected_customers")
    )
    return null_safe_join(
        subtotals, customer_counts, ["level", *CUBE_DIMENSIONS]
    ).selectExpr("level", "* EXCEPT (level)")


def find_hotspots(
    control: DataFrame,
    max_dimensions: int = 3,
    min_operations: int = 20,
    min_lift: int = 2,
) -> DataFrame:
    """Find slices with at least 0.1% of all operations and at least `min_lift` times the overall deviation rate."""
    cells = checkpoint(
        control.withColumn("month", expr(MONTH))
        .groupBy(*SLICE_DIMENSIONS)
        .agg(
            expr("count(*) AS operations"),
            expr("sum(is_deviation) AS deviations"),
            total("priority_amount", where=IS_DEVIATION).alias("at_stake"),
        )
    )
    grouping_sets = [
        subset
        for size in range(max_dimensions)
        for subset in combinations(SLICE_DIMENSIONS, size + 1)
    ]
    slices = cells.groupingSets(grouping_sets, *SLICE_DIMENSIONS).agg(
        expr("sum(operations) AS operations"),
        expr("sum(deviations) AS deviations"),
        total("at_stake").alias("total_priority_amount"),
    )
    grand_totals = cells.selectExpr(
        "struct(sum(operations) AS operations, sum(deviations) AS deviations)"
    ).scalar()
    return (
        slices.withColumn(
            "whole",
            grand_totals.cast(
                "struct<operations: decimal(18, 0), deviations: decimal(18, 0)>"
            ),
        )
        .filter(
            f"operations >= {min_operations} AND operations * 1000 >= whole.operations AND deviations > 0"
        )
        .filter(
            f"deviations * whole.operations >= {min_lift} * operations * whole.deviations"
        )
        .selectExpr(
            *slices.columns,
            "deviations / operations * whole.operations / whole.deviations AS lift",
        )
    )


def group_linked_deviations(control: DataFrame, max_days_apart: int = 3) -> DataFrame:
    """Cluster deviations linked by the same customer within `max_days_apart` days, or the same rule, branch and day.

    To avoid a pairwise self-join, each customer's deviations are sessionized into episodes. Episodes that share a
    rule, branch and day get an edge to the lowest episode id among them, and the connected components are the clusters.
    """
    customer_day_keys = ["customer_id", "operation_date"]
    rule_day_keys = ["tariff_rule_id", "branch_id", "operation_date"]
    cases = spool(
        deviations(control).select(
            "operation_id", "customer_id", *rule_day_keys, "priority_amount"
        ),
        "cases",
    )
    cases = spool(
        lookup(
            cases,
            checkpoint(_assign_episodes(cases, max_days_apart)),
            customer_day_keys,
        ),
        "cases",
    )

    episodes = cases.filter("tariff_rule_id IS NOT NULL").select(
        *rule_day_keys, "episode"
    )
    hubs = episodes.groupBy(*rule_day_keys).agg(
        expr("min(episode) AS hub"), expr("max(episode) AS last")
    )
    hubs = checkpoint(hubs.filter("hub != last").drop("last"))
    edges = (
        lookup(episodes, hubs, rule_day_keys, "inner", spread_by="episode")
        .select("episode", "hub")
        .distinct()
    )

    components = connected_components(edges).withColumnRenamed("node", "episode")
    members = lookup(cases, components, ["episode"]).selectExpr(
        "operation_id", "coalesce(root, episode) AS group_id", "priority_amount"
    )
    group_totals = members.groupBy("group_id").agg(
        expr("count(*) AS group_size"), total("priority_amount").alias("group_amount")
    )
    return lookup(
        members.drop("priority_amount"), checkpoint(group_totals), ["group_id"]
    )


def _assign_episodes(cases: DataFrame, max_days_apart: int) -> DataFrame:
    """Sessionize each customer's deviation dates, identifying each `episode` by its lowest operation id."""
    window = "OVER (PARTITION BY customer_id ORDER BY operation_date)"
    return (
        cases.groupBy("customer_id", "operation_date")
        .agg(expr("min(operation_id) AS lowest"))
        .selectExpr(
            "*",
            f"datediff(operation_date, lag(operation_date) {window}) > {max_days_apart} AS after_pause",
        )
        .selectExpr("*", f"count_if(after_pause) {window} AS pauses")
        .selectExpr(
            "customer_id",
            "operation_date",
            "min(lowest) OVER (PARTITION BY customer_id, pauses) AS episode",
        )
    )
