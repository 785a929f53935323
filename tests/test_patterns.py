"""Tests that compare change point detection and linked deviation grouping with brute-force implementations."""

from collections import Counter
from datetime import date, timedelta
from itertools import combinations

import pytest

from feeproof.analytics.patterns import group_linked_deviations
from feeproof.analytics.trends import detect_change_points
from tests.brute_force import find_connected_components, split_at_change_points
from tests.rows import collect_records, collect_sorted_tuples

PERIOD_COLUMNS = ("product_type", "first_date", "last_date", "operations", "deviations")


def find_periods_by_brute_force(control_df):
    rows = collect_sorted_tuples(
        control_df, "product_type", "operation_date", "is_deviation"
    )
    operation_counts = Counter(row[:2] for row in rows)
    deviation_counts = Counter(row[:2] for row in rows if row[2])
    periods = []
    for product in {row[0] for row in rows}:
        series = sorted(
            (day, n, deviation_counts[product, day])
            for (name, day), n in operation_counts.items()
            if name == product
        )
        for period in split_at_change_points(series):
            dates, daily_operations, daily_deviations = zip(*period)
            periods.append(
                (
                    product,
                    dates[0],
                    dates[-1],
                    sum(daily_operations),
                    sum(daily_deviations),
                )
            )
    return sorted(periods, key=repr)


@pytest.mark.parametrize("tables", ["awkward", "medium"])
def test_change_points_match_brute_force(request, tables):
    control_df = request.getfixturevalue(tables).control
    assert collect_sorted_tuples(
        detect_change_points(control_df), *PERIOD_COLUMNS
    ) == find_periods_by_brute_force(control_df)


def test_change_points_on_synthetic_series(spark):
    control_df = spark.sql("""
        SELECT DATE '2025-01-01' + int(id DIV 10) * 2 AS operation_date,
               stack(4, 'outage', int(id BETWEEN 100 AND 199), 'clean', 0, 'broken', 1, NULL, int(id < 30))
                   AS (product_type, is_deviation)
        FROM range(300)""")
    actual = collect_sorted_tuples(detect_change_points(control_df), *PERIOD_COLUMNS)
    assert actual == find_periods_by_brute_force(control_df)
    assert ("outage", date(2025, 1, 21), date(2025, 2, 8), 100, 100) in actual


@pytest.mark.parametrize("tables", ["awkward", "medium"])
def test_linked_groups_match_brute_force(request, tables):
    control_df = request.getfixturevalue(tables).control
    deviations = collect_records(control_df.filter("is_deviation = 1"))

    def are_linked(a, b):
        if a["customer_id"] == b["customer_id"] and abs(
            a["operation_date"] - b["operation_date"]
        ) <= timedelta(3):
            return True
        keys_match = all(
            a[column] == b[column]
            for column in ("operation_date", "tariff_rule_id", "branch_id")
        )
        return keys_match and a["tariff_rule_id"] is not None

    edges = [
        (a["operation_id"], b["operation_id"])
        for a, b in combinations(deviations, 2)
        if are_linked(a, b)
    ]
    groups = find_connected_components(
        (row["operation_id"] for row in deviations), edges
    )
    sizes = Counter(groups.values())
    amounts = Counter()
    for row in deviations:
        amounts[groups[row["operation_id"]]] += row["priority_amount"]

    assert max(sizes.values()) > 3
    expected = [
        (operation_id, group, sizes[group], amounts[group])
        for operation_id, group in groups.items()
    ]
    assert collect_sorted_tuples(group_linked_deviations(control_df)) == sorted(
        expected, key=repr
    )


def test_linked_groups_are_empty_without_deviations(awkward):
    assert group_linked_deviations(awkward.control.filter("is_deviation = 0")).isEmpty()
