"""Tests for physical query plans, with auto-broadcast joins disabled to simulate large tables."""

import re

import pytest

from feeproof.operators import joins
from feeproof.operators.key_sets import KeySet
from feeproof.plans.registry import QUERIES
from tests.sessions import configured, get_query_plan


@pytest.fixture
def plan(spark, small):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield lambda name: get_query_plan(QUERIES[name](spark, small.folder))


def extract_plan_nodes(plan_text):
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("expected_fees", 0),
        ("customer_enrichment", 0),
        ("current_operations", 1),
        ("control_table", 2),
        ("top_cases", 2),
        ("deviation_root_causes", 2),
        ("loss_net_of_adjustments", 3),
    ],
)
def test_no_extra_shuffles_python_udfs_or_nested_loop_joins(plan, name, shuffles):
    nodes = extract_plan_nodes(plan(name))
    assert nodes.count("Exchange") == shuffles
    assert not [
        node
        for node in nodes
        if re.search("Python|Pandas|Arrow|NestedLoop|Cartesian", node)
    ]


def test_summary_prunes_unused_columns(plan):
    read_schemas = " ".join(re.findall(r"ReadSchema: (.*)", plan("summary_by_product")))
    assert "actual_fee" in read_schemas and not re.search(
        "customer_id|region|actual_income|tariff_version", read_schemas
    )


def test_filters_are_pushed_down_to_scan(plan):
    assert "EqualTo(operation_type,monthly_plan_fee)" in plan("missing_plan_fees")


def test_superseded_records_are_dropped_before_shuffle(plan):
    nodes = extract_plan_nodes(plan("current_charges"))
    assert nodes.index("WindowGroupLimit") < nodes.index("Exchange")


def test_large_key_set_prefilters_rows_before_shuffle(spark, small, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        nodes = extract_plan_nodes(
            get_query_plan(KeySet(small.billing_results).keep(small.operations))
        )
    assert nodes.index("BroadcastHashJoin") < nodes.index("Exchange")


def test_top_cases_avoids_global_sort(plan):
    assert "TakeOrderedAndProject" in extract_plan_nodes(plan("top_cases"))
