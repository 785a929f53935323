"""Tests for registered queries on small synthetic datasets, with hand-calculated expected values.

By default, an operation is posted on 1 February 2025 for 10,000, and its 1% rule gives an expected fee of 100.
"""

from datetime import date
from decimal import Decimal

import pytest

from feeproof import schemas
from feeproof.plans.registry import QUERIES
from tests.rows import (
    charge,
    make_feed_line,
    operation,
    rule,
    collect_sorted_tuples,
    write_table,
)

TABLES = (*schemas.RAW_TABLES, *schemas.FEEDS, schemas.BILLING_RESULTS)


@pytest.fixture
def given(spark, tmp_path):
    """Provide a factory that writes input tables and returns a query runner, which converts dates and decimals to strings."""

    def run_query(query_name, *columns):
        rows = collect_sorted_tuples(
            QUERIES[query_name](spark, str(tmp_path)), *columns
        )
        return sorted(
            (
                tuple(str(v) if isinstance(v, (date, Decimal)) else v for v in row)
                for row in rows
            ),
            key=repr,
        )

    def write_tables(**rows_by_table):
        rows_by_table.setdefault("tariff_rules", [rule()])
        for table in TABLES:
            rows = rows_by_table.pop(table.name, [])
            write_table(
                tmp_path,
                table,
                (
                    r if isinstance(r, dict) else dict(zip(table.columns, r))
                    for r in rows
                ),
            )
        assert not rows_by_table
        return run_query

    return write_tables


def billed(operation_id, fee, issue=None, exception=0, spot_check=0):
    return (
        operation_id,
        fee,
        "billed",
        issue,
        exception,
        spot_check,
        2,
        30,
        "rounding",
        2,
    )


def make_review_row(
    case_id, operation_id, review_date, real=1, issue="short_fee", loss="0"
):
    return case_id, operation_id, review_date, real, issue, loss, f"status of {case_id}"


def test_builds_ledgers_from_billing_results(given):
    run_query = given(
        operations=[
            *map(operation, "abcde"),
            operation("f", operation_status="Posted", operation_date="2024-12-31"),
        ],
        billing_results=[
            billed("a", "-3", "manual_fee_waiver_without_reason", exception=1),
            billed("b", "60.005", exception=1),
            billed("c", "120.0049", "wrong_rate"),
            billed("d", "100", spot_check=1),
            billed("e", "100", exception=2),
            billed("f", "5", spot_check=1),
            billed("unknown", "1", "wrong_rate"),
        ],
    )
    assert run_query("charge_ledger") == [
        ("a", "0.00", "0.00", "billed", "charged", "engine_v2"),
        ("b", "60.01", "60.01", "billed", "charged", "engine_v2"),
        ("c", "120.00", "120.00", "billed", "charged", "engine_v2"),
        ("d", "100.00", "100.00", "billed", "charged", "engine_v2"),
        ("e", "100.00", "100.00", "billed", "charged", "engine_v2"),
        ("f", "5.00", "5.00", "billed", "not_charged", "engine_v1"),
    ]
    assert run_query("adjustment_ledger") == [
        ("ADJ_0000001", "a", "2025-02-03", "-100.00", "manual_waiver", 0),
        ("ADJ_0000002", "b", "2025-02-03", "-39.99", "approved_promo", 1),
        ("ADJ_0000003", "c", "2025-02-03", "20.00", "rounding", 2),
        ("ADJ_0000004", "d", "2025-02-03", "0.00", "rounding", 2),
    ]
    assert run_query("incident_ledger") == [
        (
            "CASE_0000001",
            "a",
            "2025-03-03",
            1,
            "manual_fee_waiver_without_reason",
            "100.00",
            "confirmed",
        ),
        (
            "CASE_0000002",
            "b",
            "2025-03-03",
            0,
            "approved_exception",
            "0.00",
            "closed_no_issue",
        ),
        ("CASE_0000003", "c", "2025-03-03", 1, "wrong_rate", "0.00", "confirmed"),
        ("CASE_0000004", "d", "2025-03-03", 0, "no_issue", "0.00", "closed_no_issue"),
        ("CASE_0000005", "f", "2025-01-30", 0, "no_issue", "0.00", "closed_no_issue"),
    ]


def test_enriches_operations_with_current_customer_attributes(given):
    run_query = given(
        customers=[
            ("ada", "retail", "north", "b1", "2020-01-01", "low"),
            ("idle", "x", "x", "x", "2020-01-01", "low"),
        ],
        operations=[
            operation("same"),
            operation("moved", branch_id="b2"),
            operation("stranger", customer_id="Ada"),
        ],
    )
    assert run_query("customer_enrichment") == [
        ("moved", "ada", "retail", "north", "b1", True),
        ("same", "ada", "retail", "north", "b1", False),
        ("stranger", "Ada", None, None, None, None),
    ]


def test_reports_primary_key_and_not_null_violations(given):
    duplicate_line = make_feed_line(1, charge("a"))
    conflicting_line = make_feed_line(3, charge("a", applied_tariff_rule_id=""))
    null_rule_line = make_feed_line(4, charge("a", applied_tariff_rule_id=None))
    run_query = given(
        charge_feed=[
            duplicate_line,
            duplicate_line,
            make_feed_line(2, charge("a ", actual_income="n/a")),
            conflicting_line,
            null_rule_line,
        ],
        operation_feed=[
            make_feed_line(1, operation(None)),
            make_feed_line(2, operation("b", region="")),
        ],
    )
    assert run_query("primary_key_check") == [
        ("charge_feed", "a", 4, 3, 2),
        ("operation_feed", "", 1, 1, 1),
    ]
    assert [row for row in run_query("not_null_check") if row[2]] == [
        ("charge_feed", "actual_income", 1),
        ("operation_feed", "operation_id", 1),
        ("operation_feed", "region", 1),
    ]


def test_deviation_uses_first_matching_root_cause(given):
    expired_period = {"effective_from": "2024-01-01", "effective_to": "2025-01-31"}
    fees = {
        "zero": 0,
        "old": "50.01",
        "segment": 70,
        "channel": 200,
        "twice": 2,
        "odd": "50.02",
        "right": 100,
    }
    run_query = given(
        tariff_rules=[
            rule(),
            rule("flat", operation_type="flat", fee_type="fixed", fixed_fee="1"),
            *(
                rule(rule_id, rate="0.005", **expired_period)
                for rule_id in ("old2", "old10")
            ),
            *(
                rule(f"vip{rate}", client_segment="vip", rate=rate)
                for rate in ("0", "0.005", "0.007")
            ),
            *(
                rule(f"web{rate}", channel="web", rate=rate)
                for rate in ("0.007", "0.02")
            ),
        ],
        operations=[
            operation(op_id, operation_type="flat" if op_id == "twice" else "transfer")
            for op_id in (*fees, "none")
        ],
        actual_charges=[charge(*pair) for pair in fees.items()],
    )
    assert run_query("deviation_root_causes") == [
        ("channel", "100.00", "wrong_channel", "web0.02"),
        ("none", "-100.00", "no_charge", None),
        ("odd", "-49.98", "unexplained", None),
        ("old", "-49.99", "outdated_tariff", "old10"),
        ("segment", "-30.00", "wrong_segment", "vip0.007"),
        ("twice", "1.00", "doubled", None),
        ("zero", "-100.00", "zero_fee", None),
    ]


def test_case_becomes_overdue_after_30_days(given):
    run_query = given(
        operations=[
            operation("slow", operation_date="2025-03-01"),
            operation("quick", operation_date="2025-03-02"),
        ],
        confirmed_incidents=[
            make_review_row("too early", "slow", "2025-02-28"),
            make_review_row("first", "slow", "2025-04-02"),
            make_review_row("second", "slow", "2025-05-01"),
            make_review_row("same day", "quick", "2025-03-02", real=0),
        ],
    )
    daily_backlog = [row[1:] for row in run_query("review_backlog")]
    assert len(daily_backlog) == 33 and daily_backlog[:2] + daily_backlog[-3:] == [
        ("2025-03-01", 1, 0, 1, "100.00", 0),
        ("2025-03-02", 1, 1, 1, "100.00", 0),
        ("2025-03-31", 0, 0, 1, "100.00", 0),
        ("2025-04-01", 0, 0, 1, "100.00", 1),
        ("2025-04-02", 0, 1, 0, "0.00", 0),
    ]


def test_suspect_adjustments_report_first_matching_fault(given):
    adjustments = [
        ("1", "a", "2025-02-01", "-40"),
        ("2", "a", "2025-02-01", "-40"),
        ("3", "b", "2025-01-31", "-1"),
        ("4", "b", "2025-02-05", "-2"),
        ("5", "nowhere", "2025-02-05", "-2"),
    ]
    run_query = given(
        operations=[operation("a"), operation("b")],
        actual_charges=[charge("a", "60.01"), charge("b")],
        manual_adjustments=[
            (*adjustment, "manual_waiver", 1) for adjustment in adjustments
        ],
    )
    expected_faults = {
        "2": "double_entry",
        "3": "backdated",
        "4": "not_in_charge",
        "5": "unknown_operation",
    }
    assert run_query("suspect_adjustments", "adjustment_id", "fault") == list(
        expected_faults.items()
    )


def test_classifies_rebilling_effects(given):
    fees = {
        "a": ("100", "100.01"),
        "b": ("100", "100.02"),
        "c": ("10", "99.985"),
        "d": ("10", "20"),
        "e": ("7", "8"),
    }
    run_query = given(
        operations=[*map(operation, "abcd"), operation("e", operation_status="failed")],
        actual_charges=[charge(op_id, old_fee) for op_id, (old_fee, _) in fees.items()],
        billing_results=[
            billed(op_id, new_fee) for op_id, (_, new_fee) in fees.items()
        ],
    )
    assert run_query("rebilling_effects") == [
        ("payments", "break", 1, "100.00", "100.00", "100.02"),
        ("payments", "fix", 1, "100.00", "10.00", "99.99"),
        ("payments", "keep_right", 1, "100.00", "100.00", "100.01"),
        ("payments", "keep_wrong", 1, "100.00", "10.00", "20.00"),
    ]


def test_orders_and_summarizes_review_history(given):
    run_query = given(
        operations=[operation("a"), operation("b"), operation("c")],
        actual_charges=[charge("b")],
        manual_adjustments=[
            ("2", "a", "2025-02-02", "-5", "x", 0),
            ("1", "a", "2025-02-03", "1.50", "x", 1),
        ],
        confirmed_incidents=[
            make_review_row("k3", "a", "2025-03-01", loss="40"),
            make_review_row("k1", "a", "2025-03-11", loss="10"),
            make_review_row("k2", "a", "2025-03-11", real=0, issue="no_issue"),
            make_review_row("k4", "b", "2025-03-01", loss="0.25"),
        ],
    )
    assert run_query("overturned_reviews") == [
        ("a", 3, "k3", "short_fee", "k2", "no_issue", 10, "-40.00")
    ]
    assert [(row[0], *row[5:]) for row in run_query("case_files")] == [
        ("a", ["2", "1"], "-3.50", ["k3", "k1", "k2"], "status of k2"),
        ("c", [], "0.00", [], None),
    ]
    row_counts = {
        "customers": 0,
        "tariff_rules": 1,
        "operations": 3,
        "actual_charges": 1,
        "manual_adjustments": 2,
    }
    review_metrics = {
        "confirmed_incidents": 4,
        "confirmed_issue_rate": 0.75,
        "confirmed_loss_total": 50.25,
    }
    assert dict(run_query("dataset_summary")) == row_counts | review_metrics


def test_quantiles_preserve_decimals_beyond_double_precision(given):
    fees = [f"9876543210987654.{cents:02}" for cents in range(100)]
    run_query = given(
        tariff_rules=[],
        operations=map(operation, fees),
        actual_charges=[charge(fee, fee) for fee in fees],
    )
    assert run_query("approx_deviation_quantiles", "p50", "p90", "p99") == [
        (fees[49], fees[89], fees[98])
    ]
