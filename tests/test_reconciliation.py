"""Tests for tariff rule matching, pricing and control statuses, using hand-calculated cases."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from feeproof import ALTERNATIVE, Convention, PriceList, reconcile, summarize, top_cases
from feeproof.operators import tariffs
from feeproof.operators.summaries import ranked_summary, roll_up
from feeproof.schemas import CHARGES, CONTROL, OPERATIONS, TARIFF_RULES
from tests.comparison import assert_tables_equal
from tests.rows import (
    charge,
    create_df,
    operation,
    collect_records,
    rule,
    collect_sorted_tuples,
)

UNDER = "undercharged_potential_loss"
OVER = "overcharged_customer_impact"
MISSING = "missing_tariff_rule"
MARCH_RULE = {
    "effective_from": "2025-03-01",
    "effective_to": "2025-03-31",
    "rate": "0.02",
}

# Each case is (overrides for the default operation, overrides for the default rule (one dict per rule), actual fee,
# expected fee, expected control status).
CASES = {
    "correct": ({}, [{}], "100", "100", "matched"),
    "a cent over": ({}, [{}], "100.01", "100", "matched"),
    "a cent short": ({}, [{}], "99.99", "100", "matched"),
    "two cents over": ({}, [{}], "100.02", "100", OVER),
    "two cents short": ({}, [{}], "99.98", "100", UNDER),
    "never charged": ({}, [{}], None, "100", UNDER),
    "floor": ({}, [{"min_fee": "150"}], "100", "150", UNDER),
    "cap": (
        {"amount": "100000"},
        [{"min_fee": "100", "max_fee": "500"}],
        "500",
        "500",
        "matched",
    ),
    "between floor and cap": (
        {"amount": "100000"},
        [{"min_fee": "100", "max_fee": "5000"}],
        "500",
        "1000",
        UNDER,
    ),
    "cap below floor": ({}, [{"min_fee": "150", "max_fee": "80"}], "100", "80", OVER),
    "negative cap": ({}, [{"max_fee": "-1"}], "100", "100", "matched"),
    "fixed ignores bounds": (
        {},
        [{"fee_type": "fixed", "fixed_fee": "40", "min_fee": "150"}],
        "100",
        "40",
        OVER,
    ),
    "free": ({}, [{"fee_type": "free", "min_fee": "5"}], "100", "0", OVER),
    "unknown type": ({}, [{"fee_type": "tiered"}], "100", "0", OVER),
    "refund": ({"amount": "-10000"}, [{}], "0", "0", "matched"),
    "half a cent": ({"amount": "12.50"}, [{}], "0.13", "0.13", "matched"),
    "half a cent that a double would lose": (
        {"amount": "267.50"},
        [{}],
        "2.68",
        "2.68",
        "matched",
    ),
    "largest amount": (
        {"amount": "9999999999999999.99"},
        [{"rate": "0.99999999"}],
        None,
        "9999999899999999.99",
        UNDER,
    ),
    "null amount": ({"amount": None}, [{"min_fee": "50"}], "100", "50", OVER),
    "null prices": (
        {},
        [dict.fromkeys(["rate", "fixed_fee", "min_fee", "max_fee"])],
        "0",
        "0",
        "matched",
    ),
    "first day": ({"operation_date": "2025-01-01"}, [{}], "100", "100", "matched"),
    "last day": ({"operation_date": "2025-12-31"}, [{}], "100", "100", "matched"),
    "day after": ({"operation_date": "2026-01-01"}, [{}], "100", "0", MISSING),
    "end of time": (
        {"operation_date": "9999-12-31"},
        [{"effective_to": "9999-12-31"}],
        "100",
        "100",
        "matched",
    ),
    "null date": ({"operation_date": None}, [{}], "100", "0", MISSING),
    "null end": ({}, [{"effective_to": None}], "100", "0", MISSING),
    "ends before it starts": (
        {},
        [{"effective_from": "2025-12-31", "effective_to": "2025-01-01"}],
        "0",
        "0",
        MISSING,
    ),
    "other case": ({"channel": "App"}, [{}], "100", "0", MISSING),
    "null keys match": (
        {"channel": None},
        [{"channel": None}],
        "100",
        "100",
        "matched",
    ),
    "null is not empty": ({"channel": None}, [{"channel": ""}], "100", "0", MISSING),
    "reversed": (
        {"operation_status": "reversed"},
        [{}],
        "100",
        "0",
        "excluded_non_posted",
    ),
    "null status": (
        {"operation_status": None},
        [{}],
        "100",
        "0",
        "excluded_non_posted",
    ),
    "reversed without rule": ({"operation_status": "reversed"}, [], "0", "0", MISSING),
    "during campaign": (
        {"operation_date": "2025-03-31"},
        [{}, MARCH_RULE],
        "200",
        "200",
        "matched",
    ),
    "after campaign": (
        {"operation_date": "2025-04-01"},
        [{}, MARCH_RULE],
        "200",
        "100",
        OVER,
    ),
    "same start": ({}, [{}, {"rate": "0.03"}], "100", "100", "matched"),
}


@pytest.fixture(scope="module")
def inputs(spark):
    """Build the operations, rules and charges DataFrames for all cases, with a separate tariff key per case."""
    operations, rules, charges = [], [], []
    for name, (operation_overrides, rule_overrides, actual_fee, _, _) in CASES.items():
        operations.append(operation(name, operation_type=name, **operation_overrides))
        rules += [
            rule(f"{name} {n}", operation_type=name, **overrides)
            for n, overrides in enumerate(rule_overrides)
        ]
        charges += [charge(name, actual_fee)] if actual_fee else []
    charges.append(charge("no such operation"))
    return (
        create_df(spark, OPERATIONS, *operations),
        create_df(spark, TARIFF_RULES, *rules),
        create_df(spark, CHARGES, *charges),
    )


@pytest.fixture(scope="module")
def control(inputs):
    return collect_by_operation_id(reconcile(*inputs))


def collect_by_operation_id(df):
    return {row["operation_id"]: row for row in collect_records(df)}


@pytest.mark.parametrize("name", CASES)
def test_reconcile_returns_expected_amounts_and_status(control, name):
    _, _, actual_fee, expected_fee, status = CASES[name]
    row = control[name]
    fee_diff = Decimal(actual_fee or 0) - Decimal(expected_fee)
    assert (row["expected_fee"], row["control_status"], row["fee_diff"]) == (
        Decimal(expected_fee),
        status,
        fee_diff,
    )
    assert row["is_deviation"] == (status in (UNDER, OVER, MISSING))
    assert (row["potential_loss"], row["overcharge_amount"]) == (
        max(-fee_diff, 0),
        max(fee_diff, 0),
    )
    assert row["priority_amount"] == row["abs_fee_diff"] == abs(fee_diff)
    assert row["relative_diff"] == pytest.approx(
        float(fee_diff) / float(expected_fee) if float(expected_fee) else 0
    )


def test_returns_one_row_per_operation_with_declared_schema(inputs, control):
    assert control.keys() == CASES.keys()
    assert reconcile(*inputs).dtypes == [
        (field.name, field.dataType.simpleString()) for field in CONTROL.schema
    ]


def test_alternative_convention_changes_exactly_three_cases(inputs, control):
    alternative_control = collect_by_operation_id(
        reconcile(*inputs, convention=ALTERNATIVE)
    )
    changed_fees = {
        name: row["expected_fee"]
        for name, row in alternative_control.items()
        if row != control[name]
    }
    assert changed_fees == {"same start": 300, "unknown type": 100, "refund": -100}


def test_tolerance_changes_status_but_not_amounts(inputs):
    row = collect_by_operation_id(reconcile(*inputs, tolerance=Decimal(20)))[
        "cap below floor"
    ]
    assert (row["control_status"], row["is_deviation"], row["overcharge_amount"]) == (
        "matched",
        0,
        20,
    )


def test_invalid_arguments_raise_value_error(inputs):
    with pytest.raises(ValueError, match="tolerance"):
        reconcile(*inputs, tolerance=Decimal(-1))
    with pytest.raises(ValueError, match="tie_break"):
        Convention(tie_break="latest")
    with pytest.raises(ValueError, match="number of cases"):
        top_cases(reconcile(*inputs), -1)


def test_string_and_numeric_inputs_are_cast_to_schema(spark, inputs):
    string_dfs = [
        df.select(*(col(name).cast("string") for name in df.columns)) for df in inputs
    ]
    assert_tables_equal(reconcile(*string_dfs), reconcile(*inputs))

    rules_df = inputs[1].withColumns(
        {"rate": col("rate").cast("double"), "min_fee": col("min_fee").cast("int")}
    )
    charges_df = spark.sql("SELECT 'floor' AS operation_id, 'n/a' AS actual_fee")
    row = collect_by_operation_id(
        reconcile(inputs[0], rules_df.drop("tariff_version"), charges_df)
    )["floor"]
    assert (row["expected_fee"], row["actual_fee"]) == (150, 0)


def test_summaries_keep_null_group_and_roll_up(inputs):
    control_df = reconcile(*inputs)
    by_channel_df = summarize(control_df, ["channel"])
    assert collect_sorted_tuples(by_channel_df, "channel", "operations") == [
        ("App", 1),
        ("app", len(CASES) - 3),
        (None, 2),
    ]
    assert_tables_equal(
        roll_up(summarize(control_df, ["channel", "operation_type"]), ["channel"]),
        by_channel_df,
    )


def test_handles_empty_inputs(spark, inputs):
    no_rules_df = reconcile(
        inputs[0], create_df(spark, TARIFF_RULES), create_df(spark, CHARGES)
    )
    assert collect_sorted_tuples(no_rules_df.select("control_status").distinct()) == [
        (MISSING,)
    ]
    empty_df = reconcile(create_df(spark, OPERATIONS), *inputs[1:])
    assert (
        ranked_summary(empty_df, ["channel"]).isEmpty()
        and top_cases(empty_df).isEmpty()
    )


def test_short_and_long_price_list_strategies_match(awkward, monkeypatch):
    short_list = PriceList(awkward.rules)
    assert short_list.is_short
    monkeypatch.setattr(tariffs, "MAX_SHORT_LIST_RULES_PER_KEY", 2)
    long_list = PriceList(awkward.rules)
    assert not long_list.is_short
    assert_tables_equal(
        long_list.price(awkward.operations), short_list.price(awkward.operations)
    )
    assert_tables_equal(long_list.periods, short_list.periods)
