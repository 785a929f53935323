"""Tests for expanding a price proposal into a tariff grid, using synthetic prices and hand-calculated fees."""

from decimal import Decimal

import pytest

from feeproof import PriceList
from feeproof.operators import grid, joins
from feeproof.schemas import BASE_PRICES, OPERATIONS, PRICE_FACTORS
from tests.rows import create_df, operation, collect_sorted_tuples

WINTER = ("2031-01-01", "2031-03-31")


def expand_test_prices(spark, prices, factors):
    """Build a tariff grid. Each price is (operation type, channels, fee type, rate, fixed fee, min fee, max fee)."""
    prices = (
        dict(zip(BASE_PRICES.columns, (operation_type, "vault", *rest)))
        for operation_type, *rest in prices
    )
    factors = (dict(zip(PRICE_FACTORS.columns, (*row, None, None))) for row in factors)
    return grid.build_tariff_grid(
        create_df(spark, BASE_PRICES, *prices),
        create_df(spark, PRICE_FACTORS, *factors),
    )


@pytest.mark.parametrize("broadcast_limit", [joins.MAX_BROADCAST_ROWS, 0])
def test_rate_and_fixed_fee_scale_by_all_factors_and_bounds_by_segment_only(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    prices = [
        (
            "assay",
            ["courier", "courier", "pigeon"],
            "rate_min_max",
            "0.03",
            "1.10",
            "7",
            "90",
        ),
        ("seal", ["courier"], "fixed", "0", "0.35", "0", "0"),
    ]
    factors = [
        ("guild", "segment", "0.5"),
        ("visitor", "segment", "2"),
        ("courier", "channel", "3"),
    ]
    rules_df = expand_test_prices(
        spark, prices, [*factors, ("winter", "period", "0.2", *WINTER)]
    )

    # Combined factor: 0.5 x 3 x 0.2 = 0.3 for "guild", 1.2 for "visitor". The guild "seal" fee of 0.105 rounds half up.
    actual_rules = collect_sorted_tuples(
        rules_df,
        "tariff_rule_id",
        "operation_type",
        "client_segment",
        *BASE_PRICES.columns[-4:]
    )
    assert [(*row[:3], *map(float, row[3:])) for row in actual_rules] == [
        ("TR_00001", "assay", "guild", 0.009, 0.33, 3.5, 45),
        ("TR_00002", "assay", "visitor", 0.036, 1.32, 14, 180),
        ("TR_00003", "seal", "guild", 0, 0.11, 0, 0),
        ("TR_00004", "seal", "visitor", 0, 0.42, 0, 0),
    ]

    cases = {
        "floor": ("guild", "100", "3.50"),  # 0.90 + 0.33
        "between": ("guild", "1000", "9.33"),
        "half cent": ("guild", "1005", "9.38"),  # 9.045 + 0.33
        "cap": ("visitor", "5000", "180.00"),  # 180 + 1.32
    }
    common_fields = {
        "product_type": "vault",
        "operation_type": "assay",
        "channel": "courier",
        "operation_date": WINTER[1],
    }
    rows = (
        operation(name, client_segment=case[0], amount=case[1], **common_fields)
        for name, case in cases.items()
    )
    priced_df = PriceList(rules_df).price(create_df(spark, OPERATIONS, *rows))
    expected_fees = {name: Decimal(fee) for name, (_, _, fee) in cases.items()}
    assert (
        dict(collect_sorted_tuples(priced_df, "operation_id", "expected_fee"))
        == expected_fees
    )


@pytest.mark.parametrize(
    ("multipliers", "base", "expected"),
    [
        (("250", "200", "200"), ("0.00000123", "-1.07"), ("12.3", "-10700000")),
        (
            ("99999999999999", "1000", "0.0001"),
            ("0.00000001", "0.05"),
            ("100000", "500000000000"),
        ),
        (
            ("99999999999999", "99999999999999", "0"),
            ("9999999999", "9999999999999999"),
            ("0", "0"),
        ),
        (("0.0001", "0.0001", "4999.9999"), ("0.0001", "100.01"), ("0", "0.01")),
    ],
)
def test_extreme_factors_are_exact_and_rounded_once(spark, multipliers, base, expected):
    factors = list(
        zip(
            ("guild", "courier", "winter"),
            ("segment", "channel", "period"),
            multipliers,
        )
    )
    rules_df = expand_test_prices(
        spark, [("assay", ["courier"], "rate_min_max", *base, "0", "0")], factors
    )
    assert collect_sorted_tuples(rules_df, "rate", "fixed_fee") == [
        tuple(map(Decimal, expected))
    ]
