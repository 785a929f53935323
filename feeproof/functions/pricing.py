"""Fee formulas for operations joined to their tariff rules.

All arithmetic is decimal and exact. A fee is rounded once, half away from zero, by the final cast to cents.
A null amount or price is treated as 0.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import DecimalType

from feeproof.schemas import MONEY

IS_POSTED = "operation_status <=> 'posted'"

RATE_CHARGE = "coalesce(amount, 0) * coalesce(rate, 0) + coalesce(fixed_fee, 0)"

CONVENTION_CHOICES = {
    "tie_break": ("lowest", "highest"),
    "unknown_fee_type": ("zero", "rate"),
    "floor": ("always", "if_positive"),
}


@dataclass(frozen=True)
class Convention:
    """Settings for the three cases that a price list leaves unspecified.

    tie_break: whether the lowest or the highest rule id wins among valid rules that start on the same day.
    unknown_fee_type: whether a fee type other than free, fixed and rate_min_max costs zero or is priced by rate.
    floor: whether the floor always applies, or only if it is positive, which allows negative fees on refunds.
    """

    tie_break: str = "lowest"
    unknown_fee_type: str = "zero"
    floor: str = "always"

    def __post_init__(self) -> None:
        for field in fields(self):
            if getattr(self, field.name) not in CONVENTION_CHOICES[field.name]:
                raise ValueError(
                    f"{field.name} must be one of {CONVENTION_CHOICES[field.name]}"
                )


STANDARD = Convention()
ALTERNATIVE = Convention(
    tie_break="highest", unknown_fee_type="rate", floor="if_positive"
)


def clamp_fee(
    charge_sql: str, convention: Convention = STANDARD, *, capped: bool = True
) -> Column:
    """Clamp `charge_sql` to the floor and, if `capped`, the cap, then round it. The cap takes precedence."""
    return expr(_clamp_fee_sql(charge_sql, convention, capped))


def rule_fee(convention: Convention = STANDARD) -> Column:
    """Calculate the fee from the row's rule and amount, regardless of the operation status."""
    return expr(_rule_fee_sql(convention))


def expected_fee(
    convention: Convention = STANDARD, money: DecimalType = MONEY
) -> Column:
    """Calculate the expected fee as type `money`: the rule's fee for a posted operation with a rule, otherwise 0."""
    return expr(
        f"IF(tariff_rule_id IS NOT NULL AND {IS_POSTED}, {_rule_fee_sql(convention, money)}, 0)"
    )


def fee_basis(convention: Convention = STANDARD) -> Column:
    """Label what determined the expected fee: no_rule, not_posted, fixed, free, unknown_type, cap, floor or rate."""
    floored = _apply_floor_sql(RATE_CHARGE, convention)
    return expr(f"""
        CASE WHEN tariff_rule_id IS NULL THEN 'no_rule'
             WHEN NOT ({IS_POSTED}) THEN 'not_posted'
             WHEN fee_type IN ('fixed', 'free') THEN fee_type
             WHEN NOT ({_is_priced_by_rate(convention)}) THEN 'unknown_type'
             WHEN max_fee > 0 AND {floored} > max_fee THEN 'cap'
             WHEN {_floor_sql(convention)} > {RATE_CHARGE} THEN 'floor'
             ELSE 'rate' END""")


def _rule_fee_sql(convention: Convention, money: DecimalType = MONEY) -> str:
    return f"""
        CASE WHEN fee_type = 'fixed' THEN coalesce(fixed_fee, 0)
             WHEN {_is_priced_by_rate(convention)} THEN {_clamp_fee_sql(RATE_CHARGE, convention, capped=True, money=money)}
             ELSE 0 END"""


def _is_priced_by_rate(convention: Convention) -> str:
    if convention.unknown_fee_type == "rate":
        return "coalesce(fee_type NOT IN ('fixed', 'free'), true)"
    return "fee_type <=> 'rate_min_max'"


def _floor_sql(convention: Convention) -> str:
    return (
        "coalesce(min_fee, 0)"
        if convention.floor == "always"
        else "IF(min_fee > 0, min_fee, NULL)"
    )


def _apply_floor_sql(charge_sql: str, convention: Convention) -> str:
    return f"greatest({charge_sql}, {_floor_sql(convention)})"


def _clamp_fee_sql(
    charge_sql: str, convention: Convention, capped: bool, money: DecimalType = MONEY
) -> str:
    # `greatest` and `least` skip nulls, so a null bound has no effect.
    floored = _apply_floor_sql(charge_sql, convention)
    clamped = f"least({floored}, IF(max_fee > 0, max_fee, NULL))" if capped else floored
    return f"CAST({clamped} AS {money.simpleString()})"
