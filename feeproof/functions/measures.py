"""Monetary aggregates and the ten measures reported by every deviation summary."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each additive measure to the expression summed over control rows. The other four are derived from these.
ADDITIVE_MEASURES = {
    "operations": "1",
    "deviations": "is_deviation",
    "total_amount": "amount",
    "total_expected_fee": "expected_fee",
    "total_potential_loss": "potential_loss",
    "total_overcharge_amount": "overcharge_amount",
}


def cast_money_total(expression: str) -> Column:
    """Cast a SQL expression to the decimal type used for monetary totals, replacing null with 0."""
    return F.expr(_money_total_sql(expression))


def total(expression: str, where: str | None = None) -> Column:
    """Return the exact sum of a monetary expression over rows matching `where`, or 0 if there are none."""
    return cast_money_total(
        f"sum({expression}) FILTER (WHERE {where})" if where else f"sum({expression})"
    )


def measures() -> list[Column]:
    """Return aggregate expressions that compute the ten measures from control rows."""
    return _build_measures(ADDITIVE_MEASURES.values())


def rollup_measures() -> list[Column]:
    """Return aggregate expressions that roll up the ten measures from a finer-grained summary."""
    return _build_measures(ADDITIVE_MEASURES)


def _build_measures(expressions: Iterable[str]) -> list[Column]:
    # Skip zeros: wide decimal addition is the most expensive step per row, and most rows have no loss or overcharge.
    sums = (
        f"coalesce(sum({expr}) FILTER (WHERE {expr} != 0), 0)" for expr in expressions
    )
    operations, deviations, amount, expected, loss, overcharge = sums
    definitions = {
        "operations": operations,
        "deviations": deviations,
        "total_amount": _money_total_sql(amount),
        "total_expected_fee": _money_total_sql(expected),
        "total_actual_fee": _money_total_sql(f"{expected} + {overcharge} - {loss}"),
        "total_fee_diff": _money_total_sql(f"{overcharge} - {loss}"),
        "total_potential_loss": _money_total_sql(loss),
        "total_overcharge_amount": _money_total_sql(overcharge),
        "avg_abs_fee_diff": f"try_divide(double({loss} + {overcharge}), {operations})",
        "deviation_rate": f"try_divide({deviations}, {operations})",
    }
    return [
        F.expr(f"{definition} AS {name}") for name, definition in definitions.items()
    ]


def _money_total_sql(expression: str) -> str:
    return f"CAST(coalesce({expression}, 0) AS DECIMAL(28, 2))"
