"""Statistical tests on counts using exact arithmetic, and deterministic random numbers derived from row keys."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import expr

DEFAULT_SEED = 42


def exceeds_base_rate(
    events: str,
    trials: str,
    base_events: str,
    base_trials: str,
    *,
    sigmas: int,
    min_events: int = 3,
) -> Column:
    """Test whether `events` out of `trials` significantly exceeds the base rate; false if there is no baseline.

    Given the expected count E, the observed count must be at least `min_events`, at least twice E, and more than
    `sigmas` Poisson standard deviations above E. Comparisons are cross-multiplied into integers, so that boundary
    cases are evaluated exactly.
    """
    observed = f"CAST({events} AS DECIMAL(18, 0)) * {base_trials}"
    expected = f"CAST({trials} AS DECIMAL(18, 0)) * {base_events}"
    excess = f"({observed} - {expected})"
    # A square that overflows 38 digits becomes null, in which case it must exceed the right-hand side.
    is_significant = f"coalesce(try_multiply({excess}, {excess}) > {expected} * {base_trials} * {sigmas**2}, true)"
    return expr(
        f"({base_trials} > 0 AND {events} >= {min_events} AND {observed} >= 2 * {expected} AND {is_significant}) IS TRUE"
    )


def random_draw(key: str, seed: int = DEFAULT_SEED) -> Column:
    """Hash a key to a uniform number in [0, 1) that is stable across row orders, partitionings and task retries."""
    return expr(f"shiftrightunsigned(xxhash64({int(seed)}L, {key}), 11) / {2**53}D")


def histogram_quantile(
    value: str, fraction: Fraction, *, running: str, size: str
) -> Column:
    """Aggregate a histogram into an exact quantile: the value at rank `ceil(fraction * size)`.

    `running` is the cumulative row count up to and including each value, and `size` is the group's total row count.
    """
    return expr(
        f"min({value}) FILTER (WHERE {running} * {fraction.denominator} >= {size} * {fraction.numerator})"
    )
