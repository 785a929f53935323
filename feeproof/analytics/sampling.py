"""Deterministic audit sampling. Samples depend on the data and the seed, never on row order or partitioning."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from feeproof.functions.classification import IS_DEVIATION
from feeproof.functions.statistics import DEFAULT_SEED, random_draw
from feeproof.operators.control import reconcile
from feeproof.operators.joins import null_safe_join, lookup
from feeproof.operators.ordering import add_running_columns
from feeproof.sources.scratch import checkpoint, spool

DRAW_BUCKETS = 1024


def monetary_unit_sample(charges: DataFrame, num_points: int = 500) -> DataFrame:
    """Sample charges at `num_points` evenly spaced points along the cumulative sum of positive fees in id order."""
    fees = charges.filter("actual_fee > 0").select("operation_id", "actual_fee")

    def count_points_up_to(amount: str) -> str:
        return f"({2 * num_points} * ({amount}) + total_fee) DIV (2 * total_fee)"

    hits_expr = f"int({count_points_up_to('running_fee')} - {count_points_up_to('running_fee - actual_fee')}) AS hits"
    return (
        add_running_columns(
            fees, ["operation_id"], running={"running_fee": "actual_fee"}
        )
        .withColumn("total_fee", fees.selectExpr("sum(actual_fee)").scalar())
        .selectExpr("operation_id", "actual_fee", "running_fee", hits_expr)
        .filter("hits > 0")
    )


def sample_passed_operations(
    control: DataFrame, fraction: Decimal = Decimal("0.015"), seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly `fraction` (rounded up) of the non-deviating operations, stratified by product and segment.

    The rows with the lowest random draws are selected. A histogram of the draws gives a cutoff per stratum, so only
    slightly more rows than the sample itself need sorting.
    """
    stratum_keys = ["product_type", "client_segment"]
    passed = spool(
        control.filter(f"NOT ({IS_DEVIATION})").select("operation_id", *stratum_keys),
        "population",
    )
    population = passed.withColumn("draw", random_draw("operation_id", seed))
    population = population.selectExpr("*", f"int(draw * {DRAW_BUCKETS}) AS bucket")

    stratum_window = f"PARTITION BY {', '.join(stratum_keys)}"
    quotas = (
        population.groupBy(*stratum_keys, "bucket")
        .count()
        .selectExpr(
            "*",
            f"sum(count) OVER ({stratum_window} ORDER BY bucket) AS up_to",
            f"sum(count) OVER ({stratum_window}) AS stratum_size",
        )
        .selectExpr("*", f"bigint(ceil(stratum_size * {fraction:f}BD)) AS quota")
        .filter("up_to >= quota")
        .groupBy(*stratum_keys, "stratum_size", "quota")
        .agg(expr("min(bucket) AS last_bucket"))
    )
    candidates = lookup(
        population, checkpoint(quotas), stratum_keys, "inner", "bucket <= last_bucket"
    )
    return (
        add_running_columns(candidates, ["draw", "operation_id"], by=stratum_keys)
        .filter("position <= quota")
        .selectExpr(
            "operation_id",
            *stratum_keys,
            "stratum_size",
            "stratum_size / quota AS weight",
        )
    )


def estimate_deviation_rates(
    operations: DataFrame,
    rules: DataFrame,
    charges: DataFrame,
    chance: float = 0.05,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate each product's deviation rate from a random sample of its operations.

    The draw is keyed on the operation id alone, so the same predicate also filters the charges before the join.
    """
    is_sampled = random_draw("operation_id", seed) < chance
    estimates = (
        reconcile(operations.filter(is_sampled), rules, charges.filter(is_sampled))
        .groupBy("product_type")
        .agg(expr("count(*) AS sampled"), expr("avg(is_deviation) AS estimated_rate"))
    )
    population_sizes = operations.groupBy("product_type").agg(
        expr("count(*) AS operations")
    )
    return null_safe_join(population_sizes, estimates, ["product_type"], "left").fillna(
        {"sampled": 0}
    )
