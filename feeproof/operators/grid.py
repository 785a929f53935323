"""Expands a price proposal, made of base prices and multipliers, into a full price list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, broadcast, col, explode, struct
from pyspark.sql.types import DecimalType

from feeproof.operators.joins import fits_broadcast
from feeproof.operators.ordering import with_serial_ids
from feeproof.schemas import MONEY, PRICE_FACTORS, RATE, TARIFF_KEY

MULTIPLIERS = ("segment.factor", "channel_factor", "period.factor")


def cross_join_factors(df: DataFrame, factors: DataFrame, kind: str) -> DataFrame:
    """Cross join `df` with the factors of the given `kind`, added as a struct column of that name."""
    selected_factors = factors.filter(col("factor_kind") == kind).drop("factor_kind")
    factor_structs = selected_factors.select(struct("*").alias(kind))
    return df.crossJoin(
        broadcast(factor_structs)
        if fits_broadcast(selected_factors)
        else factor_structs
    )


def compute_proposed_prices(base_prices: DataFrame, factors: DataFrame) -> DataFrame:
    """Compute one price per operation type, offered channel, segment and period, rounding only once.

    All three multipliers apply to the rate and fixed fee. Only the segment multiplier applies to the floor and cap.
    """
    channels = factors.filter("factor_kind = 'channel'").selectExpr(
        "factor_name AS channel", "factor AS channel_factor"
    )
    channel_prices = base_prices.withColumn(
        "channel", explode(array_distinct("channels"))
    ).join(channels, "channel")
    grid = cross_join_factors(
        cross_join_factors(channel_prices, factors, "segment"), factors, "period"
    )
    return grid.selectExpr(
        "product_type",
        "operation_type",
        "channel",
        "segment.factor_name AS client_segment",
        "period.effective_from",
        "period.effective_to",
        "period.factor_name AS tariff_version",
        "fee_type",
        f"{_multiplied_price_sql('rate', RATE)} AS rate",
        f"{_multiplied_price_sql('fixed_fee', MONEY)} AS fixed_fee",
        "CAST(min_fee * segment.factor AS DECIMAL(18, 2)) AS min_fee",
        "CAST(max_fee * segment.factor AS DECIMAL(18, 2)) AS max_fee",
    )


def build_tariff_grid(base_prices: DataFrame, factors: DataFrame) -> DataFrame:
    """Build tariff rules from the proposed prices, with sequential ids from TR_00001 in tariff key and version order."""
    prices = compute_proposed_prices(base_prices, factors)
    return with_serial_ids(
        prices, [*TARIFF_KEY, "tariff_version"], "tariff_rule_id", "TR_", digits=5
    )


def _multiplied_price_sql(price_column: str, data_type: DecimalType) -> str:
    """Build SQL that applies all multipliers to a price exactly and rounds once, provided the result fits its type.

    Spark reduces the scale of a decimal product that could exceed 38 digits, so the operands are multiplied as
    unscaled integers. The product of their signs comes first, so no intermediate product exceeds the final one.
    """
    factor_scaling = 10 ** PRICE_FACTORS.schema["factor"].dataType.scale
    scaling_by_column = {
        price_column: 10**data_type.scale,
        **dict.fromkeys(MULTIPLIERS, factor_scaling),
    }
    sign = f"int({' * '.join(f'sign({name})' for name in scaling_by_column)})"
    unscaled_product = " * ".join(
        f"CAST(abs({name}) * {scaling} AS DECIMAL(18, 0))"
        for name, scaling in scaling_by_column.items()
    )
    divisor = factor_scaling ** len(MULTIPLIERS)
    rounded = f"(abs({sign}) * {unscaled_product} + {divisor // 2}) DIV {divisor}"
    return f"CAST({sign} * ({rounded}) * 1E-{data_type.scale}BD AS {data_type.simpleString()})"
