"""Look up the effective tariff rule for each operation and calculate its expected fee.

A rule is valid for an operation if the tariff key matches and its inclusive date range covers the operation date. The
valid rule with the latest start date is the effective one, so an older rule applies again once a campaign has expired.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, broadcast, desc, expr
from pyspark.sql.types import DecimalType

from feeproof.functions.pricing import STANDARD, Convention, expected_fee
from feeproof.operators.coercion import coerce_to_schema
from feeproof.operators.joins import (
    MAX_BROADCAST_BYTES,
    null_safe_join,
    lookup,
    row_size_sql,
)
from feeproof.operators.ordering import first_per_key
from feeproof.schemas import MONEY, TARIFF_KEY, TARIFF_RULES
from feeproof.sources.scratch import checkpoint, spool

COVERS_DATE = "operation_date BETWEEN effective_from AND effective_to"
CAN_APPLY = "effective_from <= effective_to"

# Broadcast limits for a price list. The join compares each operation with every period of its tariff key.
MAX_SHORT_LIST_RULES = 100_000
MAX_SHORT_LIST_RULES_PER_KEY = 500


class PriceList:
    """Effective-dated tariff rules, reusable across operation tables."""

    def __init__(self, rules: DataFrame, convention: Convention = STANDARD) -> None:
        self.rules = coerce_to_schema(rules, TARIFF_RULES).selectExpr(
            *(column for column in TARIFF_RULES.columns if column in rules.columns)
        )
        self.convention = convention

    def attach(self, operations: DataFrame) -> DataFrame:
        """Left join each operation to its effective rule; the rule columns are null if there is none.

        A short list is flattened into non-overlapping periods and broadcast, which avoids a shuffle and join
        fan-out. A long list is resolved once per distinct tariff key and operation date.
        """
        if self.is_short:
            periods = broadcast(self.periods.filter("tariff_rule_id IS NOT NULL"))
            in_period = "operation_date BETWEEN valid_from AND valid_to"
            return null_safe_join(
                operations, periods, TARIFF_KEY, "left", in_period
            ).drop("valid_from", "valid_to")
        join_keys = [*TARIFF_KEY, "operation_date"]
        return lookup(
            operations,
            spool(self._in_force(operations.select(*join_keys).distinct())),
            join_keys,
        )

    def price(self, operations: DataFrame, money: DecimalType = MONEY) -> DataFrame:
        """Add the effective rule and `expected_fee`, of type `money`, to each operation."""
        return self.attach(operations).withColumn(
            "expected_fee", expected_fee(self.convention, money)
        )

    def pinned(self) -> PriceList:
        """Return a copy for repeated use, with its rules checkpointed, as well as its periods if the list is short."""
        checkpointed = PriceList(checkpoint(self.rules), self.convention)
        if checkpointed.is_short:
            checkpointed.periods = checkpoint(checkpointed.periods)
        return checkpointed

    def candidates(self, operations: DataFrame) -> DataFrame:
        """Left join each operation to all rules with its tariff key; the rule columns are null if none match."""
        return lookup(operations, self.rules, TARIFF_KEY)

    def valid_rules(self, operations: DataFrame) -> DataFrame:
        """Return one row per operation and valid rule."""
        return lookup(operations, self.rules, TARIFF_KEY, "inner", COVERS_DATE)

    def uncovered(self, operations: DataFrame) -> DataFrame:
        """Return the operations that have no valid rule."""
        return lookup(operations, self.rules, TARIFF_KEY, "left_anti", COVERS_DATE)

    @property
    def precedence(self) -> list[Column]:
        """The sort order for valid rules, highest precedence first."""
        sort_direction = asc if self.convention.tie_break == "lowest" else desc
        return [desc("effective_from"), sort_direction("tariff_rule_id")]

    @cached_property
    def periods(self) -> DataFrame:
        """Non-overlapping periods per tariff key, split at each rule's start and end (at most two periods per rule).

        Each period runs from `valid_from` to `valid_to` and has its effective rule's columns, or nulls in a gap.
        """
        boundaries = self._applicable.selectExpr(
            *TARIFF_KEY,
            "explode(array(effective_from, date_add(effective_to, 1))) AS operation_date",
        )
        next_boundary = f"lead(valid_from) OVER (PARTITION BY {', '.join(TARIFF_KEY)} ORDER BY valid_from)"
        return (
            self._in_force(boundaries.distinct())
            .withColumnRenamed("operation_date", "valid_from")
            .selectExpr("*", f"date_sub({next_boundary}, 1) AS valid_to")
            .filter("valid_to IS NOT NULL")
        )

    @cached_property
    def is_short(self) -> bool:
        """Whether the list is small enough to broadcast. The scan stops once the rule limit is exceeded."""
        limited_rules = self.rules.coalesce(1).limit(MAX_SHORT_LIST_RULES + 1)
        key_stats = limited_rules.groupBy(*TARIFF_KEY).agg(
            expr("count(*) AS rules"), expr(f"sum({row_size_sql(self.rules)}) AS bytes")
        )
        rule_count, max_rules_per_key, total_bytes = (
            value or 0
            for value in key_stats.selectExpr(
                "sum(rules)", "max(rules)", "sum(bytes)"
            ).first()
        )
        return (
            rule_count <= MAX_SHORT_LIST_RULES
            and max_rules_per_key <= MAX_SHORT_LIST_RULES_PER_KEY
            and 2 * total_bytes <= MAX_BROADCAST_BYTES
        )

    @cached_property
    def _applicable(self) -> DataFrame:
        # Coalesce a short list to one partition so it is flattened in a single stage with no shuffle.
        rules = self.rules.filter(CAN_APPLY)
        return rules.coalesce(1) if self.is_short else rules

    def _in_force(self, key_dates: DataFrame) -> DataFrame:
        """Add the effective rule to distinct pairs of tariff key and `operation_date`."""
        rules = self._applicable.hint("merge") if self.is_short else self._applicable
        matches = null_safe_join(key_dates, rules, TARIFF_KEY, "left", COVERS_DATE)
        return first_per_key(matches, [*TARIFF_KEY, "operation_date"], self.precedence)
