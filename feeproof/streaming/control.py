"""Streaming jobs that maintain the control table and the daily summary and review queue derived from it."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, struct, to_json
from pyspark.sql.types import DecimalType, StructField, StructType

from feeproof.functions.classification import ONE_CENT
from feeproof.functions.measures import ADDITIVE_MEASURES
from feeproof.operators.coercion import coerce_to_schema
from feeproof.operators.control import compare_fees
from feeproof.operators.feeds import parse_lines
from feeproof.operators.stacking import union_all
from feeproof.operators.summaries import (
    DEFAULT_TOP_N,
    deviations,
    review_order,
    roll_up,
)
from feeproof.operators.tariffs import PriceList
from feeproof.schemas import CHARGE_FEED, CONTROL, MEASURES, OPERATION_FEED, OPERATIONS
from feeproof.sources.scratch import checkpoint
from feeproof.streaming.job import StreamJob, StreamSettings

# Every parseable line must be storable, or an overflow would fail the stream before a correction could arrive. Computed
# amounts are therefore stored in a type wide enough for any amount at any rate, and narrowed only in results.
WIDE_MONEY = DecimalType(29, 2)
COMPUTED_MONEY_COLUMNS = (
    "expected_fee",
    "fee_diff",
    "abs_fee_diff",
    "potential_loss",
    "overcharge_amount",
    "priority_amount",
)
STORED_CONTROL = StructType(
    [
        (
            StructField(field.name, WIDE_MONEY)
            if field.name in COMPUTED_MONEY_COLUMNS
            else field
        )
        for field in CONTROL.schema
    ]
).add("has_charge", "boolean")

DAILY_GROUP_KEYS = ("operation_date", "product_type")

CASE_COLUMNS = ("operation_id", "customer_id", "control_status", "priority_amount")
RESERVE_FACTOR = 10


class LiveControl(StreamJob):
    """Reconciles the operation and charge streams, updating an operation's control status on a new line from either.

    A stream-stream join would have to drop late data. Instead, both feeds are unioned into one stateful aggregation
    that keeps the latest operation line and charge line per operation. Each batch emits, prices and stores only the
    affected operations. In the result, an amount that overflows its column is null, but the row and status are kept.
    """

    feeds = (OPERATION_FEED, CHARGE_FEED)
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        settings: StreamSettings,
        prices: PriceList,
        tolerance: Decimal = ONE_CENT,
    ) -> None:
        super().__init__(spark, settings)
        self.prices = prices.pinned()
        self.tolerance = tolerance
        self.control = self.keyed_table("control", STORED_CONTROL, "operation_id")

    def transform(
        self, operation_lines_df: DataFrame, charge_lines_df: DataFrame
    ) -> DataFrame:
        operations_df = parse_lines(operation_lines_df, OPERATION_FEED).selectExpr(
            "operation_id",
            f"struct(exported_at, line_id, {', '.join(OPERATIONS.columns[1:])}) AS operation",
        )
        charges_df = parse_lines(charge_lines_df, CHARGE_FEED).selectExpr(
            "operation_id", "struct(exported_at, line_id, actual_fee) AS charge"
        )
        return (
            union_all([operations_df, charges_df])
            .filter("operation_id IS NOT NULL")
            .groupBy("operation_id")
            .agg(F.expr("max(operation) AS operation"), F.expr("max(charge) AS charge"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_df = batch_df.filter("operation IS NOT NULL").selectExpr(
            "operation_id",
            "operation.*",
            "charge.actual_fee",
            "charge IS NOT NULL AS has_charge",
        )
        updates_df = compare_fees(
            self.prices.price(latest_df, WIDE_MONEY), self.tolerance, WIDE_MONEY
        )
        self.follow(self.control.upsert(updates_df, batch_id), batch_id)

    def follow(self, updates_df: DataFrame, batch_id: int) -> None:
        """Hook for subclasses to update derived tables from the control rows upserted by a batch."""

    def result(self) -> DataFrame:
        return coerce_to_schema(self.control.read(), CONTROL)


class LiveDailySummary(LiveControl):
    """Incrementally maintains the ten measures per day and product.

    Each batch subtracts the previous versions of its rows, adds the new ones, and writes only the affected groups.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: StreamSettings,
        prices: PriceList,
        tolerance: Decimal = ONE_CENT,
    ) -> None:
        super().__init__(spark, settings, prices, tolerance)
        schema = StructType(
            [*(CONTROL.schema[column] for column in DAILY_GROUP_KEYS), *MEASURES]
        )
        self.summary = self.keyed_table(
            "summary", schema.add("group_key", "string"), "group_key"
        )

    def follow(self, updates_df: DataFrame, batch_id: int) -> None:
        additions_df, retractions_df = (
            df.selectExpr(
                *DAILY_GROUP_KEYS,
                *(
                    f"{sign}{expr} AS {name}"
                    for name, expr in ADDITIVE_MEASURES.items()
                ),
            )
            for sign, df in (
                ("+", updates_df),
                ("-", self.control.replaced_by(updates_df, batch_id)),
            )
        )
        group_key = to_json(struct(*DAILY_GROUP_KEYS))
        deltas_df = checkpoint(
            roll_up(additions_df.union(retractions_df), DAILY_GROUP_KEYS).withColumn(
                "group_key", group_key
            )
        )
        previous_df = self.summary.replaced_by(deltas_df, batch_id)
        self.summary.upsert(
            roll_up(
                union_all([previous_df, deltas_df]), ["group_key", *DAILY_GROUP_KEYS]
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.summary.read().filter("operations > 0").drop("group_key")


class LiveTopCases(LiveControl):
    """Maintains the review queue of the top `n` deviations.

    Extra candidates are buffered beyond the top `n` to replace cases as they are resolved. The buffer ends with a
    cutoff marker: every deviation that sorts before the marker is guaranteed to be in the stored list. The control
    table is rescanned only when enough cases are resolved for the marker to enter the top `n`.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: StreamSettings,
        prices: PriceList,
        tolerance: Decimal = ONE_CENT,
        n: int = DEFAULT_TOP_N,
    ) -> None:
        super().__init__(spark, settings, prices, tolerance)
        self.n = n
        schema = StructType([STORED_CONTROL[column] for column in CASE_COLUMNS])
        self.cases = self.batch_table(
            "cases", schema.add("position", "long").add("is_cutoff", "boolean")
        )

    def follow(self, updates_df: DataFrame, batch_id: int) -> None:
        previous_df = self.cases.read_last(before=batch_id).drop("position")
        unchanged_df = previous_df.filter("NOT is_cutoff").join(
            updates_df, "operation_id", "left_anti"
        )
        ranked_df = checkpoint(
            self._leaders(
                union_all(
                    [
                        unchanged_df,
                        previous_df.filter("is_cutoff"),
                        _select_cases(updates_df),
                    ]
                )
            )
        )
        if not ranked_df.filter(f"is_cutoff AND position <= {self.n}").isEmpty():
            ranked_df = self._leaders(_select_cases(self.control.read()))
        self.cases.write(ranked_df, batch_id)

    def result(self) -> DataFrame:
        return coerce_to_schema(
            self.cases.read_last().filter(f"position <= {self.n}").drop("is_cutoff"),
            CONTROL,
        )

    def _leaders(self, cases_df: DataFrame) -> DataFrame:
        """Rank cases up to the cutoff marker. If they exceed the buffer, the first excess case becomes the marker."""
        max_rows = RESERVE_FACTOR * self.n + 1
        window = "OVER (ORDER BY priority_amount DESC, operation_id, is_cutoff DESC)"
        return (
            cases_df.orderBy(*review_order(), desc("is_cutoff"))
            .limit(max_rows)
            .selectExpr(
                "*",
                f"bigint(row_number() {window}) AS position",
                f"bool_or(is_cutoff) {window} AS is_cut",
            )
            .filter("is_cutoff OR NOT is_cut")
            .withColumn("is_cutoff", F.expr(f"is_cutoff OR position = {max_rows}"))
        )


def _select_cases(control_df: DataFrame) -> DataFrame:
    return deviations(control_df).selectExpr(*CASE_COLUMNS, "false AS is_cutoff")
