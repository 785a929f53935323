"""Schemas, primary keys and required columns of the tables and export feeds that the library reads."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
DATE = DateType()
INTEGER = IntegerType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
RATE = DecimalType(18, 8)

TARIFF_KEY = ("product_type", "operation_type", "channel", "client_segment")


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. The first column is the primary key, and only `optional` columns may be null."""

    name: str
    schema: StructType
    optional: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def required(self) -> list[str]:
        return [column for column in self.columns if column not in self.optional]


@dataclass(frozen=True, eq=False)
class Feed:
    """An unvalidated table export with a line ID, an export timestamp and the table's columns as strings.

    A record exported later supersedes earlier records with the same key. Records that share a `line_id` are duplicates.
    """

    name: str
    table: Table

    @property
    def schema(self) -> StructType:
        return _build_schema(
            line_id=LongType(),
            exported_at=TimestampType(),
            **dict.fromkeys(self.table.columns, TEXT),
        )


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


CUSTOMERS = Table(
    "customers",
    _build_schema(
        customer_id=TEXT,
        client_segment=TEXT,
        region=TEXT,
        branch_id=TEXT,
        signup_date=DATE,
        risk_profile=TEXT,
    ),
)

TARIFF_RULES = Table(
    "tariff_rules",
    _build_schema(
        tariff_rule_id=TEXT,
        product_type=TEXT,
        operation_type=TEXT,
        channel=TEXT,
        client_segment=TEXT,
        effective_from=DATE,
        effective_to=DATE,
        tariff_version=TEXT,
        fee_type=TEXT,
        rate=RATE,
        fixed_fee=MONEY,
        min_fee=MONEY,
        max_fee=MONEY,
    ),
)

OPERATIONS = Table(
    "operations",
    _build_schema(
        operation_id=TEXT,
        customer_id=TEXT,
        client_segment=TEXT,
        region=TEXT,
        branch_id=TEXT,
        operation_date=DATE,
        product_type=TEXT,
        operation_type=TEXT,
        channel=TEXT,
        amount=MONEY,
        operation_status=TEXT,
    ),
)

# The operations table in the raw namespace. Some core systems append the expected tariff rule ID to each operation.
EXPECTED_RULE = "expected_tariff_rule_id"
RAW_OPERATIONS = Table(
    OPERATIONS.name,
    StructType([*OPERATIONS.schema, StructField(EXPECTED_RULE, TEXT)]),
    optional=(EXPECTED_RULE,),
)

CHARGES = Table(
    "actual_charges",
    _build_schema(
        operation_id=TEXT,
        actual_fee=MONEY,
        actual_income=MONEY,
        applied_tariff_rule_id=TEXT,
        charge_status=TEXT,
        calculation_version=TEXT,
    ),
    optional=("applied_tariff_rule_id",),
)

ADJUSTMENTS = Table(
    "manual_adjustments",
    _build_schema(
        adjustment_id=TEXT,
        operation_id=TEXT,
        adjustment_date=DATE,
        adjustment_amount=MONEY,
        adjustment_reason=TEXT,
        approved_flag=INTEGER,
    ),
)

INCIDENTS = Table(
    "confirmed_incidents",
    _build_schema(
        case_id=TEXT,
        operation_id=TEXT,
        review_date=DATE,
        real_issue=INTEGER,
        issue_type=TEXT,
        confirmed_loss=MONEY,
        resolution_status=TEXT,
    ),
)

BILLING_RESULTS = Table(
    "billing_results",
    _build_schema(
        operation_id=TEXT,
        billed_fee=DecimalType(18, 4),
        billed_rule_id=TEXT,
        issue_type=TEXT,
        approved_exception=INTEGER,
        spot_check=INTEGER,
        adjustment_lag=INTEGER,
        review_lag=INTEGER,
        fallback_reason=TEXT,
        fallback_approved=INTEGER,
    ),
    optional=("billed_rule_id", "issue_type"),
)

BASE_PRICES = Table(
    "base_prices",
    _build_schema(
        operation_type=TEXT,
        product_type=TEXT,
        channels=ArrayType(TEXT),
        fee_type=TEXT,
        rate=RATE,
        fixed_fee=MONEY,
        min_fee=MONEY,
        max_fee=MONEY,
    ),
)

PRICE_FACTORS = Table(
    "price_factors",
    _build_schema(
        factor_name=TEXT,
        factor_kind=TEXT,
        factor=DecimalType(18, 4),
        effective_from=DATE,
        effective_to=DATE,
    ),
    optional=("effective_from", "effective_to"),
)

CONTROL = Table(
    "expected_actual_operation_level",
    _build_schema(
        **{field.name: field.dataType for field in OPERATIONS.schema},
        tariff_rule_id=TEXT,
        expected_fee=MONEY,
        actual_fee=MONEY,
        fee_diff=MONEY,
        abs_fee_diff=MONEY,
        relative_diff=DoubleType(),
        potential_loss=MONEY,
        overcharge_amount=MONEY,
        control_status=TEXT,
        is_deviation=INTEGER,
        priority_amount=MONEY,
    ),
    optional=("tariff_rule_id",),
)

# Aggregate columns that follow the grouping columns in a deviation summary.
MEASURES = _build_schema(
    operations=LongType(),
    deviations=LongType(),
    total_amount=MONEY_TOTAL,
    total_expected_fee=MONEY_TOTAL,
    total_actual_fee=MONEY_TOTAL,
    total_fee_diff=MONEY_TOTAL,
    total_potential_loss=MONEY_TOTAL,
    total_overcharge_amount=MONEY_TOTAL,
    avg_abs_fee_diff=DoubleType(),
    deviation_rate=DoubleType(),
)

RAW_TABLES = (CUSTOMERS, TARIFF_RULES, OPERATIONS, CHARGES, ADJUSTMENTS, INCIDENTS)

OPERATION_FEED = Feed("operation_feed", OPERATIONS)
CHARGE_FEED = Feed("charge_feed", CHARGES)
TARIFF_FEED = Feed("tariff_feed", TARIFF_RULES)

FEEDS = (OPERATION_FEED, CHARGE_FEED, TARIFF_FEED)
