"""Builders for small test tables. Defaults describe a posted operation of 10,000 under a 1% rule, correctly charged 100."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from feeproof.schemas import Feed, Table

KEY = {
    "product_type": "payments",
    "operation_type": "transfer",
    "channel": "app",
    "client_segment": "retail",
}
FEED_START = datetime(2025, 10, 1, tzinfo=UTC)


def operation(operation_id: str = "op", **changes: object) -> dict:
    dimensions = {"customer_id": "ada", "region": "north", "branch_id": "b1"}
    details = {
        "operation_date": "2025-02-01",
        "amount": "10000",
        "operation_status": "posted",
    }
    return {"operation_id": operation_id, **dimensions, **KEY, **details, **changes}


def rule(tariff_rule_id: str = "r1", **changes: object) -> dict:
    validity = {
        "effective_from": "2025-01-01",
        "effective_to": "2025-12-31",
        "tariff_version": "v2025",
    }
    pricing = {
        "fee_type": "rate_min_max",
        "rate": "0.01",
        "fixed_fee": "0",
        "min_fee": "0",
        "max_fee": "0",
    }
    return {"tariff_rule_id": tariff_rule_id, **KEY, **validity, **pricing, **changes}


def charge(operation_id: str = "op", fee: object = "100", **changes: object) -> dict:
    billing = {
        "applied_tariff_rule_id": "r1",
        "charge_status": "charged",
        "calculation_version": "engine_v2",
    }
    return {
        "operation_id": operation_id,
        "actual_fee": fee,
        "actual_income": fee,
        **billing,
        **changes,
    }


def make_feed_line(line_id: int, row: Mapping, hours: float | None = None) -> dict:
    """Add feed export metadata to a row. Unless `hours` is set, `exported_at` increases with `line_id`."""
    return {
        "line_id": line_id,
        "exported_at": FEED_START
        + timedelta(hours=line_id if hours is None else hours),
        **row,
    }


def arrow(table: Table | Feed, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of `table`. Dates and decimals may be passed as strings."""
    schema = to_arrow_schema(table.schema)

    def cast_value(value: object, data_type: pa.DataType) -> object:
        if value is not None and pa.types.is_decimal(data_type):
            return Decimal(value)
        return (
            date.fromisoformat(value)
            if isinstance(value, str) and pa.types.is_date(data_type)
            else value
        )

    return pa.Table.from_pylist(
        [{f.name: cast_value(row[f.name], f.type) for f in schema} for row in rows],
        schema,
    )


def create_df(spark: SparkSession, table: Table | Feed, *rows: Mapping) -> DataFrame:
    return spark.createDataFrame(arrow(table, rows))


def write_table(folder: Path, table: Table | Feed, rows: Iterable[Mapping]) -> None:
    pq.write_table(arrow(table, rows), folder / f"{table.name}.parquet")


def collect_records(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def collect_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        (tuple(row.values()) for row in collect_records(rows.select(*columns or "*"))),
        key=repr,
    )
