"""Streaming ingestion jobs that validate export lines, store the valid ones and quarantine the rest."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feeproof.jobs.concurrency import run_concurrently
from feeproof.operators.feeds import (
    LINE_COLUMNS,
    get_accepted_lines,
    latest,
    latest_first_order,
    get_rejected_lines,
)
from feeproof.operators.tariffs import PriceList
from feeproof.schemas import CHARGE_FEED, CHARGES, OPERATION_FEED, TEXT
from feeproof.streaming.job import StreamJob, StreamSettings
from feeproof.streaming.lines import deduplicate_lines

PRICED_SCHEMA = """line_id long, exported_at timestamp, operation_id string, operation_date date, amount decimal(18, 2),
                   tariff_rule_id string, expected_fee decimal(18, 2)"""


class PricedOperations(StreamJob):
    """Prices each accepted operation line and appends it exactly once."""

    feeds = (OPERATION_FEED,)
    output_mode = "append"

    def __init__(
        self, spark: SparkSession, settings: StreamSettings, prices: PriceList
    ) -> None:
        super().__init__(spark, settings)
        self.prices = prices.pinned()
        self.priced = self.batch_table("priced", PRICED_SCHEMA)
        self.quarantine = self.batch_table(
            "quarantine", OPERATION_FEED.schema.add("bad_columns", TEXT)
        )

    def transform(self, lines_df: DataFrame) -> DataFrame:
        return deduplicate_lines(lines_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            self.priced.write(
                self.prices.price(get_accepted_lines(batch_df, OPERATION_FEED)),
                batch_id,
            )
            self.quarantine.write(
                get_rejected_lines(batch_df, OPERATION_FEED), batch_id
            )
        finally:
            batch_df.unpersist()

    def result(self) -> DataFrame:
        return self.priced.read_all()


class ChargesUpsert(StreamJob):
    """Upserts into a copy of the charges table. Each row records its source line, so older lines never overwrite it."""

    feeds = (CHARGE_FEED,)
    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        settings: StreamSettings,
        existing_charges_df: DataFrame,
    ) -> None:
        super().__init__(spark, settings)
        schema = StructType(
            [*CHARGES.schema, *(CHARGE_FEED.schema[column] for column in LINE_COLUMNS)]
        )
        self.charges = self.keyed_table(
            "charges", schema, "operation_id", latest_first_order()
        )
        self.quarantine = self.keyed_table(
            "quarantine", CHARGE_FEED.schema.add("bad_columns", TEXT), "line_id"
        )
        self.charges.seed(
            existing_charges_df.selectExpr(
                "*", "bigint(NULL) AS line_id", "timestamp(NULL) AS exported_at"
            )
        )

    def transform(self, lines_df: DataFrame) -> DataFrame:
        return lines_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_by_table = {
            self.charges: latest(
                get_accepted_lines(batch_df, CHARGE_FEED), "operation_id"
            ),
            self.quarantine: get_rejected_lines(batch_df, CHARGE_FEED).distinct(),
        }
        run_concurrently(
            self.spark,
            (
                partial(table.upsert, df, batch_id)
                for table, df in updates_by_table.items()
            ),
        )

    def result(self) -> DataFrame:
        return self.charges.read().select(*CHARGES.columns, "line_id")
