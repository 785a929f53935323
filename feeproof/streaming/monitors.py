"""Streaming monitors for early detection of billing anomalies and data quality issues in the export feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, datediff, expr, struct, to_json
from pyspark.sql.types import StructType

from feeproof.functions.calendar import MICROSECONDS_PER_HOUR, utc_date, utc_slot
from feeproof.functions.parsing import parse_date
from feeproof.functions.pricing import IS_POSTED
from feeproof.operators.feeds import get_accepted_lines, bad_columns
from feeproof.operators.key_sets import KeySet
from feeproof.operators.stacking import union_all
from feeproof.schemas import CHARGE_FEED, OPERATION_FEED
from feeproof.sources.scratch import checkpoint
from feeproof.streaming.job import StreamJob, StreamSettings
from feeproof.streaming.lines import deduplicate_lines

# Sentinel key for the row that holds the latest charge event time. It cannot collide with a valid operation id.
CLOCK_KEY = "''"


class OverdueCharges(StreamJob):
    """Alerts on posted operations whose first charge is late or still missing after `hours` hours.

    The clock is event time (the charge feed's latest `exported_at`), so a stalled feed raises no false alerts and a
    replay produces the same alerts. Late-arriving data can retract an alert.

    Each batch stores only the clock and the timestamps of the affected operations. Overdue status is computed at read
    time, so advancing the clock rewrites no operation rows.
    """

    feeds = (OPERATION_FEED, CHARGE_FEED)
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        settings: StreamSettings,
        existing_charges_df: DataFrame,
        hours: int = 48,
    ) -> None:
        super().__init__(spark, settings)
        self.charged_ids = existing_charges_df.select("operation_id")
        self.deadline = f"timestamp_micros(unix_micros(posted_at) + {hours * MICROSECONDS_PER_HOUR})"
        times_ddl = "operation_id string, posted_at timestamp, first_charge_at timestamp, last_charge_at timestamp"
        self.times = self.keyed_table(
            "times", StructType.fromDDL(times_ddl), "operation_id"
        )

    def transform(
        self, operation_lines_df: DataFrame, charge_lines_df: DataFrame
    ) -> DataFrame:
        postings_df = operation_lines_df.filter(
            f"operation_id != '' AND {IS_POSTED}"
        ).selectExpr("operation_id", "exported_at AS posted_at")
        charges_df = charge_lines_df.filter("operation_id != ''").selectExpr(
            f"explode(array(operation_id, {CLOCK_KEY})) AS operation_id",
            "exported_at AS charged_at",
        )
        return (
            union_all([postings_df, charges_df])
            .groupBy("operation_id")
            .agg(
                expr("min(posted_at) AS posted_at"),
                expr("min(charged_at) AS first_charge_at"),
                expr("max(charged_at) AS last_charge_at"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.times.upsert(
            batch_df.filter(f"posted_at IS NOT NULL OR operation_id = {CLOCK_KEY}"),
            batch_id,
        )

    def result(self) -> DataFrame:
        # Drop operations known to be charged on time. The clock row has a null deadline, so it passes the filter.
        candidates_df = checkpoint(
            self.times.read().filter(
                f"coalesce(first_charge_at > {self.deadline}, true)"
            )
        )
        max_event_time = (
            candidates_df.filter(f"operation_id = {CLOCK_KEY}")
            .selectExpr("max(last_charge_at)")
            .scalar()
        )
        overdue_df = candidates_df.filter(
            coalesce("first_charge_at", max_event_time) > expr(self.deadline)
        )
        # Filter the large charges table to the few candidate keys first to avoid shuffling it.
        return overdue_df.join(
            KeySet(candidates_df).keep(self.charged_ids), "operation_id", "left_anti"
        ).selectExpr(
            "operation_id",
            "posted_at",
            "first_charge_at",
            "nvl2(first_charge_at, 'late', 'missing') AS state",
        )


class FeedHealth(StreamJob):
    """Counts invalid and backdated operation lines in 24-hour UTC windows that slide every six hours."""

    feeds = (OPERATION_FEED,)
    output_mode = "complete"

    def __init__(
        self,
        spark: SparkSession,
        settings: StreamSettings,
        backdated_after_days: int = 7,
    ) -> None:
        super().__init__(spark, settings)
        self.backdated_after_days = backdated_after_days
        self.periods = self.batch_table(
            "periods",
            "period_start timestamp, lines long, bad_lines long, bad_share double, backdated_lines long",
        )

    def transform(self, lines_df: DataFrame) -> DataFrame:
        age_days = datediff(expr(utc_date("exported_at")), parse_date("operation_date"))
        flagged_df = lines_df.select(
            "line_id",
            "exported_at",
            (bad_columns(OPERATION_FEED) != "").alias("is_bad"),
            (age_days > self.backdated_after_days).alias("is_old"),
        )
        return (
            deduplicate_lines(flagged_df)
            .groupBy(F.window("exported_at", "24 hours", "6 hours"))
            .agg(
                expr("count(*) AS lines"),
                expr("count_if(is_bad) AS bad_lines"),
                expr("count_if(is_old AND NOT is_bad) AS backdated_lines"),
            )
            .selectExpr(
                "*", "window.start AS period_start", "bad_lines / lines AS bad_share"
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.periods.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.periods.read_last()


class ZeroFeeBursts(StreamJob):
    """Sessionizes zero-fee charges per non-free tariff rule into bursts that end after `gap_hours` of inactivity.

    Lines are pre-aggregated into tumbling windows (slots) of that length. All lines in a slot belong to the same burst,
    so bursts are built from slots instead of lines, and a late line that bridges two bursts needs no special handling.
    Each batch stores only the affected slots, which are merged into bursts at read time.
    """

    feeds = (CHARGE_FEED,)
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        settings: StreamSettings,
        rules: DataFrame,
        gap_hours: int = 12,
    ) -> None:
        super().__init__(spark, settings)
        self.paying_rules = rules.filter("fee_type != 'free'").select("tariff_rule_id")
        self.gap_hours = gap_hours
        slots_ddl = "slot_key string, tariff_rule_id string, slot long, first_at timestamp, last_at timestamp, lines long"
        self.slots = self.keyed_table(
            "slots", StructType.fromDDL(slots_ddl), "slot_key"
        )

    def transform(self, lines_df: DataFrame) -> DataFrame:
        zero_fees_df = (
            get_accepted_lines(lines_df, CHARGE_FEED)
            .filter("charge_status = 'charged' AND actual_fee = 0")
            .selectExpr(
                "line_id", "exported_at", "applied_tariff_rule_id AS tariff_rule_id"
            )
        )
        return (
            deduplicate_lines(zero_fees_df)
            .groupBy(
                "tariff_rule_id",
                expr(f"{utc_slot('exported_at', self.gap_hours)} AS slot"),
            )
            .agg(
                expr("min(exported_at) AS first_at"),
                expr("max(exported_at) AS last_at"),
                expr("count(*) AS lines"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.slots.upsert(
            batch_df.withColumn("slot_key", to_json(struct("slot", "tariff_rule_id"))),
            batch_id,
        )

    def result(self) -> DataFrame:
        window = "OVER (PARTITION BY tariff_rule_id ORDER BY slot)"
        gap_micros = f"unix_micros(first_at) - unix_micros(lag(last_at) {window})"
        return (
            self.slots.read()
            .join(self.paying_rules, "tariff_rule_id", "left_semi")
            .selectExpr(
                "*",
                f"{gap_micros} > {self.gap_hours * MICROSECONDS_PER_HOUR} AS starts_burst",
            )
            .selectExpr("*", f"count_if(starts_burst) {window} AS burst")
            .groupBy("tariff_rule_id", "burst")
            .agg(
                expr("min(first_at) AS first_at"),
                expr("max(last_at) AS last_at"),
                expr("sum(lines) AS lines"),
            )
            .drop("burst")
        )
