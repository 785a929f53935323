"""Test shuffle and write behaviour when tables are too large to broadcast. All test data is synthetic."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Event

import pytest
from pyspark.sql import DataFrameWriter

from feeproof import reconcile
from feeproof.operators import joins, key_sets, ordering
from feeproof.operators.control import _mismatched_operation_ids
from feeproof.plans.dataset import Dataset
from feeproof.schemas import (
    CHARGE_FEED,
    CHARGES,
    CONTROL,
    OPERATION_FEED,
    OPERATIONS,
    TARIFF_RULES,
)
from feeproof.sources import monthly_tables
from feeproof.sources.csv_files import csv_path, read_typed
from feeproof.sources.scratch import spool
from tests.comparison import assert_tables_equal
from tests.rows import (
    charge,
    create_df,
    operation,
    rule,
    collect_sorted_tuples,
    write_table,
)
from tests.sessions import count_shuffled_rows

INPUTS = (OPERATIONS, TARIFF_RULES, CHARGES)
IDS = [f"op{index:03}" for index in range(200)]


@pytest.fixture
def data(spark, tmp_path, monkeypatch):
    """Create 200 operations, the last three undercharged, and set the broadcast limit to 20 rows."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 20)
    write_table(tmp_path, OPERATIONS, map(operation, IDS))
    write_table(tmp_path, TARIFF_RULES, [rule()])
    write_table(
        tmp_path,
        CHARGES,
        (charge(op_id, "60" if op_id in IDS[-3:] else "100") for op_id in IDS),
    )
    return Dataset(spark, str(tmp_path))


@pytest.fixture
def report_shuffles(monkeypatch):
    """Record, per operation-level report written, how many shuffled rows carry the ID and how many carry label columns."""
    shuffle_counts = []
    original_csv = DataFrameWriter.csv

    def csv_spy(writer, path, **options):
        if CONTROL.name in path:
            shuffle_counts.append(
                (
                    count_shuffled_rows(writer._df, "operation_id"),
                    count_shuffled_full_rows(writer._df),
                )
            )
        original_csv(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "csv", csv_spy)
    return shuffle_counts


def capture_insert_metrics(monkeypatch, metric_fn):
    """Return a dict, updated on each insert, mapping table names to `metric_fn` of the last DataFrame inserted."""
    metrics = {}
    original_insert = DataFrameWriter.insertInto

    def insert_spy(writer, table_name, **options):
        metrics[table_name] = metric_fn(writer._df)
        original_insert(writer, table_name, **options)

    monkeypatch.setattr(DataFrameWriter, "insertInto", insert_spy)
    return metrics


def count_shuffled_full_rows(df):
    return count_shuffled_rows(df, "region")


@pytest.mark.parametrize(("broadcast_limit", "filter_words"), [(60, 1), (0, 4), (0, 1)])
def test_comparing_fees_first_produces_same_control_table(
    spark, monkeypatch, broadcast_limit, filter_words
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    monkeypatch.setattr(key_sets, "FILTER_WORDS", filter_words)
    operations = [
        *map(operation, [*IDS, None, "unbilled", "no fee"]),
        operation("op199", amount="5"),
    ]
    operations += [operation(op_id, channel=None) for op_id in (None, "no rule")]
    charges = [
        charge(op_id, "100.01" if op_id in IDS[:30] else "100")
        for op_id in [*IDS, "op100", None, "stray"]
    ]
    inputs = (
        create_df(spark, OPERATIONS, *operations),
        create_df(spark, TARIFF_RULES, rule()),
        create_df(spark, CHARGES, *charges, charge("no fee", None)),
    )
    actual_df = reconcile(*inputs, whole_rows=True)
    expected_df = reconcile(*inputs)
    assert actual_df.dtypes == expected_df.dtypes and collect_sorted_tuples(
        actual_df
    ) == collect_sorted_tuples(expected_df)


def test_fee_comparison_partition_size_stays_bounded_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr(ordering, "SORT_BYTES", 12_800, raising=False)
    for count in (2000, 8000):
        priced_df = spark.range(count).selectExpr(
            "id AS operation_id", "1 AS expected_fee"
        )
        mismatched_df = _mismatched_operation_ids(
            priced_df,
            spark.range(count).selectExpr("id AS operation_id", "2 AS actual_fee"),
        )
        rows = mismatched_df.selectExpr("*", "spark_partition_id() AS task").collect()
        assert sorted(row.operation_id for row in rows) == list(range(count))
        assert max(Counter(row.task for row in rows).values()) <= 250
        assert count_shuffled_rows(mismatched_df, "operation_id") == 2 * count


def test_monthly_write_enables_concurrent_writers_and_restores_config(
    spark, data, raw, monkeypatch
):
    writer_limits = capture_insert_metrics(
        monkeypatch, lambda _: int(spark.conf.get(monthly_tables.MAX_WRITERS_KEY))
    )
    monthly_tables.replace_monthly_table(data.operations, f"{raw}.operations")
    assert writer_limits == {f"{raw}.operations": monthly_tables.MAX_CONCURRENT_WRITERS}
    assert spark.conf.get(monthly_tables.MAX_WRITERS_KEY) == "0"


def test_writer_config_is_restored_only_after_all_overlapping_writes_finish(
    spark, data, raw, monkeypatch
):
    first_started, second_started = Event(), Event()

    def get_writer_limit_after_overlap(_):
        if first_started.is_set():
            second_started.set()
            first_write.result(60)
        else:
            first_started.set()
            assert second_started.wait(60)
        return int(spark.conf.get(monthly_tables.MAX_WRITERS_KEY))

    writer_limits = capture_insert_metrics(monkeypatch, get_writer_limit_after_overlap)
    with ThreadPoolExecutor(1) as pool:
        first_write = pool.submit(
            monthly_tables.replace_monthly_table, data.operations, f"{raw}.early"
        )
        assert first_started.wait(60)
        monthly_tables.replace_monthly_table(data.operations, f"{raw}.late")
    assert writer_limits == {
        f"{raw}.{name}": monthly_tables.MAX_CONCURRENT_WRITERS
        for name in ("early", "late")
    }
    assert spark.conf.get(monthly_tables.MAX_WRITERS_KEY) == "0"


def test_scratch_csv_exports_are_compressed_and_round_trip(spark, awkward):
    exported_df = read_typed(
        spark, csv_path(awkward.as_csv(OPERATIONS), OPERATIONS.name), OPERATIONS.schema
    )
    assert {Path(path).suffix for path in exported_df.inputFiles()} == {".gz"}
    assert_tables_equal(exported_df, awkward.operations)


@pytest.mark.parametrize("labels_fit", [True, False])
def test_report_sort_partition_size_stays_bounded_as_input_grows(
    spark, monkeypatch, labels_fit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 20 if labels_fit else 0)
    monkeypatch.setattr(ordering, "SORT_BYTES", 100_000, raising=False)
    for count in (1000, 4000):
        df = spark.range(count).selectExpr("id", "repeat('x', 1000) AS label")
        sorted_df = ordering.sort_with_encoded_labels(
            df, [ordering.Descending("id")], ["label"]
        )
        rows = sorted_df.selectExpr("*", "spark_partition_id() AS task").collect()
        assert [row[:2] for row in rows] == [
            (row_id, "x" * 1000) for row_id in reversed(range(count))
        ]
        assert max(Counter(row.task for row in rows).values()) <= 125
