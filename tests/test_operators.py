"""Tests that compare the skew-safe operators with their naive equivalents."""

import re
from datetime import date
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lag, row_number, spark_partition_id

from feeproof.functions.statistics import exceeds_base_rate
from feeproof.operators import joins, key_sets
from feeproof.operators.components import connected_components
from feeproof.operators.ordering import (
    Descending,
    add_running_columns,
    to_sort_columns,
    with_serial_ids,
)
from feeproof.operators.series import fill_gaps
from feeproof.sources.files import exists
from feeproof.sources.scratch import Workspace, spool
from tests.brute_force import find_connected_components
from tests.comparison import assert_tables_equal
from tests.rows import collect_sorted_tuples
from tests.sessions import configured, get_query_plan


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing and auto-broadcast joins so small test tables span multiple partitions."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, settings):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with half of its rows on one hot key, a quarter on null, and the rest in small groups."""
    return spark.range(2000).selectExpr(
        "string(id) AS operation_id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 4 = 1 THEN string(id % 101) END AS group",
        "CAST(id % 7 - 2.5 AS DECIMAL(18, 2)) AS amount",
        "IF(id % 5 = 0, NULL, id) AS note",
    )


@pytest.mark.parametrize("by", [[], ["group"]])
def test_running_columns_match_window_functions(skewed, many_partitions, by):
    sort_keys = [Descending("amount"), "operation_id"]
    window = Window.partitionBy(*by).orderBy(desc("amount"), "operation_id")
    expected_df = skewed.withColumns(
        {
            "position": row_number().over(window).cast("long"),
            "so_far": F.sum("amount").over(window),
            "last_note": lag("note").over(window),
        }
    )
    actual_df = add_running_columns(
        skewed,
        sort_keys,
        by=by,
        running={"so_far": "amount"},
        previous={"last_note": "note"},
    )
    assert_tables_equal(actual_df, expected_df)
    partition_sizes = collect_sorted_tuples(
        actual_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert max(partition_sizes)[0] < 2000 / 4


def test_running_columns_handle_nulls_and_microsecond_timestamps(
    skewed, many_partitions
):
    df = skewed.withColumn("at", expr("timestamp_micros(note % 50)"))
    sort_keys = [Descending("group"), "operation_id"]
    position = (
        row_number()
        .over(Window.partitionBy("at").orderBy(*to_sort_columns(sort_keys)))
        .cast("long")
    )
    assert_tables_equal(
        add_running_columns(df, sort_keys, by=["at"]),
        df.withColumn("position", position),
    )


def test_running_columns_shuffle_input_once(skewed):
    plan = get_query_plan(
        add_running_columns(skewed, ["operation_id"], running={"so_far": "amount"})
    )
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan, re.MULTILINE
    )
    assert (
        sum("operation_id" in columns for columns in exchange_inputs) == 1
        and "ExistingRDD" not in plan
    )


@pytest.mark.parametrize("size", [0, 1, 3])
def test_running_columns_with_fewer_rows_than_partitions(spark, many_partitions, size):
    assert collect_sorted_tuples(add_running_columns(spark.range(size), ["id"])) == [
        (n, n + 1) for n in range(size)
    ]


def test_serial_ids_are_not_truncated_to_padding_width(spark):
    ids = dict(
        collect_sorted_tuples(
            with_serial_ids(spark.range(101), ["id"], "serial", "%_", digits=2),
            "id",
            "serial",
        )
    )
    assert (ids[0], ids[98], ids[100]) == ("%_01", "%_99", "%_101")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_broadcast_lookup(
    spark, skewed, many_partitions, monkeypatch, how
):
    lookup_df = spark.sql(
        "VALUES ('hot', 0), ('hot', 1), (NULL, 2), ('5', 0), ('unused', 0) AS t(group, least)"
    )
    broadcast_df = joins.lookup(skewed, lookup_df, ["group"], how, "amount > least")
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 4)
    salted_df = joins.lookup(skewed, lookup_df, ["group"], how, "amount > least")
    assert "Broadcast" in get_query_plan(
        broadcast_df
    ) and "Broadcast" not in get_query_plan(salted_df)
    assert_tables_equal(salted_df, broadcast_df)


def test_salted_lookup_spreads_hot_key_across_partitions(
    skewed, many_partitions, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10)
    joined_df = joins.lookup(skewed, skewed.groupBy("group").count(), ["group"])
    partitions_df = (
        joined_df.withColumn("task", spark_partition_id())
        .filter("count = 1000")
        .select("task")
        .distinct()
    )
    assert partitions_df.count() >= 6


@pytest.mark.parametrize(("partitions", "is_salted"), [("8", False), ("2000", True)])
def test_hot_key_threshold_depends_on_shuffle_partitions(spark, partitions, is_salted):
    fact_df = spark.range(20_000).selectExpr(
        "id AS operation_id", "IF(id % 250 = 0, -1, id) AS key"
    )
    with configured(spark, {"spark.sql.shuffle.partitions": partitions}):
        assert (
            "_salt"
            in get_query_plan(
                joins.salted_join(fact_df, spark.range(9).toDF("key"), ["key"])
            )
        ) == is_salted


@pytest.mark.parametrize(
    ("broadcast_limit", "filter_words"), [(1000, 1), (0, 8), (0, 16), (0, 2**21)]
)
def test_key_set_is_exact_regardless_of_filter_saturation(
    skewed, monkeypatch, broadcast_limit, filter_words
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    monkeypatch.setattr(key_sets, "FILTER_WORDS", filter_words)
    subset_df = skewed.filter("amount > 3")
    key_set = key_sets.KeySet(subset_df.union(subset_df), "note")
    assert_tables_equal(key_set.keep(skewed), subset_df.filter("note IS NOT NULL"))
    assert_tables_equal(
        key_set.drop(skewed), skewed.filter("amount <= 3 OR note IS NULL")
    )


def test_connected_components_across_arrow_batches(spark, many_partitions):
    rng = Random(3)
    nodes = rng.sample(range(10_000), 500)
    path_edges = list(zip(nodes[:150], nodes[1:151]))
    star_edges = [(nodes[200], node) for node in nodes[200:350]]
    edges = (
        path_edges
        + star_edges
        + [tuple(rng.sample(nodes[350:], 2)) for _ in range(70)]
        + path_edges[:5]
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}):
        actual_df = connected_components(
            spark.createDataFrame(pa.table(list(zip(*edges)), names=["x", "y"]))
        )
    expected = find_connected_components(nodes, edges)
    assert collect_sorted_tuples(actual_df) == sorted(
        ((node, root) for node, root in expected.items() if node != root), key=repr
    )


def test_workspace_deletes_only_its_own_spool_files(spark):
    external_df = spool(spark.range(3))
    with Workspace("trial") as workspace:
        released_df = workspace.spool(external_df)
        retained_df = workspace.spool(external_df)
        files = [df.inputFiles()[0] for df in (external_df, released_df, retained_df)]
        workspace.release(external_df, released_df)
        assert [exists(spark, path) for path in files] == [True, False, True]
    assert [exists(spark, path) for path in files] == [True, False, False]


def test_gaps_are_filled_within_each_series(spark):
    series_df = spark.sql(
        "VALUES ('a', DATE '2024-12-01', 5), ('a', DATE '2025-02-01', 7), ('b', DATE '2025-06-01', 1)"
    )
    assert collect_sorted_tuples(fill_gaps(series_df, ["col1"], "col2", "MONTH")) == [
        ("a", date(2024, 12, 1), 5),
        ("a", date(2025, 1, 1), 0),
        ("a", date(2025, 2, 1), 7),
        ("b", date(2025, 6, 1), 1),
    ]


@pytest.mark.parametrize(
    ("hits", "trials", "base_hits", "base_trials", "expected"),
    [
        (10, 12, 1, 3, False),
        (11, 12, 1, 3, True),
        (10, 12 * 10**11, 10, 3 * 10**12, False),
        (10, 12 * 10**11 - 1, 10, 3 * 10**12, True),
        (10**11, 10**11, 10**10, 10**12, True),
        (199, 1000, 1, 10, False),
        (2, 10, 0, 10, False),
        (5, 10, "NULL", "NULL", False),
    ],
)
def test_exceeds_base_rate_is_exact_at_any_scale(
    spark, hits, trials, base_hits, base_trials, expected
):
    count_exprs = (
        f"bigint({count})" for count in (hits, trials, base_hits, base_trials)
    )
    assert (
        spark.range(1).select(exceeds_base_rate(*count_exprs, sigmas=3)).first()[0]
        is expected
    )
