"""Test helpers for the shared SparkSession."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

# Jobs write from multiple threads. Concurrent measurements would restore each other's config overrides and leak them.
_MEASUREMENT_LOCK = Lock()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Count rows containing `column` shuffled to compute `df`, with auto-broadcast disabled to simulate large tables."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with _MEASUREMENT_LOCK, configured(df.sparkSession, settings):
        replanned_df = df.select("*")
        replanned_df.collect()
    stack = [replanned_df._jdf.queryExecution().executedPlan()]
    total = 0
    while stack:
        node = stack.pop()
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node.nodeName() == "Exchange" and column in list(node.schema().fieldNames()):
            total += node.metrics().apply("shuffleRecordsWritten").value()
    return total
