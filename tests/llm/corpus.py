"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba ce di fo gu ha ké li mo ñu pa re si tö vu za".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\x0b\x0c\r ",
    "a",
    "A b\x1cc d\x85e",
    "\0 \0",
    "ÉÉ éé İ ß 😀😀",
    " x  y ",
]

# Column names that collide with the operators' own columns, plus some that need quoting.
CONFLICTING_COLUMNS = """row bytes spans size score scores draw copy copies target weight shard lane start count position
              fingerprint n_removed first_row _salt _place _other_0 _right_doc_id a.b `""".split()
MULTI_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(random: Random, num_words: int) -> str:
    return " ".join(
        "".join(random.choices(SYLLABLES, k=random.randint(1, 3)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(ASCII_LOWER))


def table(
    spark: SparkSession, rows: Iterable[Sequence], **column_types: pa.DataType
) -> DataFrame:
    records = [dict(zip(column_types, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(column_types)))


def documents(
    spark: SparkSession, rows: Iterable[Sequence], *extra_columns: str
) -> DataFrame:
    """Create a DataFrame with `doc_id`, `text` and a string column for each name in `extra_columns`."""
    return table(
        spark,
        rows,
        doc_id=pa.int64(),
        text=pa.string(),
        **dict.fromkeys(extra_columns, pa.string()),
    )


def add_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(
        "*", *(lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_conflicting_columns_preserved(
    result_df: DataFrame, *overwritten_columns: str
) -> None:
    assert len(set(result_df.columns)) == len(result_df.columns)
    row = result_df.first().asDict()
    assert all(
        row[name] == f"own {name}"
        for name in CONFLICTING_COLUMNS
        if name not in overwritten_columns
    )
