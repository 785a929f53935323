"""Tests for parsing dates and numbers from strings. The malformed values are synthetic."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from feeproof.functions.parsing import parse
from feeproof.schemas import DATE, INTEGER, MONEY, RATE
from tests.rows import collect_sorted_tuples


def parse_texts(spark, texts, data_type):
    df = spark.createDataFrame(pa.table({"text": pa.array(list(texts), pa.string())}))
    return dict(collect_sorted_tuples(df.withColumn("value", parse("text", data_type))))


def test_parses_dates(spark):
    valid = dict.fromkeys(
        ["2024-02-29", "  2024-02-29 ", "2024-02-29T99", "2024-02-29 at\nnoon"],
        date(2024, 2, 29),
    )
    valid |= {"0001-01-01": date.min, "9999-12-31": date.max}
    invalid = [
        None,
        "",
        "2025-02-29",
        "0000-01-01",
        "2025",
        "2025-1-5",
        "29.02.2024",
        "\t2024-02-29",
        "2024-02-29\n",
    ]
    invalid += ["2024-02-29t", "+2024-02-29", "12024-02-29", "٢٠٢٤-02-29"]
    assert parse_texts(spark, [*valid, *invalid], DATE) == valid | dict.fromkeys(
        invalid
    )


def test_parses_money(spark):
    valid = {
        "+40": "40",
        ".5": "0.5",
        "5.": "5",
        " 1.25e2 ": "125",
        "2.675": "2.68",
        "-0.005": "-0.01",
        "5E-3": "0.01",
    }
    valid |= {"0e999": "0", "1e-999999999999": "0", "1e0000000000002": "100"}
    valid |= {"0" * 60 + "7": "7", "0.004" + "9" * 60: "0"}
    valid |= {"9999999999999999.994": "9999999999999999.99"}
    invalid = [
        None,
        "",
        " ",
        "NaN",
        "Infinity",
        "1,204.50",
        "1 2",
        "-",
        ".",
        "e5",
        "1e",
        "1d",
        "0x10",
        "٣",
        "\t5",
        "5\n",
    ]
    invalid += ["9999999999999999.995", "1e16", "1e2147483647", "9" * 5000]
    expected = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert parse_texts(spark, expected, MONEY) == expected


def test_parses_integers(spark):
    expected = {
        "1": 1,
        " -2 ": -2,
        "1.0": None,
        "2147483648": None,
        "": None,
        "true": None,
    }
    assert parse_texts(spark, expected, INTEGER) == expected


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(-(10**22), 10**22), st.integers(-25, 3)), min_size=30
    )
)
def test_rounding_matches_python_decimal(spark, numbers):
    with localcontext(prec=80):
        values = [Decimal(digits).scaleb(exponent) for digits, exponent in numbers]
        rounded = {
            value: value.quantize(Decimal("1e-8"), ROUND_HALF_UP) for value in values
        }
    expected = {
        format(v, fmt): r if abs(r) < 10**10 else None
        for v, r in rounded.items()
        for fmt in "fe"
    }
    assert parse_texts(spark, expected, RATE) == expected
