"""Parse dates and numbers from string columns. Malformed values become null instead of failing the job.

Spark's built-in casts are too lenient for financial data (they accept '2025' as a date and trim any control
character), so each value must first match a strict pattern. Leading and trailing spaces are allowed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr
from pyspark.sql.types import DataType, DateType, DecimalType, IntegerType

WHOLE_NUMERAL = r"[+-]?[0-9]++"
DECIMAL_NUMERAL = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"

DATE_PATTERN = r"^ *+(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T]|\z)"
INTEGER_PATTERN = rf"^ *+{WHOLE_NUMERAL} *+\z"
DECIMAL_PATTERN = rf"^ *+{DECIMAL_NUMERAL} *+\z"
SCIENTIFIC_PATTERN = rf"^ *+{DECIMAL_NUMERAL}[eE][+-]?[0-9]++ *+\z"


def blank_as_null(column: str) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return expr(f"nullif({column}, '')")


def parse_date(column: str) -> Column:
    """Parse a valid YYYY-MM-DD date, ignoring any time component after a space or 'T'."""
    return expr(
        f"IF({column} RLIKE r'{DATE_PATTERN}', try_cast(left(ltrim({column}), 10) AS DATE), NULL)"
    )


def parse_integer(column: str) -> Column:
    """Parse a 32-bit integer."""
    return expr(
        f"IF({column} RLIKE r'{INTEGER_PATTERN}', try_cast({column} AS INT), NULL)"
    )


def parse_decimal(column: str, data_type: DecimalType) -> Column:
    """Parse a decimal that fits `data_type` after rounding to its scale, half away from zero.

    For scientific notation, the magnitude is checked as a double first, because expanding a value such as
    '1e-999999999' into a decimal would stall the task.
    """
    decimal_cast = f"try_cast({column} AS {data_type.simpleString()})"
    magnitude = f"abs(try_cast({column} AS DOUBLE))"
    return expr(f"""
        CASE WHEN {column} RLIKE r'{DECIMAL_PATTERN}' THEN {decimal_cast}
             WHEN {column} RLIKE r'{SCIENTIFIC_PATTERN}' THEN
                 CASE WHEN {magnitude} < 1e-40 THEN CAST(0 AS {data_type.simpleString()})
                      WHEN {magnitude} < 1e40 THEN {decimal_cast} END
        END""")


def parse(column: str, data_type: DataType) -> Column:
    """Parse a string column as `data_type` if that is a date, decimal or integer; otherwise return it unchanged."""
    if isinstance(data_type, DateType):
        return parse_date(column)
    if isinstance(data_type, DecimalType):
        return parse_decimal(column, data_type)
    if isinstance(data_type, IntegerType):
        return parse_integer(column)
    return col(column)
