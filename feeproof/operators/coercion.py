"""Coerces input from any source to the declared column types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StringType

from feeproof.functions.parsing import parse
from feeproof.schemas import Table


def coerce_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Cast the columns that `df` shares with `table` to their declared types. Invalid values become null."""
    source_types = {field.name: field.dataType for field in df.schema}
    conversions = {
        field.name: (
            parse(field.name, field.dataType)
            if isinstance(source_types[field.name], StringType)
            else col(field.name).try_cast(field.dataType)
        )
        for field in table.schema
        if source_types.get(field.name, field.dataType) != field.dataType
    }
    return df.withColumns(conversions) if conversions else df
