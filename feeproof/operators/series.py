"""Daily and monthly time series. Each has one row per date, so its size is bounded regardless of data volume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def fill_gaps(df: DataFrame, by: Sequence[str], date_col: str, unit: str) -> DataFrame:
    """Add rows for the missing days or months (`unit`) within each `by` series, with 0 in all other columns."""
    step = f"INTERVAL 1 {unit}"
    gap_end = f"coalesce(lead({date_col}) OVER (PARTITION BY {', '.join(by)} ORDER BY {date_col}) - {step}, {date_col})"
    value_cols = [column for column in df.columns if column not in (*by, date_col)]
    return (
        df.selectExpr("*", f"{gap_end} AS _until")
        .selectExpr("*", f"explode(sequence({date_col}, _until, {step})) AS _date")
        .selectExpr(
            *by,
            f"_date AS {date_col}",
            *(f"IF(_date = {date_col}, {col}, 0) AS {col}" for col in value_cols),
        )
    )
