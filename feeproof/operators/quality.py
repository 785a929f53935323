"""Data quality checks for constraints Parquet does not enforce: types, NOT NULL, primary keys and foreign keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField

from feeproof.functions.parsing import DECIMAL_NUMERAL, WHOLE_NUMERAL, parse
from feeproof.operators.coercion import coerce_to_schema
from feeproof.operators.joins import lookup
from feeproof.operators.stacking import union_all, union_with_label
from feeproof.schemas import (
    ADJUSTMENTS,
    CHARGES,
    CUSTOMERS,
    INCIDENTS,
    OPERATIONS,
    TARIFF_RULES,
    Feed,
    Table,
)
from feeproof.sources.scratch import checkpoint

# Column listing a row's validation errors, such as 'missing region,unreadable amount'; empty string for a valid row.
FAULTS = "_faults"

# Each entry is (source table, foreign key column, referenced table).
FOREIGN_KEYS = (
    (OPERATIONS, "customer_id", CUSTOMERS),
    (OPERATIONS, "operation_id", CHARGES),
    (CHARGES, "operation_id", OPERATIONS),
    (ADJUSTMENTS, "operation_id", OPERATIONS),
    (INCIDENTS, "operation_id", OPERATIONS),
    (CHARGES, "applied_tariff_rule_id", TARIFF_RULES),
)


def count_nulls(df: DataFrame, table: Table) -> DataFrame:
    """Count the nulls in each required column."""
    counts = df.selectExpr(
        *(f"count(*) - count({column}) AS {column}" for column in table.required)
    )
    return counts.unpivot([], table.required, "column_name", "nulls")


def find_key_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return null or duplicate primary key values with their row counts."""
    counts = df.groupBy(col(table.key).alias("key_value")).agg(
        F.expr("count(*) AS occurrences")
    )
    return counts.filter("occurrences > 1 OR key_value IS NULL")


def count_parse_errors(raw_df: DataFrame, table: Table) -> DataFrame:
    """Count the non-empty values that fail to parse, for each schema column present in `raw_df`."""

    def count_errors(field: StructField) -> Column:
        is_malformed = (col(field.name) != "") & parse(
            field.name, field.dataType
        ).isNull()
        return struct(
            lit(field.name).alias("column_name"),
            count_if(is_malformed).alias("unreadable"),
        )

    return raw_df.select(
        inline(
            array(*(count_errors(f) for f in table.schema if f.name in raw_df.columns))
        )
    )


def parse_with_faults(raw_df: DataFrame, table: Table) -> DataFrame:
    """Parse string columns to their schema types and add the FAULTS column. Each value is parsed once."""
    parsed = coerce_to_schema(
        raw_df.withColumns({f"_has_{name}": isnotnull(name) for name in table.columns}),
        table,
    )
    missing = (when(~col(f"_has_{name}"), f"missing {name}") for name in table.required)
    malformed = (
        when(col(f"_has_{name}") & isnull(name), f"unreadable {name}")
        for name in table.columns
    )
    return parsed.select(
        *raw_df.columns, concat_ws(",", *missing, *malformed).alias(FAULTS)
    )


def count_load_faults(inputs: Mapping[str, tuple[Table, DataFrame]]) -> DataFrame:
    """Count missing values, malformed values and duplicate keys per column of each named input, in one pass.

    Inputs must come from `parse_with_faults`. Only the key and FAULTS columns are read.
    """

    def column_stats_sql(name: str, table: Table, field: StructField) -> str:
        def sum_sql(expr: str, condition: str) -> str:
            return f"coalesce(sum({expr}) FILTER (WHERE table_name = '{name}' AND {condition}), 0L)"

        def fault_count_sql(fault: str) -> str:
            return sum_sql(
                "count", f"find_in_set('{fault} {field.name}', {FAULTS}) > 0"
            )

        missing = "0L" if field.name in table.optional else fault_count_sql("missing")
        malformed = (
            "0L"
            if isinstance(field.dataType, StringType)
            else fault_count_sql("unreadable")
        )
        duplicates = (
            sum_sql("count - 1", "key IS NOT NULL") if field.name == table.key else "0L"
        )
        counts = (
            f"{missing} AS missing, {malformed} AS unreadable, {duplicates} AS repeated"
        )
        return (
            f"struct('{name}' AS table_name, '{field.name}' AS column_name, {counts})"
        )

    def count_violations(table: Table, df: DataFrame) -> DataFrame:
        # Count keys and faults separately, so each key is shuffled with one counter instead of two per column.
        groups = df.groupingSets([[table.key], [FAULTS]], table.key, FAULTS).count()
        return groups.withColumnRenamed(table.key, "key").filter(
            f"count > 1 OR {FAULTS} != ''"
        )

    violations = union_with_label(
        {name: count_violations(table, df) for name, (table, df) in inputs.items()}
    )
    columns = (
        column_stats_sql(name, table, field)
        for name, (table, _) in inputs.items()
        for field in table.schema
    )
    return violations.selectExpr(f"inline(array({', '.join(columns)}))")


def find_duplicate_keys(df: DataFrame, feed: Feed) -> DataFrame:
    """Return the duplicate keys in a feed. Lines without a key are reported under the empty string.

    `lines` > `distinct_lines` indicates redelivered lines; `distinct_contents` > 1 indicates corrections or conflicts.
    """
    key, *value_cols = feed.table.columns
    df = df.selectExpr(
        "line_id",
        f"coalesce({key}, '') AS key_value",
        *(f"coalesce({name}, '') AS {name}" for name in value_cols),
    )
    # Counting keys first is cheap and limits the full column comparison to the few duplicates.
    candidate_keys = (
        df.groupBy("key_value").count().filter("count > 1 OR key_value = ''")
    )
    return (
        lookup(
            df,
            checkpoint(candidate_keys),
            ["key_value"],
            "left_semi",
            spread_by="line_id",
        )
        .groupBy("key_value", *value_cols)
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("count(DISTINCT line_id) AS distinct_lines"),
        )
        .groupBy("key_value")
        .agg(
            F.expr("sum(lines) AS lines"),
            F.expr("sum(distinct_lines) AS distinct_lines"),
            F.expr("count(*) AS distinct_contents"),
        )
    )


def find_foreign_key_violations(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return one row per source row and violated foreign key. Null foreign keys are ignored."""

    def find_orphans(source: Table, column: str, target: Table) -> DataFrame:
        references = (
            tables[source]
            .selectExpr(f"{source.key} AS row_id", f"{column} AS missing_value")
            .dropna()
        )
        target_keys = tables[target].selectExpr(f"{target.key} AS missing_value")
        # The primary key is unique, but any other join key may be skewed.
        if column == source.key:
            orphans = references.join(target_keys, "missing_value", "left_anti")
        else:
            orphans = lookup(
                references,
                target_keys,
                ["missing_value"],
                "left_anti",
                spread_by="row_id",
            )
        return orphans.selectExpr(
            f"'{source.name}' AS table_name",
            "row_id",
            f"'{target.name}' AS target_table",
            "missing_value",
        )

    return union_all(find_orphans(*foreign_key) for foreign_key in FOREIGN_KEYS)


def infer_column_types(raw_df: DataFrame) -> DataFrame:
    """Infer the narrowest type (integer, number, date or text) that fits each string column's non-empty values."""

    def profile_column(position: int, name: str) -> Column:
        type_sql = f"""
            CASE bit_or(kind_{position})
                WHEN 1 THEN 'integer' WHEN 2 THEN 'number' WHEN 3 THEN 'number' WHEN 4 THEN 'date' ELSE 'text' END"""
        return struct(
            lit(name).alias("column_name"),
            F.expr(f"{position} AS position"),
            F.expr(f"{type_sql} AS kind"),
            F.expr(f"count(kind_{position}) AS filled"),
        )

    names = dict(enumerate(raw_df.columns, 1))
    type_bits = raw_df.toDF(*(f"value_{position}" for position in names)).selectExpr(
        *(
            f"{_type_bit_sql(f'value_{position}')} AS kind_{position}"
            for position in names
        )
    )
    return type_bits.select(
        inline(array(*(profile_column(*column) for column in names.items())))
    )


def _type_bit_sql(column: str) -> str:
    """Build SQL for a value's type bit: 1 for a plain integer, 2 decimal, 4 date, 8 other text, null if empty."""
    return rf"""
        CASE WHEN {column} RLIKE r'^{WHOLE_NUMERAL}\z' THEN 1
             WHEN {column} RLIKE r'^{DECIMAL_NUMERAL}\z' THEN 2
             WHEN {column} LIKE '____-__-__' AND string(try_cast({column} AS DATE)) = {column} THEN 4
             WHEN {column} != '' THEN 8 END"""
