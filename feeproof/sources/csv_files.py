"""Read and write CSV files with a header row and RFC 4180 quoting.

Round trips preserve commas, quotes, backslashes, line breaks, leading and trailing whitespace, strings such as 'NA',
and the distinction between null (an empty field) and an empty string (""). A path may be a single file or a directory
of part files. Multiline CSV files are not splittable, so large inputs should use many part files, as `write_csv` does.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce, col, trim, try_to_date
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from feeproof.schemas import DATE, Table
from feeproof.sources.files import list_child_names, copy_file, exists
from feeproof.sources.scratch import new_scratch_path

DIALECT = {"header": True, "escape": '"'}
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Spark's CSV writer uses scientific notation for small decimals whose scale exceeds this value.
MAX_PLAIN_SCALE = 6


@dataclass(frozen=True)
class CsvStyle:
    """Read options for input files that differ from the library's own CSV format.

    date_format: a Spark datetime pattern, such as 'dd.MM.yyyy', accepted in addition to YYYY-MM-DD.
    single_line: assume that no value contains a line break, so that Spark can split a large file across tasks.
    """

    date_format: str | None = None
    single_line: bool = False

    def read(
        self, spark: SparkSession, path: str, table: Table, by_position: bool = False
    ) -> DataFrame:
        """Read a table or its feed as strings, normalizing dates that match `date_format` to YYYY-MM-DD."""
        df = read_text(
            spark, path, table.columns if by_position else None, self.single_line
        )
        date_columns = [
            field.name
            for field in table.schema
            if field.dataType == DATE and field.name in df.columns
        ]
        for name in date_columns if self.date_format else ():
            df = df.withColumn(
                name,
                coalesce(
                    try_to_date(trim(name), self.date_format).cast("string"), name
                ),
            )
        return df


STRICT_STYLE = CsvStyle()


def csv_path(directory: str, name: str) -> str:
    """Return the CSV path for the table or report `name` in `directory`."""
    return f"{directory}/{name}.csv"


def write_csv(rows: DataFrame, path: str, compression: str | None = None) -> None:
    """Overwrite `path` with one part file per partition. Reading the files in name order preserves the sort order."""
    decimal_casts = {
        field.name: col(field.name).try_cast("string")
        for field in rows.schema
        if isinstance(field.dataType, DecimalType)
        and field.dataType.scale > MAX_PLAIN_SCALE
    }
    rows.withColumns(decimal_casts).write.options(**DIALECT).csv(
        path,
        mode="overwrite",
        compression=compression,
        timestampFormat=TIMESTAMP_FORMAT,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_csv_file(rows: DataFrame, path: str) -> None:
    """Write a small DataFrame to a single CSV file in row order. Overwrite an existing file, but fail on a directory."""
    spark = rows.sparkSession
    staging_dir = new_scratch_path(spark, "csv")
    write_csv(rows.coalesce(1), staging_dir)
    (part_file,) = (
        name
        for name in list_child_names(spark, staging_dir)
        if name.startswith("part-")
    )
    copy_file(spark, f"{staging_dir}/{part_file}", path)


def read_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read columns by position using `schema`. Fail on malformed values or records with the wrong column count."""
    return _create_reader(spark, path).csv(path, schema=schema)


def read_text(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    single_line: bool = False,
) -> DataFrame:
    """Read all columns as strings, named positionally from `columns` if given, otherwise from the header."""
    reader = _create_reader(spark, path).option("multiLine", not single_line)
    if columns is None:
        return reader.csv(path, enforceSchema=False)
    return reader.csv(
        path, schema=StructType([StructField(name, StringType()) for name in columns])
    )


def read_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file with schema inference, which requires an extra pass over the data."""
    return _create_reader(spark, path).csv(path, inferSchema=True, enforceSchema=False)


def _create_reader(spark: SparkSession, path: str) -> DataFrameReader:
    if not exists(spark, path):
        raise FileNotFoundError(f"There is no CSV file at {path}")
    # Spark reads quoted empty strings as null by default. A nullValue sentinel that no file contains prevents this.
    return spark.read.options(
        **DIALECT, multiLine=True, mode="FAILFAST", nullValue=uuid.uuid4().hex
    )
