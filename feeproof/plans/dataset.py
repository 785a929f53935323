"""Read a directory of Parquet tables and expose them to jobs as DataFrames, CSV files or catalog views."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from feeproof import schemas
from feeproof.jobs.export import export_csv
from feeproof.operators.control import match_charges, reconcile
from feeproof.operators.tariffs import PriceList
from feeproof.schemas import Feed, Table
from feeproof.sources.catalog import create_scratch_namespace
from feeproof.sources.parquet import parquet_path, read_parquet
from feeproof.sources.scratch import new_scratch_path


def _table_property(table: Table) -> cached_property[DataFrame]:
    return cached_property(lambda dataset: dataset.read(table))


class Dataset:
    """The `<name>.parquet` tables in a directory. They are loaded lazily, so only those accessed need to exist."""

    operations = _table_property(schemas.OPERATIONS)
    charges = _table_property(schemas.CHARGES)
    rules = _table_property(schemas.TARIFF_RULES)
    customers = _table_property(schemas.CUSTOMERS)
    adjustments = _table_property(schemas.ADJUSTMENTS)
    incidents = _table_property(schemas.INCIDENTS)
    billing_results = _table_property(schemas.BILLING_RESULTS)
    base_prices = _table_property(schemas.BASE_PRICES)
    price_factors = _table_property(schemas.PRICE_FACTORS)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @cached_property
    def prices(self) -> PriceList:
        """The price list built from the tariff rules with the standard pricing convention."""
        return PriceList(self.rules)

    @cached_property
    def control(self) -> DataFrame:
        """The control table, which reconciles expected fees against actual charges."""
        return reconcile(self.operations, self.rules, self.charges)

    @cached_property
    def matched(self) -> DataFrame:
        """The control table with all columns from the effective rule and the charge."""
        return match_charges(self.prices.price(self.operations), self.charges)

    def read(self, table: Table | Feed) -> DataFrame:
        """Read a single table or feed."""
        return read_parquet(self.spark, self.folder, table)

    def read_all(self, tables: Iterable[Table | Feed]) -> dict[Table | Feed, DataFrame]:
        """Read multiple tables or feeds."""
        return {table: self.read(table) for table in tables}

    def as_csv(self, *tables: Table | Feed) -> str:
        """Export tables as CSV to a new scratch directory and return its path.

        The part files are gzipped. Values may contain newlines, so the files would not be splittable anyway.
        """
        output_dir = new_scratch_path(self.spark, "csv")
        export_csv(
            self.spark,
            {table.name: self.read(table) for table in tables},
            output_dir,
            "gzip",
        )
        return output_dir

    def as_namespace(self, *tables: Table) -> str:
        """Register tables as views in a new scratch namespace and return its name. No data is copied."""
        namespace = create_scratch_namespace(self.spark, "raw")
        for table in tables:
            path = parquet_path(self.folder, table).replace("`", "``")
            self.spark.sql(
                f"CREATE VIEW {namespace}.{table.name} AS SELECT * FROM parquet.`{path}`"
            )
        return namespace
