"""Read and write path-based Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import url_encode

from feeproof.schemas import Feed, Table


def parquet_path(base_dir: str, table: Table | Feed) -> str:
    """Return the table's Parquet path under `base_dir`."""
    return f"{base_dir}/{table.name}.parquet"


def read_parquet(spark: SparkSession, base_dir: str, table: Table | Feed) -> DataFrame:
    """Read a table with its declared schema to skip schema inference."""
    return spark.read.schema(table.schema).parquet(parquet_path(base_dir, table))


def publish(df: DataFrame, path: str, split_by: str | None = None) -> DataFrame:
    """Write a new table at `path`, which must not exist yet, and return it as stored.

    `split_by` gives each value of that column its own subfolder. The column also stays in the files, since a folder
    name cannot hold every text.
    """
    if split_by:
        writer = (
            df.withColumn("part", url_encode(split_by))
            .hint("rebalance", "part")
            .write.partitionBy("part")
        )
    else:
        writer = df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
