"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the input table directory.
All stages except the last preserve the `documents` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feeproof.llm import jaccard_join, suffix_dedup, toxicity
from feeproof.llm.documents import read_table, small_batches
from feeproof.llm.queries import standard_mixture, standard_packing
from feeproof.sources.scratch import Workspace, spool


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labeled documents and drop those it scores as toxic."""
    with small_batches(spark):
        return toxicity.drop_toxic(
            docs, toxicity.train_from_labels(docs, read_table(spark, sf_dir, "labels"))
        )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near duplicates."""
    with small_batches(spark):
        return jaccard_join.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 50 bytes or more that also occur in a document with a lower id."""
    with small_batches(spark):
        return suffix_dedup.remove_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. A document sampled twice yields two rows."""
    return standard_mixture(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return the segments of the packed training sequences with their ids."""
    return standard_packing(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_dedup", remove_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (final_name, final_stage) = STAGES
    with Workspace("corpus") as workspace:
        for _, stage in upstream_stages:
            previous_docs, docs = docs, workspace.spool(stage(spark, docs, sf_dir))
            workspace.release(previous_docs)
        return spool(final_stage(spark, docs, sf_dir), final_name)
