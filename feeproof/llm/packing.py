"""Packs tokenized documents into fixed-length training sequences by concatenating them and splitting the token stream.

The first pass tokenizes and records each document's offset within its partition. Prefix sums over the per-partition
token counts convert these to global offsets. The second pass splits at multiples of the window size, without sending
the token ids to Python again. No tokens are shuffled, and only the last sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    rpad,
    sort_array,
    struct,
    substring,
)

from feeproof.llm import arrays
from feeproof.llm.documents import null_as_empty, small_batches
from feeproof.llm.tokenizer import Encoder
from feeproof.sources.scratch import spool

WINDOW = 4096

TOKENIZED_SCHEMA = (
    "doc_id long, part long, local_offset long, doc_tokens long, ids binary"
)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, eos_id: int, window: int = WINDOW
) -> DataFrame:
    """Tokenize and pack `docs`, returning one row per segment: the part of a document that falls in one sequence.

    A document is the token ids of its `text` followed by `eos_id`; `doc_tokens` includes both. A segment holds `length`
    tokens from position `start`, as little-endian 32-bit `ids`, and begins at `offset` in sequence `sequence_id`. All
    indices are zero-based.

    A null or empty text yields only `eos_id`, and a long text spans multiple sequences. Every row is packed regardless
    of `doc_id`; duplicate rows are distinguished by `doc_offset`, their offset in the token stream. The stream follows
    the input's partition and row order. Other columns are ignored, and empty input yields no rows.
    """
    if window < 1:
        raise ValueError("window must be positive")
    spark = docs.sparkSession
    encoder = Encoder(spark, tokenizer_path)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        batch_offset = 0
        for batch in arrays.split_batches(batches, "text"):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
            metadata_columns = [
                np.full(len(batch), partition_id),
                batch_offset + offsets[:-1],
                np.diff(offsets),
            ]
            yield pa.record_batch(
                [
                    batch["doc_id"],
                    *metadata_columns,
                    arrays.to_binary_array(ids, offsets),
                ],
                _column_names(TOKENIZED_SCHEMA),
            )
            batch_offset += len(ids)

    # Materialize the tokens so both reads below see the same offsets, even if a rerun task would reorder its rows.
    texts = docs.select(col("doc_id").cast("long"), null_as_empty().alias("text"))
    with small_batches(spark):
        tokenized = spool(texts.mapInArrow(tokenize, TOKENIZED_SCHEMA), "tokens")
    partition_totals = (
        tokenized.groupBy("part")
        .agg(F.sum("doc_tokens").alias("tokens"))
        .toArrow()
        .sort_by("part")
    )
    partition_offsets = pa.table(
        {
            "part": partition_totals["part"],
            "part_start": arrays.lengths_to_offsets(
                partition_totals["tokens"].to_numpy()
            )[:-1],
        }
    )
    with_offsets = tokenized.join(
        broadcast(spark.createDataFrame(partition_offsets)), "part"
    )
    return _split_at_sequence_boundaries(
        with_offsets.withColumn("doc_offset", col("part_start") + col("local_offset")),
        window,
    )


def assemble_sequences(
    segments: DataFrame, pad_id: int, window: int = WINDOW
) -> DataFrame:
    """Concatenate segments by `sequence_id` into padded `ids`, with the unpadded `n_tokens` and segment `boundaries`."""
    boundary = struct("offset", "length", "doc_id", "start")
    grouped = segments.groupBy("sequence_id").agg(
        sort_array(collect_list(struct(boundary.alias("boundary"), "ids"))).alias(
            "pieces"
        ),
        F.sum("length").alias("n_tokens"),
    )
    ids = array_join(col("pieces.ids").cast("array<string>"), "").cast("binary")
    padded = rpad(ids, 4 * window, lit(pad_id.to_bytes(4, "little")))
    return grouped.select(
        "sequence_id",
        padded.alias("ids"),
        "n_tokens",
        col("pieces.boundary").alias("boundaries"),
    )


def _split_at_sequence_boundaries(tokenized: DataFrame, window: int) -> DataFrame:
    """Split each tokenized document into one segment per sequence it spans, based on its global `doc_offset`."""
    sequence_ids_expr = (
        f"sequence(doc_offset DIV {window}, (doc_offset + doc_tokens - 1) DIV {window})"
    )
    doc_start = col("doc_offset")
    sequence_start = col("sequence_id") * window
    segment_start = greatest(doc_start, sequence_start)
    segment_end = least(doc_start + col("doc_tokens"), sequence_start + window)
    start_in_doc = segment_start - doc_start
    length = segment_end - segment_start
    return tokenized.withColumn("sequence_id", explode(expr(sequence_ids_expr))).select(
        "doc_id",
        "doc_offset",
        "doc_tokens",
        start_in_doc.alias("start"),
        length.alias("length"),
        "sequence_id",
        (segment_start - sequence_start).alias("offset"),
        substring(
            "ids", (4 * start_in_doc + 1).cast("int"), (4 * length).cast("int")
        ).alias("ids"),
    )


def _column_names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(",")]
