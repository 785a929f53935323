"""Streaming deduplication of resent export lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_lines(lines_df: DataFrame) -> DataFrame:
    """Deduplicate by `line_id`, no matter how late duplicates arrive. Every id seen is kept in state.

    Unlike an aggregation, streaming deduplication has no map-side combine, so a line resent endlessly by a stuck
    exporter would skew the shuffle onto one task. To avoid this, duplicates are first dropped within each Arrow batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch["line_id"], return_index=True)
            yield batch.take(first_indices)

    return lines_df.mapInArrow(deduplicate_batches, lines_df.schema).dropDuplicates(
        ["line_id"]
    )
