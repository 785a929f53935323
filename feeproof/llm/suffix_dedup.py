"""Exact substring deduplication: removes byte spans that already appear in an earlier document.

The goal follows Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022). Substring equality is
determined only by `prefix_doubling`. However, most suffixes in a corpus are unique, and sorting them all would need
many times the corpus size in scratch space. As a prefilter, each window gets an anchor: its minimum-hash substring
(Schleimer et al., "Winnowing", 2003). Equal windows have equal anchors, so a window whose anchor appears in no other
document cannot be a duplicate and is excluded from the sort. Hash collisions add work but never change the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    inline,
    length,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from feeproof.llm import arrays
from feeproof.llm.documents import (
    null_as_empty,
    restore_passthrough_columns,
    alias_passthrough_columns,
    with_row_key,
)
from feeproof.llm.prefix_doubling import find_repeated_spans
from feeproof.llm.shared_keys import KeyProfile, Occurrences
from feeproof.sources.scratch import Workspace, short_lived_shuffles, spool

MIN_BYTES = 50
# Chunk size, in windows, for hashing and for splitting long candidate ranges into excerpts.
STRETCH = 2**16
# Up to this many copies of a passage are co-located; larger groups are salted to limit skew.
COPIES_TOGETHER = 64
# Extra key bits beyond those needed for the anchor count, giving a false positive rate of about 1 in 1,000.
SPARE_BITS = 10
# Each sort pass has a shuffle budget equal to the size of the anchor shuffle, with a minimum of MIN_SCRATCH_BYTES.
ANCHOR_BYTES = 12
MIN_SCRATCH_BYTES = 2**27

CANDIDATES = "row long, candidates array<struct<start: long, stop: long, family: long>>"
OUTPUTS = ("n_bytes", "n_removed", "spans", "kept_bytes", "kept_text")


def mark_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Mark bytes covered by a `min_bytes`-long substring that also occurs in a document with a lower `doc_id`.

    Returns every row with these columns added, replacing any existing columns of the same name:

    - `n_bytes`: the UTF-8 size of `text`, and `n_removed`: the number of duplicate bytes;
    - `spans`: the maximal duplicate ranges, as zero-based, half-open (`start`, `stop`) byte offsets;
    - `kept_bytes`: the remaining bytes, and `kept_text`: the same without partial characters at span boundaries.

    Substrings are matched against the original input and never cross document boundaries. Matches within a document
    or between rows with the same id are ignored. Null ids sort last, and null texts are treated as empty. Identical
    rows get identical results, and empty input produces empty output. There is no limit on text length.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    keyed_df = with_row_key(
        alias_passthrough_columns(docs, "doc_id", "text")
    ).withColumn("bytes", null_as_empty().cast("binary"))
    with short_lived_shuffles(docs.sparkSession), Workspace("suffixes") as workspace:
        key_profile = KeyProfile(
            keyed_df.withColumn("text", null_as_empty()),
            partial(_anchor_runs, min_bytes),
            workspace,
        )
        key_bits = key_profile.total.bit_length() + SPARE_BITS
        candidates = workspace.spool(
            key_profile.shared(
                _with_locality_key,
                partial(_merge_runs, min_bytes),
                CANDIDATES,
                key_bits,
            )
        )
        scratch_bytes = max(key_profile.total * ANCHOR_BYTES, MIN_SCRATCH_BYTES)
        spans_df = spool(
            _merged(
                find_repeated_spans(
                    _extract_excerpts(keyed_df, candidates),
                    min_bytes,
                    scratch_bytes,
                    workspace,
                )
            ),
            "spans",
        )

    marked_df = (
        keyed_df.join(spans_df, "row", "left")
        .withColumn("spans", coalesce("spans", array()))
        .withColumns(
            {
                "n_bytes": length("bytes").cast("long"),
                "n_removed": expr(
                    "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start)"
                ),
                "kept_bytes": expr(_concat_gaps_sql("low", "high")).cast("binary"),
                "kept_text": expr(
                    _concat_gaps_sql(
                        _utf8_boundary_sql("low", "+"), _utf8_boundary_sql("high", "-")
                    )
                ),
            }
        )
    )
    return restore_passthrough_columns(marked_df, docs, *OUTPUTS)


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Replace `text` with its `kept_text` and recompute `n_chars` if present, preserving all rows and columns.

    Texts without duplicate spans, including nulls, are unchanged. Fully duplicated texts become empty strings.
    """
    marked_df = mark_repeats(
        alias_passthrough_columns(docs, "doc_id", "text", "n_chars"), min_bytes
    )
    has_repeats = size("spans") > 0
    updates = {"text": when(has_repeats, col("kept_text")).otherwise(col("text"))}
    if "n_chars" in docs.columns:
        n_chars = length("kept_text").cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = when(has_repeats, n_chars).otherwise(col("n_chars"))
    return restore_passthrough_columns(marked_df.withColumns(updates), docs)


def _anchor_runs(min_bytes: int, texts: pa.Array) -> list[np.ndarray]:
    """Return the anchor hash, text index, start offset and window count of each run of windows sharing an anchor."""
    data, offsets = arrays.get_byte_buffers(texts)
    anchor_bytes = max(1, min_bytes * 16 // 25)
    word_bytes = min(8, anchor_bytes)
    runs = [np.empty((4, 0), np.int64)]
    for chunk_start in range(0, len(data) - min_bytes + 1, STRETCH):
        words = arrays.pack_byte_windows(
            data[chunk_start : chunk_start + STRETCH + min_bytes - 1], word_bytes
        )
        hashes = arrays.reduce_windows(
            words,
            anchor_bytes,
            lambda left, right: arrays.mix64(left) + right,
            word_bytes,
        )
        anchors = arrays.reduce_windows(
            arrays.mix64(hashes), min_bytes - anchor_bytes + 1, np.minimum
        )
        text_indices = arrays.parent_indices(
            np.diff(offsets.clip(chunk_start, chunk_start + len(anchors)))
        )
        boundaries = arrays.run_boundaries(anchors, text_indices)
        first = boundaries[:-1]
        text_idx = text_indices[boundaries[:-1]]
        # Exclude windows that cross into the next text.
        windows = (
            np.minimum(
                boundaries[1:], offsets[text_idx + 1] - min_bytes + 1 - chunk_start
            )
            - first
        )
        runs.append(
            np.stack(
                [
                    anchors[first],
                    text_idx,
                    chunk_start + first - offsets[text_idx],
                    windows,
                ]
            )[:, windows > 0]
        )
    return list(np.hstack(runs))


def _with_locality_key(runs: Occurrences) -> list[np.ndarray]:
    """Append a partition key that tends to co-locate copies of a run, salted to limit skew."""
    salt = arrays.mix64(runs.row) % -(-runs.count // COPIES_TOGETHER)
    return [*runs.details, runs.first_row + salt]


def _merge_runs(
    min_bytes: int, row, start, windows, family
) -> Iterator[pa.RecordBatch]:
    """Merge each document's candidate runs into byte ranges, bridging gaps where a split would save no bytes."""
    # Offset each document into its own range of positions so that all can be merged in one vectorised pass.
    position = arrays.factorize(row)[0] << 33 | start
    order = np.argsort(position)
    position = position[order]
    row = row[order]
    start = start[order]
    family = family[order]
    max_end = np.maximum.accumulate(position + windows[order])
    is_new_range = np.concatenate(
        [[True], position[1:] > max_end[:-1] + min_bytes // 2]
    )
    boundaries = arrays.run_boundaries(is_new_range.cumsum(), start // STRETCH)
    first, last = boundaries[:-1], boundaries[1:] - 1
    stop = start[first] + max_end[last] - position[first] + min_bytes - 1
    locality_key = arrays.chain_hash(
        family[(first + last) // 2], start[first] // STRETCH
    )
    ranges = pa.StructArray.from_arrays(
        [start[first], stop, locality_key], ["start", "stop", "family"]
    )
    row_offsets = arrays.run_boundaries(row[first])
    yield pa.record_batch(
        {
            "row": row[first][row_offsets[:-1]],
            "candidates": pa.ListArray.from_arrays(row_offsets, ranges),
        }
    )


def _extract_excerpts(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Extract the bytes of each candidate range, partitioned and sorted by the locality key `family`."""
    excerpts_df = (
        docs.select("row", coalesce("doc_id", lit(2**63 - 1)).alias("age"), "bytes")
        .join(candidates, "row")
        .select("row", "age", "bytes", inline("candidates"))
        .selectExpr(
            "row",
            "age",
            "start",
            "family",
            "substring(bytes, int(start) + 1, int(stop - start)) AS bytes",
        )
    )
    return excerpts_df.repartition("family").sortWithinPartitions("family")


def _merged(spans_df: DataFrame) -> DataFrame:
    """Sort and merge each row's overlapping or adjacent spans. Spans never nest, so their ends are also sorted."""
    starts_sql = (
        "filter(spans, (span, n) -> n = 0 OR span.start > get(spans, n - 1).stop).start"
    )
    stops_sql = "filter(spans, (span, n) -> n = size(spans) - 1 OR span.stop < get(spans, n + 1).start).stop"
    return (
        spans_df.groupBy("row")
        .agg(sort_array(collect_set(struct("start", "stop"))).alias("spans"))
        .selectExpr(
            "row",
            f"zip_with({starts_sql}, {stops_sql}, (a, b) -> struct(a AS start, b AS stop)) AS spans",
        )
    )


def _concat_gaps_sql(start: str, stop: str) -> str:
    """Build SQL that concatenates the bytes from `start` to `stop` of each gap (`low`, `high`) between spans."""
    gap_starts = "array_prepend(spans.stop, 0L)"
    gap_stops = "array_append(spans.start, bigint(length(bytes)))"
    substring_sql = (
        f"string(substring(bytes, int({start}) + 1, int(({stop}) - ({start}))))"
    )
    return f"array_join(zip_with({gap_starts}, {gap_stops}, (low, high) -> {substring_sql}), '')"


def _utf8_boundary_sql(offset: str, direction: str) -> str:
    """Build SQL that aligns a byte offset to a UTF-8 character boundary, skipping up to three continuation bytes."""
    positions = [f"{offset} {direction} {n}" for n in range(4)]
    cases = (
        f"WHEN substring(bytes, int({pos}) + 1, 1) NOT BETWEEN X'80' AND X'BF' THEN {pos}"
        for pos in positions[:3]
    )
    return f"CASE {' '.join(cases)} ELSE {positions[3]} END"
