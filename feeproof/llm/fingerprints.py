"""Similarity digests: compact fingerprints for estimating how much content two texts share.

The method follows Roussev, "Data Fingerprinting with Similarity Digests" (2010). Every 64-byte window of a text is
ranked by the rarity of its entropy class. The locally rarest windows are selected as features and inserted, in order,
into a sequence of small Bloom filters. Similarity is the bit overlap between two fingerprints' filters beyond what is
expected by chance. For a long text, the fingerprint is about 4% of its size.

Null text is treated as empty and has an empty fingerprint. A text shorter than one window is a single feature. Texts
may be of any length. Rarity ties go to the first window, so equal texts always have equal fingerprints.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from feeproof.llm import arrays
from feeproof.llm.documents import (
    null_as_empty,
    restore_passthrough_columns,
    alias_passthrough_columns,
)

WINDOW = 64
# Entropy is measured in thousandths of a window's maximum. Windows at or below WEAK_CLASS are uninformative.
CLASSES = 1001
WEAK_CLASS = 100
# Each run of WINDOW consecutive windows votes for its rarest. A window needs this many votes to become a feature.
MIN_VOTES = 16

FILTER_BITS = 2048
BITS_PER_FEATURE = 5
FEATURES_PER_FILTER = 160
# An overlap is significant only if it exceeds chance by this many standard deviations and by nearly one feature's bits.
NOISE_SIGMAS = 4

# Texts are processed in chunks of this many bytes so that they stay in the CPU cache.
STRETCH = 2**17


def fit_rarity_ranks(docs_df: DataFrame) -> tuple[int, ...]:
    """Rank entropy classes by their window count across all texts, with 0 as the rarest.

    Fingerprints are comparable only if they were built with the same ranks, so store the ranks alongside them.
    """

    def compute_histogram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CLASSES + 1, np.int64)
        for batch in arrays.split_batches(batches, "text", STRETCH):
            counts += np.bincount(
                _classify_windows(*arrays.get_byte_buffers(batch["text"])),
                minlength=CLASSES + 1,
            )
        yield pa.record_batch(
            {"entropy": np.arange(CLASSES), "windows": counts[:CLASSES]}
        ).filter(counts[:CLASSES] > 0)

    histograms_df = docs_df.select(null_as_empty().alias("text")).mapInArrow(
        compute_histogram, "entropy long, windows long"
    )
    window_counts = dict(histograms_df.groupBy("entropy").sum("windows").collect())
    rarest_first = sorted(
        range(CLASSES),
        key=lambda level: (level <= WEAK_CLASS, window_counts.get(level, 0), -level),
    )
    return tuple(np.argsort(rarest_first).tolist())


def fingerprint(text: Column | str, rarity_ranks: Sequence[int]) -> Column:
    """Compute a text's fingerprint as a Base64-encoded sequence of Bloom filters."""

    @arrow_udf("string")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        ranks = np.array([*rarity_ranks, CLASSES], np.int32)
        chunks = (
            _compute_digests(texts[start:stop], ranks)
            for start, stop in arrays.chunk_ranges(texts, STRETCH)
        )
        return pa.array([digest for chunk in chunks for digest in chunk], pa.string())

    return fingerprint_udf(null_as_empty(text))


def likeness(one: Column | str, other: Column | str) -> Column:
    """Estimate the containment of the smaller fingerprint in the larger, from 0 to 1.

    Equal fingerprints score 1, even if empty; otherwise an empty fingerprint scores 0. Null is treated as empty.
    """

    @arrow_udf("double")
    def similarity_udf(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(_fingerprint_similarity, left.to_pylist(), right.to_pylist()),
            pa.float64(),
        )

    return similarity_udf(null_as_empty(one), null_as_empty(other))


def with_fingerprints(
    docs_df: DataFrame, rarity_ranks: Sequence[int] | None = None
) -> DataFrame:
    """Add or replace the `fingerprint` column. By default, rarity ranks are fitted on `docs_df`."""
    digest = fingerprint("text", rarity_ranks or fit_rarity_ranks(docs_df))
    return restore_passthrough_columns(
        alias_passthrough_columns(docs_df, "text").withColumn("fingerprint", digest),
        docs_df,
        "fingerprint",
    )


def entropy_classes(data: np.ndarray) -> np.ndarray:
    """Compute the entropy class of each sliding window. `data` must hold at least `WINDOW` bytes.

    Entropy is updated incrementally from the in-window counts of the entering and leaving bytes. The deltas are
    integers, so the running sum is exact and equal windows get the same class regardless of position.
    """
    matches_before, matches_after = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, WINDOW):
        is_equal = (data[distance:] == data[:-distance]).view(np.uint8)
        matches_before[distance:] += is_equal
        matches_after[:-distance] += is_equal
    probs = np.arange(1, WINDOW + 1) / WINDOW
    terms = np.rint(
        -probs * np.log2(probs) / np.log2(WINDOW) * (CLASSES - 1) * 2**16
    ).astype(np.int32)
    gains = np.diff(terms, prepend=np.int32(0))
    deltas = gains.take(matches_before)
    deltas[WINDOW:] -= gains.take(matches_after[:-WINDOW])
    return deltas.cumsum(dtype=np.int32)[WINDOW - 1 :] >> 16


def _classify_windows(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the entropy class of the window starting at each byte, or `CLASSES` if it overruns its text."""
    classes = np.full(len(data), CLASSES, np.int16)
    for start in range(0, len(data) - WINDOW + 1, STRETCH):
        chunk_classes = entropy_classes(data[start : start + STRETCH + WINDOW - 1])
        classes[start : start + len(chunk_classes)] = chunk_classes
    tail_lengths = np.minimum(np.diff(offsets), WINDOW - 1)
    classes[arrays.concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = CLASSES
    return classes


def _select_features(
    data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return the offsets of windows with at least `MIN_VOTES` votes. Windows of different texts are never compared."""
    classes = np.concatenate(
        [np.full(WINDOW - 1, CLASSES, np.int16), _classify_windows(data, offsets)]
    )
    position_bits = (STRETCH + WINDOW).bit_length()
    chunk_votes = [np.empty((2, 0), np.int64)]
    for start in range(0, len(data), STRETCH):
        keys = (
            ranks.take(classes[start : start + STRETCH + WINDOW - 1]) << position_bits
        )
        minima = arrays.reduce_windows(
            keys | np.arange(len(keys), dtype=np.int32), WINDOW, np.minimum
        )
        boundaries = arrays.run_boundaries(minima)
        chunk_votes.append(
            [
                start + minima[boundaries[:-1]].astype(np.int64) % 2**position_bits,
                np.diff(boundaries),
            ]
        )
    minima, votes = np.hstack(chunk_votes)
    run_starts = arrays.run_boundaries(minima)[:-1]
    return minima[run_starts][np.add.reduceat(votes, run_starts) >= MIN_VOTES] - (
        WINDOW - 1
    )


def _compute_digests(texts: pa.Array, ranks: np.ndarray) -> list[bytes]:
    # Pad short texts to one window with a byte that never occurs in UTF-8.
    padded = [
        text and text.ljust(WINDOW, b"\xff")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    data, offsets = arrays.get_byte_buffers(pa.array(padded, pa.large_binary()))
    positions = _select_features(data, offsets, ranks)
    words = arrays.pack_byte_windows(data)
    hashes = np.zeros(len(positions), np.int64)
    for step in range(0, WINDOW, 8):
        hashes = arrays.mix64(hashes ^ words[positions + step])
    text_indices = np.searchsorted(offsets, positions, "right") - 1
    distinct_indices = arrays.first_occurrence_indices(
        arrays.factorize(hashes ^ arrays.mix64(text_indices))[0]
    )

    counts = np.bincount(text_indices[distinct_indices], minlength=len(texts))
    filter_offsets = arrays.lengths_to_offsets(-(-counts // FEATURES_PER_FILTER))
    filter_indices = (
        arrays.concat_ranges(filter_offsets[:-1] * FEATURES_PER_FILTER, counts)
        // FEATURES_PER_FILTER
    )
    bits = np.zeros((filter_offsets[-1], FILTER_BITS), bool)
    for i in range(BITS_PER_FEATURE):
        bits[
            filter_indices, hashes[distinct_indices] // FILTER_BITS**i % FILTER_BITS
        ] = True
    filters = np.packbits(bits, axis=1)
    return [
        base64.b64encode(filters[start:stop].tobytes())
        for start, stop in zip(filter_offsets, filter_offsets[1:])
    ]


def _fingerprint_similarity(one: str, other: str) -> float:
    """Return the mean best-match score of the smaller fingerprint's filters in the larger, weighted by set bits."""
    if one == other or not one or not other:
        return float(one == other)
    decoded = map(base64.b64decode, sorted([one, other]))
    digests = [
        np.frombuffer(data, "<u8").reshape(-1, FILTER_BITS // 64) for data in decoded
    ]
    with_popcounts = [
        (digest, np.bitwise_count(digest).sum(axis=1, dtype=float))
        for digest in digests
    ]
    (small, small_bits), (large, large_bits) = sorted(
        with_popcounts, key=lambda pair: pair[1].sum()
    )
    total = 0.0
    for words, bits in zip(small, small_bits):
        expected_overlap = bits * large_bits / FILTER_BITS
        excess = np.bitwise_count(words & large).sum(axis=1) - expected_overlap
        stddev = np.sqrt(
            expected_overlap * (1 - bits / FILTER_BITS) * (1 - large_bits / FILTER_BITS)
        )
        is_significant = excess > np.maximum(
            NOISE_SIGMAS * stddev, BITS_PER_FEATURE - 1
        )
        total += (
            bits
            * (
                is_significant
                * excess
                / (np.minimum(bits, large_bits) - expected_overlap)
            ).max()
        )
    return min(total / small_bits.sum(), 1.0)
