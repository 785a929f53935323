"""Trains an n-gram language model in Spark and scores documents with it.

The model is interpolated modified Kneser-Ney, from Chen and Goodman, "An Empirical Study of Smoothing Techniques for
Language Modeling" (1998). All training n-grams are counted, without pruning. The counts are stored as sorted hash
arrays, which workers memory-map and convert to probabilities at scoring time. The arrays are never collected to the
driver, but scoring is only fast while they fit in each machine's page cache.

A text is tokenized into ASCII-lowercased words followed by one end token. A null text is treated as empty and yields
only the end token. Duplicate rows are all counted. A model trained on no documents assigns every text probability 1.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, get, lit, octet_length

from feeproof.llm import arrays
from feeproof.llm.documents import (
    null_as_empty,
    restore_passthrough_columns,
    alias_passthrough_columns,
)
from feeproof.llm.exchange import PARCELS, Exchange, assign_buckets, create_exchange
from feeproof.llm.hash_arrays import ShardedHashTable
from feeproof.llm.words import Words, hash_strings
from feeproof.sources.files import exists, qualify_path
from feeproof.sources.scratch import new_scratch_path, short_lived_shuffles

ORDER = 3
# Words never contain whitespace, so they cannot collide with the end token.
END_TOKEN = "\n"
UNKNOWN, START, FIRST_WORD = 0, 1, 2
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]
# Approximate bytes of text per distinct word in a batch.
BYTES_PER_DISTINCT_WORD = 24
# Columns per n-gram: its count, the total count of its extensions, and the number of extensions with count 1, 2 and 3+.
# Highest-order n-grams have no extensions, so they store only the first column.
NGRAM_COLUMNS = 5
# Number of high sort key bits that hold the bucket and first word id. The remaining bits hold the record's hash.
LEADING_BITS = 30

SCORES_SCHEMA = (
    "n_tokens long, n_known long, base_score double, score double, perplexity double"
)


@dataclass(frozen=True)
class LanguageModel:
    """The storage location and metadata of a trained model.

    `counts_of_counts` holds, for each order, the total count and the number of n-grams with count 1, 2, 3, 4 and 5+.
    """

    folder: str
    vocabulary_shards: int
    gram_shards: int
    train_tokens: int
    distinct_tokens: int
    counts_of_counts: list[list[int]]


def train(
    docs: DataFrame, order: int = ORDER, folder: str | None = None
) -> LanguageModel:
    """Train a model on each row's full `text` and save it to `folder` (must not exist; defaults to a scratch path)."""
    spark = docs.sparkSession
    folder = qualify_path(spark, folder or new_scratch_path(spark, "language-model"))
    if order < 1 or exists(spark, folder):
        raise ValueError("order must be positive, and the folder must not exist yet")
    texts = docs.select(null_as_empty().alias("text"))
    with short_lived_shuffles(spark):
        total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
        word_exchange = create_exchange(spark, total_bytes // BYTES_PER_DISTINCT_WORD)
        vocabulary = _vocabulary_table(folder, word_exchange.buckets)
        word_counts = texts.mapInArrow(
            partial(_emit_word_counts, word_exchange), PARCELS
        )
        word_exchange.receive(
            word_counts, partial(_write_vocabulary, vocabulary), PARCELS
        ).count()
        [[n_tokens, *count_histogram]] = _counts_of_counts(spark, [vocabulary])

        ngram_exchange = create_exchange(spark, n_tokens)
        tables = _ngram_tables(folder, ngram_exchange.buckets, order)
        ngram_counts = texts.mapInArrow(
            partial(_emit_ngrams, ngram_exchange, vocabulary, order), PARCELS
        )
        for table in reversed(tables):
            ngram_counts = ngram_exchange.receive(
                ngram_counts, partial(_write_ngrams, ngram_exchange, table), PARCELS
            )
        ngram_counts.count()
        counts_of_counts = _counts_of_counts(spark, tables)

    model = LanguageModel(
        folder,
        word_exchange.buckets,
        ngram_exchange.buckets,
        n_tokens,
        sum(count_histogram),
        counts_of_counts,
    )
    spark.range(1, numPartitions=1).select(lit(json.dumps(asdict(model)))).write.text(
        f"{folder}/description"
    )
    return model


def load(spark: SparkSession, folder: str) -> LanguageModel:
    """Load the model that `train` saved to `folder`."""
    metadata = json.loads(spark.read.text(f"{folder}/description").first()[0])
    return LanguageModel(**{**metadata, "folder": qualify_path(spark, folder)})


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the `SCORES_SCHEMA` columns to `docs`, replacing any existing columns of the same name.

    `score` is the log10 probability of the full `text`, and `perplexity` is its per-token perplexity. `n_known` of its
    `n_tokens` are in the vocabulary; out-of-vocabulary words map to a single unknown token. `base_score` is a baseline:
    the log10 probability under a unigram model with add-0.5 smoothing.
    """
    vocabulary = _vocabulary_table(model.folder, model.vocabulary_shards)
    tables = _ngram_tables(model.folder, model.gram_shards, len(model.counts_of_counts))

    @arrow_udf(SCORES_SCHEMA)
    def score_udf(texts: pa.Array) -> pa.Array:
        chunks = [
            _score_texts(model, vocabulary, tables, texts[start:stop])
            for start, stop in arrays.chunk_ranges(texts)
        ]
        return pa.concat_arrays(chunks)

    scored = (
        alias_passthrough_columns(docs, "text")
        .withColumn("scores", score_udf(null_as_empty()))
        .select("*", "scores.*")
    )
    return restore_passthrough_columns(
        scored, docs, *scored.schema["scores"].dataType.names
    )


def discounts(counts_of_counts: Sequence[int]) -> list[float]:
    """Estimate the Kneser-Ney discounts D1, D2 and D3+ from the number of n-grams with count 1, 2, 3 and 4."""
    n = [None, *counts_of_counts]
    if not all(n[1:4]):
        return FALLBACK_DISCOUNTS
    estimates = [
        k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k] for k in (1, 2, 3)
    ]
    return (
        estimates
        if all(0 < value < k for k, value in enumerate(estimates, 1))
        else FALLBACK_DISCOUNTS
    )


def _vocabulary_table(folder: str, n_shards: int) -> ShardedHashTable:
    """Return the table that maps a token's hash to its count and id."""
    return ShardedHashTable(f"{folder}/vocabulary", n_shards, columns=2, key_bytes=8)


def _ngram_tables(folder: str, n_shards: int, order: int) -> list[ShardedHashTable]:
    return [
        ShardedHashTable(
            f"{folder}/{n}-grams", n_shards, NGRAM_COLUMNS if n < order else 1
        )
        for n in range(1, order + 1)
    ]


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes, all tokens as indices into those hashes, and the token count of each text."""
    words = Words(pc.ascii_lower(texts))
    hashes = np.append(
        hash_strings(words.vocabulary), hash_strings(pa.array([END_TOKEN]))
    )
    return (
        hashes,
        np.insert(words.codes, words.lengths.cumsum(), len(hashes) - 1),
        words.lengths + 1,
    )


def _pad_with_start_tokens(
    ids: np.ndarray, lengths: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend `order - 1` start tokens to each text. Return the padded ids and the positions of the original tokens."""
    offsets = arrays.lengths_to_offsets(lengths + order - 1)
    positions = arrays.concat_ranges(offsets[:-1] + order - 1, lengths)
    padded = np.full(offsets[-1], START)
    padded[positions] = ids
    return padded, positions


def _hash_ngrams(ngrams: Sequence[np.ndarray]) -> np.ndarray:
    return reduce(
        lambda acc, ids: arrays.mix64(
            np.add(acc, ids, dtype=np.int64, casting="unsafe")
        ),
        ngrams,
        0,
    )


def _emit_word_counts(
    exchange: Exchange, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, "text"):
        hashes, codes, _ = _tokenize(batch["text"])
        yield exchange.send(hashes, hashes, np.bincount(codes))


def _write_vocabulary(
    vocabulary: ShardedHashTable, bucket: int, hashes: np.ndarray, counts: np.ndarray
) -> list:
    """Write one vocabulary shard. Frequent words get low ids, which reduces the size of the n-gram shuffles."""
    sort_indices = arrays.argsort_hashes(hashes)
    starts = arrays.run_boundaries(hashes[sort_indices])[:-1]
    counts = np.add.reduceat(counts[sort_indices], starts)
    ids = np.empty_like(starts)
    ids[np.argsort(-counts, kind="stable")] = (
        FIRST_WORD + bucket + vocabulary.shards * np.arange(len(ids))
    )
    vocabulary.write(bucket, hashes[sort_indices[starts]], np.stack([counts, ids]))
    return []


def _emit_ngrams(
    exchange: Exchange,
    vocabulary: ShardedHashTable,
    order: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, "text"):
        hashes, codes, lengths = _tokenize(batch["text"])
        ids, positions = _pad_with_start_tokens(
            vocabulary.lookup(hashes)[:, 1].take(codes), lengths, order
        )
        yield _combine_and_send_ngrams(
            exchange,
            [ids[positions - lag] for lag in reversed(range(order))],
            np.zeros(len(positions), np.uint8),
        )


def _combine_and_send_ngrams(
    exchange: Exchange, ngrams: Sequence[np.ndarray], extension_counts: np.ndarray
) -> pa.RecordBatch:
    """Combine n-gram records map-side and send them to the exchange.

    A record with an extension count of 0 increments the n-gram's own count. Otherwise the n-gram is the context of an
    extension with that count. Identical records are merged into one with a multiplicity, so frequent n-grams do not
    skew their bucket. Records are sorted by bucket and then by first word, so the first word compresses very well.
    """
    keys = _hash_ngrams(ngrams)
    bucket_bits = exchange.buckets.bit_length()
    word_bits = max(LEADING_BITS - bucket_bits, 0)
    high_bits = assign_buckets(keys, exchange.buckets) << word_bits | np.minimum(
        ngrams[0], 2**word_bits - 1, dtype=np.int64
    )
    low_bits = arrays.mix64(keys + extension_counts) & (2 ** (64 - LEADING_BITS) - 1)
    sort_indices = arrays.approx_argsort(high_bits << (64 - LEADING_BITS) | low_bits)
    columns = [
        arrays.downcast_unsigned(column).take(sort_indices)
        for column in (*ngrams, extension_counts)
    ]
    boundaries = arrays.run_boundaries(*columns)
    columns = [column.take(boundaries[:-1]) for column in columns]
    return exchange.send(_hash_ngrams(columns[:-1]), *columns, np.diff(boundaries))


def _write_ngrams(
    exchange: Exchange, table: ShardedHashTable, bucket: int, *columns: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Aggregate and write one bucket of an n-gram table, then emit its contributions to the next lower order."""
    ngrams, keys = columns[:-2], _hash_ngrams(columns[:-2])
    sort_indices = arrays.argsort_hashes(keys)
    keys, (extension_counts, multiplicity) = keys.take(sort_indices), (
        arrays.downcast_unsigned(column).take(sort_indices) for column in columns[-2:]
    )
    boundaries = arrays.run_boundaries(keys)
    increments = [
        extension_counts == 0,
        extension_counts,
        extension_counts == 1,
        extension_counts == 2,
        extension_counts > 2,
    ][: table.columns]
    sums = np.diff(
        [
            arrays.lengths_to_offsets(
                np.multiply(increment, multiplicity, dtype=np.int64)
            )[boundaries]
            for increment in increments
        ]
    )
    table.write(bucket, keys[boundaries[:-1]], sums)
    if len(ngrams) > 1:
        counts = sums[0][sums[0] > 0]
        first_indices = sort_indices[boundaries[:-1][sums[0] > 0]]
        ngrams = [ids.take(first_indices) for ids in ngrams]
        # Each n-gram increments the continuation count of its suffix and is an extension of its prefix (the context).
        lower_order_ngrams = [
            np.concatenate(pair) for pair in zip(ngrams[1:], ngrams[:-1])
        ]
        yield _combine_and_send_ngrams(
            exchange,
            lower_order_ngrams,
            np.concatenate([np.zeros_like(counts), counts]),
        )


def _counts_of_counts(
    spark: SparkSession, tables: Sequence[ShardedHashTable]
) -> list[list[int]]:
    """Finalize each table and return the sum and histogram of its counts. All tables must have the same shard count."""

    def summarize_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for table_index, table in enumerate(tables):
                table.complete(shard)
                counts = table.counts_in(shard)
                stats = [
                    counts.sum(),
                    *np.bincount(np.minimum(counts, 5), minlength=6)[1:],
                ]
                yield pa.record_batch({"number": [table_index], "figures": [stats]})

    shard_stats = spark.range(tables[0].shards).mapInArrow(
        summarize_shards, "number long, figures array<long>"
    )
    totals = shard_stats.groupBy("number").agg(
        array(*(F.sum(get("figures", n)) for n in range(6)))
    )
    return [stats for _, stats in sorted(totals.collect())]


def _score_texts(
    model: LanguageModel,
    vocabulary: ShardedHashTable,
    tables: Sequence[ShardedHashTable],
    texts: pa.Array,
) -> pa.Array:
    hashes, codes, lengths = _tokenize(texts)
    unigram_counts, ids = vocabulary.lookup(hashes).take(codes, axis=0).T
    ids, positions = _pad_with_start_tokens(ids, lengths, len(tables))

    # Start from the uniform distribution and the empty context, then interpolate from the lowest order to the highest.
    probability = np.full(len(positions), 1 / (model.distinct_tokens + 1))
    total, n1, n2, *n3_plus = model.counts_of_counts[0]
    context_stats = np.array([[total, n1, n2, sum(n3_plus)]])
    context_indices = 0
    keys = np.zeros(len(ids), np.int64)
    may_exist = ids != UNKNOWN
    for table, order_stats in zip(tables, model.counts_of_counts):
        keys = arrays.mix64(np.roll(keys, 1) + ids)
        key_codes, distinct_keys = arrays.factorize(np.where(may_exist, keys, 0))
        ngram_stats = table.lookup(distinct_keys)
        ngram_stats[distinct_keys == 0] = 0

        discount = np.array([0, *discounts(order_stats[1:5])])
        counts = ngram_stats[:, 0].take(key_codes[positions])
        # An unseen context backs off entirely to the next lower order.
        context_totals = np.maximum(context_stats[:, 0], 1)
        backoff_mass = sum(map(np.multiply, discount[1:], context_stats.T[1:])) + (
            context_stats[:, 0] == 0
        )
        probability = (
            counts
            - discount[np.minimum(counts, 3)]
            + probability * backoff_mass[context_indices]
        ) / context_totals[context_indices]

        context_stats = ngram_stats[:, 1:]
        context_indices = key_codes[positions - 1]
        is_stored = (ngram_stats[:, 0] > 0).take(key_codes) | (ids == START)
        may_exist = is_stored & np.roll(is_stored, 1)

    base_scores = np.log10(
        (unigram_counts + 0.5)
        / (model.train_tokens + 0.5 * (model.distinct_tokens + 1))
    )
    starts = arrays.lengths_to_offsets(lengths)[:-1]
    n_known, base_scores, scores = (
        np.add.reduceat(column, starts)
        for column in (np.sign(unigram_counts), base_scores, np.log10(probability))
    )
    field_names = [column.split()[0] for column in SCORES_SCHEMA.split(",")]
    return pa.StructArray.from_arrays(
        [lengths, n_known, base_scores, scores, 10 ** (-scores / lengths)], field_names
    )
