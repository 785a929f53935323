"""Trains a toxicity classifier from confirmed toxic examples and unlabelled text (PU learning).

Training minimises the non-negative risk of Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk
Estimator" (2017). Unlabelled text is treated as negative, with the loss corrected for the toxic fraction given by the
class prior. A corrected loss below zero indicates overfitting and triggers a gradient ascent step. No labelled
negative examples are required.

Features are the words of the full text and their prefixes, which approximate stems. Every feature that is significantly
more frequent in the examples than in the corpus is selected. All examples and unlabelled texts are hash-partitioned
into bags of bounded size, NumPy classifiers are trained on one bag of each kind, and their weights are averaged.

Scores depend only on the text, and null texts are treated as empty. Training texts are deduplicated, since duplicates
add no evidence, but every row is scored. With no examples or no informative features, every document scores 0.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    log,
    when,
    xxhash64,
)

from feeproof.llm import arrays
from feeproof.llm.documents import (
    get_consistent_labels,
    null_as_empty,
    restore_passthrough_columns,
    alias_passthrough_columns,
)
from feeproof.llm.words import Words, hash_strings
from feeproof.operators.joins import fits_broadcast, lookup
from feeproof.sources.scratch import Workspace, short_lived_shuffles

PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…"
STEM_BYTES = range(3, 11)
NO_FEATURE = 0

# Limits on the average bag of toxic examples, in rows and in feature values (12 bytes each). These set the bag count.
MAX_EXAMPLES = 20_000
MAX_EXAMPLE_VALUES = 2**22
BAG_ROWS = 50_000
# Feature selection uses smaller batches because each word expands into several candidate features.
COUNTING_BYTES = 2**21
# Feature selection thresholds: document frequency in the examples, log-likelihood ratio and estimated precision.
MIN_EXAMPLES = 2
MIN_EVIDENCE = 3.0
MIN_PRECISION = 0.5

STEPS = 300
LEARNING_RATE = 0.1
# L1 regularisation strength. The penalty scales with 1 / sqrt(example count), like the noise in the risk estimate.
SPARSITY = 0.018
THRESHOLD = 0.5

VECTORS = "draw long, features array<int>, amounts array<float>"


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with sorted feature hashes, one weight per feature, and a bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse feature matrix for `rows` documents, in coordinate (COO) format."""

    rows: int
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each document's features with `weights`."""
        return np.bincount(self.row, self.value * weights[self.column], self.rows)

    def gradient(self, logit_grads: np.ndarray, columns: int) -> np.ndarray:
        """Return the mean gradient for the weights followed by the bias, given each document's logit gradient."""
        return (
            np.append(
                np.bincount(self.column, self.value * logit_grads[self.row], columns),
                logit_grads.sum(),
            )
            / self.rows
        )


def train_from_labels(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train with the `docs` whose `labels` (`doc_id`, `toxic`) are all 1 as positives and all `docs` as unlabelled.

    The class prior is the positive fraction of the distinct labelled texts, which assumes they are a random sample.
    Null ids and null or conflicting labels are ignored. See `train` for `max_examples`.
    """
    with Workspace("toxicity") as workspace:
        hashes_df = docs.select(
            "doc_id", xxhash64(null_as_empty()).alias("draw")
        ).distinct()
        labelled_df = workspace.spool(
            get_consistent_labels(labels, "toxic").join(hashes_df, "doc_id")
        )
        text_labels_df = labelled_df.groupBy("draw").agg(
            F.max("label").cast("int").alias("label")
        )
        prior = text_labels_df.agg(avg("label")).first()[0] or 0.0
        toxic_ids_df = workspace.spool(
            labelled_df.filter("label").select("doc_id").distinct()
        )
        examples = lookup(
            docs.select("doc_id", "text"),
            toxic_ids_df,
            ["doc_id"],
            "left_semi",
            spread_by="text",
        )
        return train(examples, docs, prior, max_examples)


def train(
    examples: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Train on deduplicated toxic `examples` and `unlabelled` texts, where `prior` is the latter's toxic fraction.

    Feature selection and fitting use both datasets in full. Each classifier takes up to about `max_examples` examples;
    larger sets are split across several classifiers.
    """
    if not 0 <= prior <= 1:
        raise ValueError("prior must lie between 0 and 1")
    examples, unlabelled = (
        df.select(null_as_empty().alias("text")) for df in (examples, unlabelled)
    )
    with Workspace("toxicity") as workspace:
        examples, unlabelled = workspace.spool(examples.distinct()), _deduplicate_texts(
            unlabelled, workspace
        )
        corpus_count = unlabelled.count()
        features = _select_features(examples, unlabelled, corpus_count, prior)
        if not len(features):
            return ToxicityModel(features, np.empty(0), -math.inf)

        toxic = workspace.spool(_vectorize(examples, features))
        example_count, nonzero_count = toxic.selectExpr(
            "count(*)", "sum(size(features))"
        ).first()
        num_toxic_bags = math.ceil(
            max(example_count / max_examples, nonzero_count / MAX_EXAMPLE_VALUES)
        )
        num_corpus_bags = math.ceil(corpus_count / BAG_ROWS)
        params = _fit_bagged(
            toxic,
            num_toxic_bags,
            _vectorize(unlabelled, features),
            num_corpus_bags,
            len(features),
            prior,
        )
    return ToxicityModel(features, params[:-1], float(params[-1]))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace a `score` column ranging from 0 to 1. Scores at or above THRESHOLD are classified as toxic."""

    @arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        weighted_sums = [
            _featurize(texts[start:stop], model.features).times(model.weights)
            for start, stop in arrays.chunk_ranges(texts)
        ]
        return pa.array(_sigmoid(np.concatenate(weighted_sums) + model.bias))

    return restore_passthrough_columns(
        alias_passthrough_columns(docs, "text").withColumn(
            "score", score_udf(null_as_empty())
        ),
        docs,
        "score",
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows classified as toxic, preserving the input columns."""
    return restore_passthrough_columns(
        score(alias_passthrough_columns(docs, "text"), model).filter(
            col("score") < THRESHOLD
        ),
        docs,
    )


def fit(
    toxic: SparseMatrix, unlabelled: SparseMatrix, columns: int, prior: float
) -> np.ndarray:
    """Minimise the non-negative risk with sigmoid loss using Adam. Return non-negative weights followed by the bias."""
    params, first_moment, second_moment = np.zeros((3, columns + 1))
    l1_penalty = np.append(
        np.full(columns, SPARSITY * prior / math.sqrt(toxic.rows)), 0
    )
    for step in range(1, STEPS + 1):
        toxic_scores, unlabelled_scores = (
            _sigmoid(matrix.times(params) + params[-1])
            for matrix in (toxic, unlabelled)
        )
        toxic_gradient = prior * toxic.gradient(
            toxic_scores * (1 - toxic_scores), columns
        )
        clean_risk = unlabelled_scores.mean() - prior * toxic_scores.mean()
        clean_gradient = (
            unlabelled.gradient(unlabelled_scores * (1 - unlabelled_scores), columns)
            - toxic_gradient
        )
        gradient = l1_penalty + (
            clean_gradient - toxic_gradient if clean_risk >= 0 else -clean_gradient
        )

        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.001 * (gradient**2 - second_moment)
        params -= (
            LEARNING_RATE
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-12)
        )
        params[:-1] = np.maximum(params[:-1], 0)
    return params


def _deduplicate_texts(texts: DataFrame, workspace: Workspace) -> DataFrame:
    """Deduplicate on `text`. If the duplicate hashes can be broadcast, unique texts are not shuffled."""
    hashed_df = texts.withColumn("draw", xxhash64("text"))
    duplicate_hashes_df = workspace.spool(
        hashed_df.groupBy("draw").count().filter("count > 1").select("draw")
    )
    if not fits_broadcast(duplicate_hashes_df):
        return workspace.spool(texts.distinct())
    unique_df, duplicates_df = (
        hashed_df.join(broadcast(duplicate_hashes_df), "draw", how).select("text")
        for how in ("anti", "semi")
    )
    return unique_df.union(workspace.spool(duplicates_df.distinct()))


def _fit_bagged(
    toxic: DataFrame,
    num_toxic_bags: int,
    corpus: DataFrame,
    num_corpus_bags: int,
    columns: int,
    prior: float,
) -> np.ndarray:
    """Run `fit` on each pair of bags and average the parameters. The side with fewer bags reuses them round-robin."""
    num_pairs = max(num_toxic_bags, num_corpus_bags)

    def group_by_pair(vectors_df: DataFrame, num_bags: int) -> GroupedData:
        pair_ids = expr(
            f"sequence(pmod(draw, {num_bags}), {num_pairs - 1}, {num_bags})"
        )
        return vectors_df.withColumn("pair", explode(pair_ids)).groupBy("pair")

    def fit_pair(examples: pa.Table, unlabelled: pa.Table) -> pa.Table:
        weights = np.empty(0)
        if len(examples) and len(unlabelled):
            weights = fit(
                *(
                    _vectors_to_matrix(bag.sort_by("draw"))
                    for bag in (examples, unlabelled)
                ),
                columns,
                prior,
            )
        return pa.table({"feature": np.arange(len(weights)), "weight": weights})

    cogrouped = group_by_pair(toxic, num_toxic_bags).cogroup(
        group_by_pair(corpus, num_corpus_bags)
    )
    weights_df = cogrouped.applyInArrow(fit_pair, "feature long, weight double")
    # Average as decimals so the result does not depend on summation order.
    mean_weight = (
        avg(col("weight").cast("decimal(18, 9)")).cast("double").alias("weight")
    )
    return (
        weights_df.groupBy("feature")
        .agg(mean_weight)
        .toArrow()
        .sort_by("feature")["weight"]
        .to_numpy()
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _word_features(words: Words) -> np.ndarray:
    """Hash each distinct word and its prefixes, one row per feature type; NO_FEATURE where the word is too short."""
    normalised = pc.utf8_lower(pc.utf8_trim(words.vocabulary, PUNCTUATION))
    data, offsets = arrays.get_byte_buffers(normalised)
    data = np.append(data, np.zeros(STEM_BYTES.stop, np.uint8))
    lengths = np.diff(offsets)
    hashes = [hash_strings(normalised)]
    prefix_hash = np.zeros(len(normalised), np.int64)
    for size in range(1, STEM_BYTES.stop):
        prefix_hash = arrays.mix64(prefix_hash + data[offsets[:-1] + size - 1])
        if size in STEM_BYTES:
            hashes.append(np.where(lengths >= size, prefix_hash, NO_FEATURE))
    return np.stack(hashes)


def _build_count_matrix(words: Words, columns: np.ndarray) -> SparseMatrix:
    """Build log-scaled term frequencies. `columns` maps each distinct word's features to column indices, or -1."""
    has_feature = (columns >= 0).any(axis=0)[words.codes]
    column = columns.astype(np.int32)[:, words.codes[has_feature]]
    cells, counts = arrays.value_counts(
        (words.owners[has_feature] << 32 | column)[column >= 0]
    )
    return SparseMatrix(
        len(words.lengths),
        cells >> 32,
        cells & (2**32 - 1),
        np.log2(1 + counts.astype(np.float32)),
    )


def _featurize(texts: pa.Array, features: np.ndarray) -> SparseMatrix:
    words = Words(texts)
    return _build_count_matrix(
        words, arrays.lookup_sorted(features, _word_features(words))
    )


def _select_features(
    examples: DataFrame, unlabelled: DataFrame, corpus_count: int, prior: float
) -> np.ndarray:
    """Return the sorted hashes of all features that distinguish the examples from the corpus."""
    example_count = examples.count()
    if example_count < MIN_EXAMPLES or not corpus_count:
        return np.empty(0, np.int64)

    candidates_df = _document_frequencies(examples, "toxic").filter(
        f"feature != {NO_FEATURE} AND toxic >= {MIN_EXAMPLES}"
    )
    counts_df = candidates_df.join(
        _document_frequencies(unlabelled, "anywhere"), "feature", "left"
    )
    observed = col("toxic")
    expected = coalesce("anywhere", lit(1.0)) * example_count / corpus_count
    log_likelihood_ratio = when(
        observed > expected, observed * log(observed / expected) - observed + expected
    ).otherwise(0)
    selected_df = counts_df.filter(
        (log_likelihood_ratio >= MIN_EVIDENCE)
        & (observed * prior / expected >= MIN_PRECISION)
    )
    with Workspace("toxicity") as workspace, short_lived_shuffles(
        examples.sparkSession
    ):
        return np.sort(
            workspace.spool(selected_df.select("feature"))
            .toArrow()["feature"]
            .to_numpy()
        )


def _document_frequencies(texts: DataFrame, name: str) -> DataFrame:
    """Count the texts containing each `feature`, returning the count in column `name`."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "text", COUNTING_BYTES):
            words = Words(batch["text"])
            hashes = _word_features(words)
            columns, unique_hashes = arrays.factorize(hashes.ravel())
            counts = np.bincount(
                _build_count_matrix(words, columns.reshape(hashes.shape)).column,
                minlength=len(unique_hashes),
            )
            yield pa.record_batch({"feature": unique_hashes, "n": counts})

    return (
        texts.mapInArrow(count_features, "feature long, n long")
        .groupBy("feature")
        .agg(F.sum("n").alias(name))
    )


def _vectorize(texts: DataFrame, features: np.ndarray) -> DataFrame:
    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "text"):
            matrix = _featurize(batch["text"], features)
            offsets = arrays.lengths_to_offsets(
                np.bincount(matrix.row, minlength=matrix.rows)
            )
            list_arrays = [
                pa.ListArray.from_arrays(offsets, values)
                for values in (matrix.column.astype(np.int32), matrix.value)
            ]
            yield pa.record_batch(
                [batch["draw"], *list_arrays], ["draw", "features", "amounts"]
            )

    return texts.withColumn("draw", xxhash64("text")).mapInArrow(
        vectorize_batches, VECTORS
    )


def _vectors_to_matrix(vectors: pa.Table) -> SparseMatrix:
    row = arrays.parent_indices(pc.list_value_length(vectors["features"]).to_numpy())
    column, value = (
        pc.list_flatten(vectors[name]).to_numpy() for name in ("features", "amounts")
    )
    return SparseMatrix(len(vectors), row, column.astype(np.int64), value)
