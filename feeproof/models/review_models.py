"""Random forests trained on past reviews to predict whether a fault is real, its type and the confirmed loss.

The train/test split is time-based to mirror production: operations before the cutoff are used for training and the
rest for testing. Each model is saved to `model_dir`, which must not exist yet, and is reloaded for scoring.
"""

from __future__ import annotations

from datetime import date
from math import ceil

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.base import Estimator, Transformer
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from feeproof.analytics.reviews import get_latest_reviews
from feeproof.functions.classification import IS_DEVIATION, IS_UNDERCHARGED
from feeproof.functions.statistics import DEFAULT_SEED
from feeproof.models.features import FEATURES
from feeproof.sources.scratch import checkpoint, spool

IS_FAULT_CASE = f"{IS_DEVIATION} OR is_real"

TRAINING_CUTOFF = date(2025, 5, 1)
TRAINING_ROWS_PER_TASK = 100_000
FOREST = {
    "numTrees": 30,
    "maxDepth": 7,
    "minInstancesPerNode": 3,
    "featureSubsetStrategy": "0.5",
}


def score_real_issues(
    features: DataFrame,
    incidents: DataFrame,
    model_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Score each operation with the probability that a review would find a real billing fault."""
    dataset = _split(_with_latest_reviews(features, incidents), "int(is_real)", cutoff)
    scored = _predict_fraction(dataset, model_dir, seed, default=0.5)
    return scored.selectExpr("operation_id", "split", "label", "prediction AS score")


def predict_confirmed_losses(
    features: DataFrame,
    incidents: DataFrame,
    model_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict the share and amount of each undercharge that a review would confirm as a loss."""
    undercharges = _with_latest_reviews(features.filter(IS_UNDERCHARGED), incidents)
    loss_share = "nvl2(confirmed_loss, least(greatest(double(confirmed_loss) / double(potential_loss), 0), 1), NULL)"
    return _predict_fraction(
        _split(undercharges, loss_share, cutoff), model_dir, seed, default=1.0
    ).selectExpr(
        "operation_id",
        "potential_loss",
        "split",
        "label",
        "prediction AS predicted_share",
        "prediction * potential_loss AS predicted_loss",
    )


def suggest_issue_types(
    features: DataFrame,
    incidents: DataFrame,
    model_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict the most likely issue type for each deviation and confirmed fault."""
    cases = _with_latest_reviews(features, incidents).filter(IS_FAULT_CASE)
    dataset = _split(cases, "IF(is_real, issue_type, NULL)", cutoff)
    train_df, constant_label = _build_training_set(dataset)
    if train_df is None:
        predictions = dataset.withColumn(
            "predicted_type", lit(constant_label).cast("string")
        )
    else:
        indexer = StringIndexer(
            inputCol="label", outputCol="class", stringOrderType="alphabetAsc"
        ).fit(train_df)
        classifier = RandomForestClassifier(labelCol="class", seed=seed, **FOREST)
        decoder = IndexToString(
            inputCol="prediction", outputCol="predicted_type", labels=indexer.labels
        )
        predictions = _fit_and_save(
            indexer.transform(train_df), [classifier, decoder], model_dir
        ).transform(dataset)
    return predictions.select("operation_id", "split", "label", "predicted_type")


def select_fault_cases(matched: DataFrame, incidents: DataFrame) -> DataFrame:
    """Select deviations and confirmed faults, the only rows `suggest_issue_types` needs features for."""
    return (
        _with_latest_reviews(matched, incidents)
        .filter(IS_FAULT_CASE)
        .select(*matched.columns)
    )


def _with_latest_reviews(features: DataFrame, incidents: DataFrame) -> DataFrame:
    return features.join(get_latest_reviews(incidents), "operation_id", "left")


def _split(df: DataFrame, label_expr: str, cutoff: date) -> DataFrame:
    split_expr = f"IF(label IS NULL, 'unlabelled', IF(operation_date < DATE '{cutoff}', 'train', 'test'))"
    labelled = df.withColumn("label", expr(label_expr)).withColumn(
        "split", expr(split_expr)
    )
    return spool(
        labelled.selectExpr(
            "operation_id", "potential_loss", "split", "label", *FEATURES
        ),
        "features",
    )


def _predict_fraction(
    dataset: DataFrame, model_dir: str, seed: int, default: float
) -> DataFrame:
    """Add `prediction`, the expected value of a label in [0, 1], or `default` if there is no training data."""
    train_df, constant_label = _build_training_set(dataset)
    if train_df is None:
        return dataset.withColumn(
            "prediction",
            lit(default if constant_label is None else float(constant_label)),
        )
    model = _fit_and_save(
        train_df, [RandomForestRegressor(seed=seed, **FOREST)], model_dir
    )
    return model.transform(dataset).withColumn(
        "prediction", expr("least(greatest(prediction, 0), 1)")
    )


def _build_training_set(dataset: DataFrame) -> tuple[DataFrame | None, object]:
    """Return `(train_df, None)`, `(None, label)` if the label is constant, or `(None, None)` without training rows.

    Random forests sample per partition, so rows are partitioned and sorted by id only. Otherwise, changing a test
    row could move training rows between files and alter the model.
    """
    train_df = dataset.filter("split = 'train'")
    count, min_label, max_label = train_df.selectExpr(
        "count(*)", "min(label)", "max(label)"
    ).first()
    if min_label == max_label:
        return None, min_label
    num_partitions = ceil(count / TRAINING_ROWS_PER_TASK)
    return (
        checkpoint(
            train_df.repartition(num_partitions, "operation_id").sortWithinPartitions(
                "operation_id"
            )
        ),
        None,
    )


def _fit_and_save(
    train_df: DataFrame, stages: list[Estimator | Transformer], model_dir: str
) -> PipelineModel:
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    Pipeline(stages=[assembler, *stages]).fit(train_df).save(model_dir)
    return PipelineModel.load(model_dir)
