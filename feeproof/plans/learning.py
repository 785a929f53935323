"""Machine learning queries for scoring, model fitting and forecasting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feeproof.functions.classification import IS_UNDERCHARGED
from feeproof.models import implied_tariffs, review_models
from feeproof.models.anomalies import score_anomalies
from feeproof.models.clusters import cluster_customers
from feeproof.models.factor_fit import fit_factors
from feeproof.models.features import build_review_features
from feeproof.models.forecast import forecast_volumes
from feeproof.plans.dataset import Dataset
from feeproof.sources.scratch import new_scratch_path


def real_issue_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each operation's probability of a real billing issue, using a model trained on past reviews."""
    dataset = Dataset(spark, data_dir)
    features = _build_features(dataset, dataset.matched)
    return review_models.score_real_issues(
        features, dataset.incidents, new_scratch_path(spark, "model")
    )


def issue_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each deviation's issue type so it can be routed to the right team."""
    dataset = Dataset(spark, data_dir)
    features = _build_features(
        dataset, review_models.select_fault_cases(dataset.matched, dataset.incidents)
    )
    return review_models.suggest_issue_types(
        features, dataset.incidents, new_scratch_path(spark, "model")
    )


def confirmed_loss_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict how much of each undercharge a review will confirm as a loss."""
    dataset = Dataset(spark, data_dir)
    features = _build_features(dataset, dataset.matched.filter(IS_UNDERCHARGED))
    return review_models.predict_confirmed_losses(
        features, dataset.incidents, new_scratch_path(spark, "model")
    )


def deviation_factor_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and fitted deviations for each combination of product, channel, segment and branch."""
    return fit_factors(Dataset(spark, data_dir).control)


def implied_tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the rate and fixed fee implied by the actual charges under each tariff rule."""
    dataset = Dataset(spark, data_dir)
    return implied_tariffs.fit_rule_prices(
        dataset.operations, dataset.prices, dataset.charges
    )


def tariff_reconstruction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the applied price list from the actual charges."""
    dataset = Dataset(spark, data_dir)
    return implied_tariffs.reconstruct_price_list(dataset.operations, dataset.charges)


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to six clusters based on activity and billing deviations."""
    return cluster_customers(Dataset(spark, data_dir).control)


def billable_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a forecast of each product's posted operation volume, holding out the last 28 days."""
    return forecast_volumes(Dataset(spark, data_dir).operations)


def charge_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate each charge's anomaly score relative to its customer, branch and product."""
    dataset = Dataset(spark, data_dir)
    return score_anomalies(
        dataset.operations, dataset.charges, dataset.customers, dataset.adjustments
    )


def _build_features(dataset: Dataset, matched: DataFrame) -> DataFrame:
    return build_review_features(
        matched,
        dataset.rules,
        dataset.customers,
        dataset.adjustments,
        dataset.operations,
        dataset.charges,
    )
