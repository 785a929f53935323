"""Tests for the ML models, evaluated on held-out data or against synthetic ground truth."""

from datetime import date, timedelta
from decimal import Decimal
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from feeproof import PriceList
from feeproof.models import anomalies, review_models
from feeproof.models.anomalies import score_anomalies
from feeproof.models.clusters import FEATURES, cluster_customers
from feeproof.models.factor_fit import FACTORS, fit_factors
from feeproof.models.features import build_review_features
from feeproof.models.forecast import forecast_volumes
from feeproof.models.implied_tariffs import reconstruct_price_list
from feeproof.operators import joins
from feeproof.plans import learning
from feeproof.plans.reviews_sql import LATEST_REVIEWS
from feeproof.schemas import CHARGES, OPERATIONS
from feeproof.sources.scratch import spool
from tests.brute_force import compute_roc_auc
from tests.comparison import assert_tables_equal, run_sql
from tests.rows import (
    charge,
    create_df,
    operation,
    collect_records,
    collect_sorted_tuples,
)
from tests.sessions import get_query_plan


@pytest.fixture(scope="module")
def verdicts(medium):
    reviews = run_sql(
        f"FROM {LATEST_REVIEWS} JOIN operations USING (operation_id)", medium.folder
    ).to_pandas()
    reviews["split"] = np.where(
        reviews["operation_date"] < date(2025, 5, 1), "train", "test"
    )
    return reviews.set_index("operation_id")


@pytest.fixture(scope="module")
def odd_features(awkward):
    return spool(
        build_review_features(
            awkward.matched, awkward.rules, awkward.customers, awkward.adjustments
        )
    )


def get_splits_and_labels(predictions):
    labelled = predictions[predictions["split"] != "unlabelled"]
    return dict(
        zip(labelled["operation_id"], zip(labelled["split"], labelled["label"]))
    )


def test_real_issue_model_meets_auc_threshold_on_test_set(spark, medium, verdicts):
    scores = learning.real_issue_model(spark, medium.folder).toPandas()
    assert (
        len(scores) == medium.operations.count() and scores["score"].between(0, 1).all()
    )
    assert get_splits_and_labels(scores) == dict(
        zip(verdicts.index, zip(verdicts["split"], verdicts["real_issue"] == 1))
    )
    test_set = scores[scores["split"] == "test"]
    assert compute_roc_auc(test_set["score"], test_set["label"] == 1) >= 0.88


def test_issue_type_model_meets_accuracy_threshold_on_test_set(spark, medium, verdicts):
    predictions = learning.issue_type_model(spark, medium.folder).toPandas()
    issues = verdicts[verdicts["real_issue"] == 1]
    assert get_splits_and_labels(predictions) == dict(
        zip(issues.index, zip(issues["split"], issues["issue_type"]))
    )
    assert set(predictions["predicted_type"]) <= set(
        predictions[predictions["split"] == "train"]["label"]
    )
    test_set = predictions[predictions["split"] == "test"]
    assert (test_set["predicted_type"] == test_set["label"]).mean() >= 0.75


def test_confirmed_loss_model_beats_mean_baseline_on_test_set(spark, medium):
    shares = learning.confirmed_loss_model(spark, medium.folder).toPandas()
    assert (
        shares["predicted_share"].between(0, 1).all()
        and shares["label"].dropna().between(0, 1).all()
    )
    assert np.allclose(
        shares["predicted_loss"],
        shares["predicted_share"] * shares["potential_loss"].astype(float),
    )
    train_set, test_set = (
        shares[shares["split"] == split] for split in ("train", "test")
    )
    mse = ((test_set["predicted_share"] - test_set["label"]) ** 2).mean()
    assert mse <= 0.75 * ((train_set["label"].mean() - test_set["label"]) ** 2).mean()


def test_held_out_labels_do_not_leak_into_scores(awkward, odd_features, tmp_path):
    reviews_df = awkward.incidents.join(
        awkward.operations.select("operation_id", "operation_date"), "operation_id"
    )
    flipped_df = reviews_df.withColumn(
        "real_issue",
        expr("IF(operation_date >= '2025-05-01', 1 - real_issue, real_issue)"),
    )
    before_df = review_models.score_real_issues(
        odd_features, awkward.incidents, str(tmp_path / "before")
    )
    after_df = review_models.score_real_issues(
        odd_features.repartition(3), flipped_df, str(tmp_path / "after")
    )
    assert collect_sorted_tuples(
        before_df, "operation_id", "label"
    ) != collect_sorted_tuples(after_df, "operation_id", "label")
    assert collect_sorted_tuples(
        before_df, "operation_id", "score"
    ) == collect_sorted_tuples(after_df, "operation_id", "score")


@pytest.mark.parametrize(
    ("model", "reviews", "column", "constant"),
    [
        (review_models.score_real_issues, "false", "score", 0.5),
        (review_models.score_real_issues, "real_issue = 2", "score", 0.0),
        (review_models.suggest_issue_types, "real_issue = 0", "predicted_type", None),
        (review_models.suggest_issue_types, "issue_type = ''", "predicted_type", ""),
        (review_models.predict_confirmed_losses, "false", "predicted_share", 1.0),
    ],
)
def test_degenerate_training_set_predicts_constant(
    awkward, odd_features, tmp_path, model, reviews, column, constant
):
    predictions_df = model(
        odd_features, awkward.incidents.where(reviews), str(tmp_path / "model")
    )
    assert collect_sorted_tuples(predictions_df.select(column).distinct()) == [
        (constant,)
    ]


def test_issue_type_model_accepts_arbitrary_string_labels(
    awkward, odd_features, tmp_path
):
    predictions_df = review_models.suggest_issue_types(
        odd_features, awkward.incidents, str(tmp_path / "model")
    )
    assert set(collect_sorted_tuples(predictions_df, "predicted_type")) <= {
        ("short_fee",),
        ("Short_fee",),
        ("no_issue",),
        ("",),
    }


@pytest.mark.parametrize(
    ("tables", "broadcast_limit"), [("awkward", 1000), ("awkward", 10), ("small", 1000)]
)
def test_factors_reproduce_marginal_totals(
    request, monkeypatch, tables, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    control_df = request.getfixturevalue(tables).control
    cells = fit_factors(control_df).toPandas()
    totals = control_df.selectExpr("count(*)", "sum(is_deviation)").first()
    assert (cells["operations"].sum(), cells["deviations"].sum()) == totals
    assert np.allclose(
        cells["fitted_deviations"],
        cells[["operations", *FACTORS.values()]].prod(axis=1),
    )
    for column, factor in FACTORS.items():
        marginals = cells.groupby(column)[["deviations", "fitted_deviations"]].sum()
        observed = pytest.approx(marginals["deviations"].tolist(), rel=0.001, abs=0.05)
        assert marginals["fitted_deviations"].tolist() == observed
        assert (cells.groupby(column)[factor].nunique() == 1).all() and (
            cells[factor] >= 0
        ).all()


def test_factors_do_not_depend_on_broadcast_limit(spark, monkeypatch):
    dimension_exprs = [
        f"string(id % {cardinality}) AS {column}"
        for column, cardinality in zip(FACTORS, (2, 3, 5, 7))
    ]
    control_df = spark.range(4200).selectExpr(
        *dimension_exprs, "int(pmod(hash(id), 10) <= id % 2 + id % 3) AS is_deviation"
    )
    broadcast_df = fit_factors(control_df)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert_tables_equal(fit_factors(control_df), broadcast_df)
    assert broadcast_df.groupBy().avg(
        "product_factor", "channel_factor"
    ).first() == pytest.approx((1, 1))


@pytest.mark.parametrize(
    "query", [learning.real_issue_model, learning.charge_anomaly_scores]
)
def test_hot_key_detection_does_not_join_charges(spark, small, monkeypatch, query):
    def abort_query(*_):
        raise InterruptedError

    captured_plans = []
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(
        joins, "_hot_values", lambda df, _: captured_plans.append(get_query_plan(df))
    )
    for module in (review_models, anomalies):
        monkeypatch.setattr(module, "spool", abort_query)
    with pytest.raises(InterruptedError):
        query(spark, small.folder)
    assert captured_plans and not any("Join" in plan for plan in captured_plans)


def test_clusters_are_compact(spark, medium):
    customers = (
        learning.customer_clusters(spark, medium.folder)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    operations = medium.control.selectExpr(
        "customer_id", "double(amount) AS amount", "control_status"
    ).toPandas()
    expected_features = operations.groupby("customer_id").agg(
        log_operations=("amount", lambda amounts: np.log(len(amounts))),
        log_amount=("amount", lambda amounts: np.log1p(amounts.abs()).mean()),
        undercharge_share=(
            "control_status",
            lambda statuses: statuses.str.startswith("under").mean(),
        ),
        overcharge_share=(
            "control_status",
            lambda statuses: statuses.str.startswith("over").mean(),
        ),
    )
    assert np.allclose(customers[list(FEATURES)], expected_features)

    scaled_features = expected_features / expected_features.std(ddof=0)
    centroids = scaled_features.groupby(customers["cluster"]).mean()
    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(scaled_features)),
        centroids.index.get_indexer(customers["cluster"]),
    ]
    assert (
        set(centroids.index) <= set(range(6))
        and (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.9
    )
    assert (
        assigned_sq_distances.sum()
        <= 0.6 * ((scaled_features - scaled_features.mean()) ** 2).to_numpy().sum()
    )


def test_single_customer_forms_one_cluster(awkward):
    assert collect_sorted_tuples(
        cluster_customers(awkward.control.where("customer_id = 'c0'")), "cluster"
    ) == [(0,)]


def test_forecast_beats_mean_baseline(spark, large):
    forecast = learning.billable_volume_forecast(spark, large.folder).toPandas()
    history_df = large.operations.where(
        f"operation_status = 'posted' AND operation_date < '{forecast['day'].min()}'"
    )
    num_days = (
        forecast["day"].min() - history_df.agg(F.min("operation_date")).first()[0]
    ).days
    baseline = (
        forecast["product_type"].map(
            dict(collect_sorted_tuples(history_df.groupBy("product_type").count()))
        )
        / num_days
    )
    assert len(forecast) == 28 * forecast["product_type"].nunique()
    error, baseline_error = (
        (predicted - forecast["operations"]).abs().sum()
        for predicted in (forecast["forecast"], baseline)
    )
    assert error <= 0.7 * baseline_error


def test_forecast_ignores_actuals_in_forecast_horizon(awkward):
    duplicated_df = awkward.operations.union(
        awkward.operations.where("operation_date >= '2025-06-10'")
    )
    assert_tables_equal(
        forecast_volumes(duplicated_df).drop("operations"),
        forecast_volumes(awkward.operations).drop("operations"),
    )


def test_forecast_with_single_day_of_history(spark):
    rows = operation("a", operation_date="2025-01-01"), operation(
        "b", operation_date="2025-01-29", product_type="new"
    )
    forecast = collect_sorted_tuples(
        forecast_volumes(create_df(spark, OPERATIONS, *rows)),
        "product_type",
        "operations",
        "forecast",
    )
    assert forecast == [("payments", 0, pytest.approx(1))] * 28


def test_unsupervised_anomaly_scores_detect_confirmed_issues(spark, medium, verdicts):
    scores = (
        learning.charge_anomaly_scores(spark, medium.folder)
        .toPandas()
        .set_index("operation_id")
    )
    reviewed = scores.join(verdicts["real_issue"], how="inner")
    assert (
        compute_roc_auc(reviewed["anomaly_score"], reviewed["real_issue"] == 1) >= 0.8
    )


def test_every_edge_case_charge_gets_finite_anomaly_score(awkward):
    scores = score_anomalies(
        awkward.operations, awkward.charges, awkward.customers, awkward.adjustments
    ).toPandas()
    assert sorted(zip(scores["operation_id"]), key=repr) == collect_sorted_tuples(
        awkward.charges, "operation_id"
    )
    assert (
        np.isfinite(scores["anomaly_score"]).all()
        and (scores["anomaly_score"] >= 0).all()
    )
    assert (
        scores[scores["product_type"].isna()]["traits"]
        .str.startswith("no_operation")
        .all()
    )


def test_reconstructs_known_price_list_from_noisy_fees(spark):
    rng, operations, charges = Random(5), [], []
    for i in range(2400):
        day = date(2025, 1, 1) + timedelta(i // 20)
        amount = round(rng.lognormvariate(6, 1.5), 2) + 1
        fees_by_month = {
            1: min(max(amount * 0.01 + 0.5, 2), 30),
            2: 4.25,
            3: 0,
            4: amount * 0.002,
        }
        fee = fees_by_month[day.month] * rng.choice([1] * 30 + [0, 0.5, 2])
        operations.append(operation(str(i), operation_date=day, amount=f"{amount:.2f}"))
        charges.append(charge(str(i), f"{fee:.2f}", applied_tariff_rule_id=None))

    periods = collect_records(
        reconstruct_price_list(
            create_df(spark, OPERATIONS, *operations),
            create_df(spark, CHARGES, *charges),
        )
    )
    periods.sort(key=lambda period: period["effective_from"])
    assert [
        (p["effective_from"], p["fee_type"], p["fixed_fee"], p["min_fee"], p["max_fee"])
        for p in periods
    ] == [
        (date(2025, 1, 1), "rate_min_max", Decimal("0.50"), 2, 30),
        (date(2025, 2, 1), "fixed", Decimal("4.25"), 0, 0),
        (date(2025, 3, 1), "free", 0, 0, 0),
        (date(2025, 4, 1), "rate_min_max", 0, 0, 0),
    ]
    assert [float(period["rate"]) for period in periods] == pytest.approx(
        [0.01, 0, 0, 0.002], rel=0.001
    )


def test_isolated_dates_with_wrong_or_missing_rule_use_tariff_key_formula(spark):
    rows = [(date(2024, 1, 1 + n), 100 * (n + 1), "right") for n in range(30)]
    rows += [(date(2024, 11, 15), 777, None), (date(2025, 9, 15), 1234, "wrong")]
    operations = [
        operation(str(day), operation_date=day, amount=f"{amount:.2f}")
        for day, amount, _ in rows
    ]
    charges = [
        charge(str(day), f"{amount / 100:.2f}", applied_tariff_rule_id=rule_id)
        for day, amount, rule_id in rows
    ]

    periods_df = reconstruct_price_list(
        create_df(spark, OPERATIONS, *operations), create_df(spark, CHARGES, *charges)
    )
    assert collect_sorted_tuples(
        periods_df,
        "effective_from",
        "effective_to",
        "rate",
        "charges",
        "reproduced_share",
    ) == [(date(2024, 1, 1), date(2025, 9, 15), Decimal("0.01"), 32, 1.0)]


def test_reconstructed_price_list_reproduces_most_charges(spark, medium):
    periods_df = spool(learning.tariff_reconstruction(spark, medium.folder))
    periods = periods_df.toPandas()
    assert np.average(periods["reproduced_share"], weights=periods["charges"]) >= 0.9

    price_list = PriceList(
        periods_df.withColumn("tariff_rule_id", col("effective_from").cast("string"))
    )
    posted_df = medium.operations.where("operation_status = 'posted'").join(
        medium.charges, "operation_id"
    )
    metrics = (
        price_list.price(posted_df)
        .selectExpr("count(*)", "avg(int(abs(actual_fee - expected_fee) <= 0.01))")
        .first()
    )
    assert metrics[0] == periods["charges"].sum() and metrics[1] >= 0.9
    assert not posted_df.where("amount <= 0").isEmpty()
