"""Check that sample and sketch estimates match exact results within their stated error bounds."""

from collections import Counter, defaultdict
from math import ceil, sqrt

import pytest

from feeproof.analytics import sampling, sketches
from feeproof.plans import estimates
from feeproof.schemas import CHARGES
from tests.comparison import assert_tables_equal
from tests.rows import charge, create_df, collect_records, collect_sorted_tuples


@pytest.fixture(scope="module", params=["awkward", "medium"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def control(data):
    return collect_records(data.control)


@pytest.fixture(scope="module")
def deviations(control):
    return [row for row in control if row["is_deviation"]]


def group_rows(rows, *columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in columns)].append(row)
    return groups


def to_month_index(day):
    return day.year * 12 + day.month


def test_sampling_point_on_boundary_selects_earlier_charge(spark):
    charges_df = create_df(
        spark,
        CHARGES,
        charge("a", "1"),
        charge("b", "0.99"),
        charge("c", "998.01"),
        charge("d", "-5"),
    )
    assert collect_sorted_tuples(
        sampling.monetary_unit_sample(charges_df), "operation_id", "hits"
    ) == [("a", 1), ("c", 499)]
    assert sampling.monetary_unit_sample(charges_df.filter("actual_fee < 0")).isEmpty()


def test_stratified_sample_meets_quotas_and_is_uniform_and_deterministic(
    spark, data, control
):
    passed = {row["operation_id"]: row for row in control if not row["is_deviation"]}
    strata = group_rows(passed.values(), "product_type", "client_segment")
    sample = estimates.spot_check_sample(spark, data.folder).toArrow()
    sample_by_stratum = group_rows(sample.to_pylist(), "product_type", "client_segment")

    expected_per_month = Counter()
    for stratum, rows in strata.items():
        quota = ceil(len(rows) * 15 / 1000)
        assert (
            len(
                {row["operation_id"] for row in sample_by_stratum[stratum]}
                & {row["operation_id"] for row in rows}
            )
            == quota
        )
        weights = [
            (row["stratum_size"], row["weight"]) for row in sample_by_stratum[stratum]
        ]
        assert weights == [(len(rows), len(rows) / quota)] * quota
        for row in rows:
            expected_per_month[to_month_index(row["operation_date"])] += quota / len(
                rows
            )

    actual_per_month = Counter(
        to_month_index(passed[op_id]["operation_date"])
        for op_id in sample["operation_id"].to_pylist()
    )
    assert all(
        abs(actual_per_month[month] - mean) <= 3 + 5 * sqrt(mean)
        for month, mean in expected_per_month.items()
    )
    assert_tables_equal(
        sampling.sample_passed_operations(data.control.repartition(5)), sample
    )


def test_sampled_rates_are_within_sampling_error(spark, data, control):
    rows_by_product = group_rows(control, "product_type")
    actual = collect_records(estimates.sampled_deviation_rate(spark, data.folder))
    assert len(actual) == len(rows_by_product)
    for row in actual:
        flags = [
            record["is_deviation"] for record in rows_by_product[row["product_type"],]
        ]
        n = row["sampled"]
        rate = sum(flags) / len(flags)
        assert row["operations"] == len(flags)
        assert abs(n - len(flags) / 20) <= 3 + 5 * sqrt(len(flags) / 20)
        assert abs(row["estimated_rate"] - rate) <= 3 / n + 5 * sqrt(
            rate * (1 - rate) / n
        )


def test_product_without_sampled_operations_has_null_estimate(awkward):
    rates_df = sampling.estimate_deviation_rates(
        awkward.operations, awkward.rules, awkward.charges, chance=0
    )
    assert set(collect_sorted_tuples(rates_df, "sampled", "estimated_rate")) == {
        (0, None)
    }


def test_affected_customer_counts_are_within_six_percent(spark, data, deviations):
    actual = collect_records(estimates.approx_affected_customers(spark, data.folder))
    assert sum(row["deviations"] for row in actual) == len(deviations)
    rows_by_product = group_rows(deviations, "product_type")
    for row in actual:
        for column, months in (("month_customers", 1), ("year_customers", 12)):
            affected_customers = {
                deviation["customer_id"]
                for deviation in rows_by_product[row["product_type"],]
                if 0
                <= to_month_index(row["month"])
                - to_month_index(deviation["operation_date"])
                < months
            }
            assert row[column] == pytest.approx(
                len(affected_customers), rel=0.06, abs=2
            )


def test_quantiles_are_within_rank_error_bound(spark, data, deviations):
    groups = group_rows(deviations, "product_type", "control_status")
    actual = collect_records(estimates.approx_deviation_quantiles(spark, data.folder))
    assert len(actual) == len(groups)
    for row in actual:
        amounts = [
            deviation["priority_amount"]
            for deviation in groups[row["product_type"], row["control_status"]]
        ]
        assert row["deviations"] == len(amounts)
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert row[column] in amounts
            assert (
                sum(amount < row[column] for amount in amounts)
                <= (quantile + 0.001) * len(amounts) + 1
            )
            assert (
                sum(amount <= row[column] for amount in amounts)
                >= (quantile - 0.001) * len(amounts) - 1
            )


def test_frequent_customer_counts_are_within_error_bounds(spark, data, deviations):
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(
            estimates.approx_frequent_customers(spark, data.folder)
        )
    }
    totals = Counter(deviation["product_type"] for deviation in deviations)
    for (product, customer), rows in group_rows(
        deviations, "product_type", "customer_id"
    ).items():
        if (product, customer) in actual:
            assert len(rows) >= 0.005 * totals[product]
            assert actual[product, customer] == (
                pytest.approx(len(rows), abs=0.005 * totals[product]),
                totals[product],
            )
        else:
            assert len(rows) < 0.01 * totals[product]


def test_finds_frequent_customers_when_cardinality_exceeds_sketch_capacity(spark):
    control_df = spark.range(200_000).selectExpr(
        "'p' AS product_type",
        "1 AS is_deviation",
        """CASE WHEN id < 2000 THEN 'early' WHEN id % 99 = 0 THEN 'steady' WHEN id % 201 = 1 THEN 'rare'
                ELSE string(id) END AS customer_id""",
    )
    actual = dict(
        collect_sorted_tuples(
            sketches.find_frequent_customers(control_df),
            "customer_id",
            "estimated_deviations",
        )
    )
    assert actual == {
        "early": pytest.approx(2000, abs=1000),
        "steady": pytest.approx(2000, abs=1000),
    }
