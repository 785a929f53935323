"""Infers the prices that billing actually applies from the fees charged."""

from __future__ import annotations

import sys
from itertools import groupby, product
from operator import attrgetter

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, desc, expr, isnull

from feeproof.functions.calendar import MONTH
from feeproof.functions.pricing import IS_POSTED, fee_basis
from feeproof.operators.joins import null_safe_join, lookup, get_shuffle_partitions
from feeproof.operators.ordering import first_per_key
from feeproof.operators.tariffs import PriceList
from feeproof.schemas import TARIFF_KEY
from feeproof.sources.scratch import checkpoint, spool

# Pickle the two applyInPandas functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEY_SCHEMA = ", ".join(f"{column} string" for column in TARIFF_KEY)
DRAFT_KEY = (*TARIFF_KEY, "draft")

LINEAR_FEE_EXPR = "amount * rate + fixed_fee"
# A rate-based fee is never negative, even when no minimum fee is set.
CLAMPED_FEE_EXPR = (
    f"least(greatest({LINEAR_FEE_EXPR}, min_fee, IF(rate = 0, NULL, 0)), max_fee)"
)

# Half a cent for rounding in the formula, plus the fee control's one-cent tolerance.
ROUNDING_TOLERANCE = 0.015
BANDS_PER_LOG_UNIT = 4
# Maximum residual, relative to the fee, for a charge to count as an inlier in the initial fit and in each refit.
INITIAL_FIT_TOLERANCE = 0.02
REFIT_TOLERANCES = (0.03, 0.003)
# A rate, floor or cap can always overfit a single incorrect fee, so each term must explain more than one.
TERM_PENALTY = 1.1
# Number of additional charges a new formula must reproduce to justify switching from the current one.
CHANGE_PENALTY = 1.25


def fit_rule_prices(
    operations: DataFrame,
    prices: PriceList,
    charges: DataFrame,
    min_operations: int = 10,
) -> DataFrame:
    """Fit a linear regression of charged fee on amount per rule, excluding operations priced at the floor or cap."""
    rate_based = prices.price(operations).where(fee_basis(prices.convention) == "rate")
    return (
        rate_based.join(charges.where("actual_fee > 0"), "operation_id")
        .groupBy("tariff_rule_id", "rate", "fixed_fee")
        .agg(
            expr("count(*) AS operations"),
            expr("min(amount) < max(amount) AS amounts_vary"),
            expr("regr_slope(actual_fee, amount) AS slope"),
            expr("regr_intercept(actual_fee, amount) AS intercept"),
        )
        .where(f"operations >= {min_operations} AND amounts_vary")
        .selectExpr(
            "tariff_rule_id",
            "operations",
            "rate",
            "fixed_fee",
            "IF(abs(slope) < 1e-12, 0, slope) AS fitted_rate",
            "IF(abs(intercept) < 1e-4, 0, intercept) AS fitted_fixed_fee",
        )
    )


def reconstruct_price_list(operations: DataFrame, charges: DataFrame) -> DataFrame:
    """Infer the price list that best reproduces the charges, without reading the tariff rules.

    The days of each tariff key are grouped into drafts (candidate pricing periods), and an outlier-robust formula is
    fitted to each draft. Every posted charge is then evaluated against all formulas for its key, and the days are
    segmented into periods by best-fitting formula. A period spans its first to last day with charges. A floor or cap
    that no charge reached cannot be inferred and is reported as 0. Use `charges` and `reproduced_share` to judge how
    reliable a row is.
    """
    observed = spool(
        operations.where(IS_POSTED)
        .join(charges, "operation_id")
        .selectExpr(
            "operation_id",
            *TARIFF_KEY,
            "operation_date",
            "double(amount) AS amount",
            "double(actual_fee) AS fee",
            "applied_tariff_rule_id AS named_rule",
        ),
        "observed",
    )
    drafts = checkpoint(_assign_drafts(observed))
    formulas = _fit_formulas(lookup(observed, drafts, [*TARIFF_KEY, "operation_date"]))
    periods = (
        lookup(observed, formulas, TARIFF_KEY, "inner")
        .groupBy(*DRAFT_KEY, "operation_date")
        .agg(
            expr("count(*) AS charges"),
            expr(
                f"count_if(abs(fee - {CLAMPED_FEE_EXPR}) <= {ROUNDING_TOLERANCE}) AS reproduced"
            ),
        )
        .groupBy(*TARIFF_KEY)
        .applyInPandas(
            _choose_periods,
            f"{KEY_SCHEMA}, draft string, effective_from date, effective_to date, charges long, reproduced long",
        )
    )
    return null_safe_join(periods, formulas, DRAFT_KEY).selectExpr(
        *TARIFF_KEY,
        "effective_from",
        "effective_to",
        "CASE WHEN rate != 0 THEN 'rate_min_max' WHEN fixed_fee != 0 THEN 'fixed' ELSE 'free' END AS fee_type",
        "try_cast(rate AS DECIMAL(18, 8)) AS rate",
        *(
            f"try_cast(coalesce({name}, 0) AS DECIMAL(18, 2)) AS {name}"
            for name in ("fixed_fee", "min_fee", "max_fee")
        ),
        "charges",
        "reproduced / charges AS reproduced_share",
    )


def _assign_drafts(observed: DataFrame) -> DataFrame:
    """Group days likely to share a price by their most frequently applied rule, falling back to the month."""
    day_key = [*TARIFF_KEY, "operation_date"]
    rule_counts = observed.groupBy(*day_key, "named_rule").count()
    top_rules = first_per_key(
        rule_counts, day_key, [isnull("named_rule"), desc("count"), "named_rule"]
    )
    return top_rules.selectExpr(
        *day_key, f"coalesce(named_rule, string({MONTH})) AS draft"
    )


def _fit_formulas(draft_charges: DataFrame) -> DataFrame:
    """Estimate each draft's formula from the medians of its amount bands, then refit the line on the inliers."""
    formulas = checkpoint(
        draft_charges.groupBy(
            *DRAFT_KEY,
            expr(
                f"sign(amount) * ceil({BANDS_PER_LOG_UNIT} * log1p(abs(amount))) AS band"
            ),
        )
        .agg(
            expr("percentile_approx(amount, 0.5, 1000) AS amount"),
            expr("percentile_approx(fee, 0.5, 1000) AS fee"),
            expr("count(*) AS charges"),
        )
        # These rows are few but slow to process. An explicit partition count stops Spark coalescing them into one task.
        .repartition(get_shuffle_partitions(draft_charges.sparkSession), *DRAFT_KEY)
        .groupBy(*DRAFT_KEY)
        .applyInPandas(
            _estimate_initial_formula,
            f"{KEY_SCHEMA}, draft string, rate double, fixed_fee double, min_fee double, max_fee double",
        )
    )
    for tolerance in REFIT_TOLERANCES:
        is_inlier = f"rate > 0 AND {LINEAR_FEE_EXPR} = {CLAMPED_FEE_EXPR} AND abs(fee - ({LINEAR_FEE_EXPR})) <= {tolerance} * fee + {ROUNDING_TOLERANCE}"
        linear_fits = (
            lookup(draft_charges, formulas, DRAFT_KEY, "inner", is_inlier)
            .groupBy(*DRAFT_KEY)
            .agg(
                expr("regr_slope(fee, amount) AS slope"),
                expr("regr_intercept(fee, amount) AS intercept"),
            )
        )
        refitted = {
            "rate": coalesce("slope", "rate"),
            "fixed_fee": coalesce("intercept", "fixed_fee"),
        }
        formulas = checkpoint(
            null_safe_join(formulas, linear_fits.where("slope > 0"), DRAFT_KEY, "left")
            .withColumns(refitted)
            .drop("slope", "intercept")
        )
    return formulas


def _estimate_initial_formula(draft: tuple, bands: pd.DataFrame) -> pd.DataFrame:
    """Select the best-fitting formula: a flat fee, or a line through two bands with an optional floor and cap."""
    bands = bands.sort_values("band")
    x = bands["amount"].to_numpy()
    y = bands["fee"].to_numpy()
    weight = np.sqrt(bands["charges"].to_numpy())

    def score_fit(predicted: np.ndarray) -> np.ndarray:
        band_scores = (
            1
            - ((predicted - y) / (INITIAL_FIT_TOLERANCE * abs(y) + ROUNDING_TOLERANCE))
            ** 2
        )
        return (np.maximum(band_scores, 0) * weight).sum(axis=1)

    fee_levels, band_counts = np.unique(y, return_counts=True)
    flat_scores = score_fit(fee_levels[:, None])
    # If no two bands have the same fee, use a flat fee only as a fallback.
    best_score = flat_scores.max() if band_counts.max() > 1 else 0
    best_formula = (0.0, fee_levels[flat_scores.argmax()], None, None)

    low, high = np.nonzero((x[:, None] < x) & (y[:, None] < y))
    rates = (y[high] - y[low]) / (x[high] - x[low])
    fixed_fees = y[low] - rates * x[low]
    linear_fees = rates[:, None] * x + fixed_fees[:, None]
    candidate_bounds = [None, *fee_levels[(band_counts > 1) & (fee_levels > 0)]]
    for floor, cap in product(candidate_bounds, candidate_bounds) if len(rates) else ():
        num_terms = 1 + bool(floor) + bool(cap)
        scores = (
            score_fit(np.clip(linear_fees, floor or 0, cap or np.inf))
            - TERM_PENALTY * num_terms
        )
        if scores.max() > best_score:
            best_score = scores.max()
            best_formula = (
                rates[scores.argmax()],
                fixed_fees[scores.argmax()],
                floor,
                cap,
            )
    return pd.DataFrame([(*draft, *best_formula)])


def _choose_periods(key: tuple, days: pd.DataFrame) -> pd.DataFrame:
    """Find the sequence of formulas that reproduces the most charges with the fewest changes (Viterbi algorithm)."""
    days = days.sort_values(["operation_date", "draft"])
    daily_candidates = [
        {row.draft: row for row in rows}
        for _, rows in groupby(days.itertuples(), attrgetter("operation_date"))
    ]

    path_scores: list[dict[str, float]] = [{}]
    for candidates in daily_candidates:
        switch_score = max(path_scores[-1].values(), default=0) - CHANGE_PENALTY
        path_scores.append(
            {
                name: row.reproduced
                + max(path_scores[-1].get(name, switch_score), switch_score)
                for name, row in candidates.items()
            }
        )
    best_path, draft = [], None
    for candidates, scores in zip(reversed(daily_candidates), reversed(path_scores)):
        if scores.get(draft, -np.inf) < max(scores.values()) - CHANGE_PENALTY:
            draft = max(scores, key=scores.get)
        best_path.append(candidates[draft])

    periods = []
    for draft, period_rows in groupby(reversed(best_path), attrgetter("draft")):
        dates, charges, reproduced = zip(
            *((row.operation_date, row.charges, row.reproduced) for row in period_rows)
        )
        periods.append(
            (*key, draft, dates[0], dates[-1], sum(charges), sum(reproduced))
        )
    return pd.DataFrame(periods)
