"""Brute-force reference implementations for results that cannot be expressed in SQL."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from math import log

import pandas as pd


def find_connected_components(nodes: Iterable, edges: Sequence[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using label propagation."""
    labels = {node: node for node in nodes}
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def split_at_change_points(days: list[tuple]) -> list[list[tuple]]:
    """Recursively split date-ordered (date, operations, deviations) rows while the log-likelihood gain exceeds 10."""

    def log_likelihood(segment: list[tuple]) -> float:
        n = sum(day[1] for day in segment)
        k = sum(day[2] for day in segment)
        return sum(count * log(count / n) for count in (k, n - k) if count)

    gains = {
        i: log_likelihood(days[:i]) + log_likelihood(days[i:]) - log_likelihood(days)
        for i in range(7, len(days) - 6)
    }
    best_split = max(gains, key=gains.get, default=None)
    if best_split is None or gains[best_split] <= 10:
        return [days]
    return split_at_change_points(days[:best_split]) + split_at_change_points(
        days[best_split:]
    )


def compute_roc_auc(scores: pd.Series, is_positive: pd.Series) -> float:
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )
