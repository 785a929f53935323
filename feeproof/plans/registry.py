"""Registry of built-in queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feeproof.plans import (
    audits,
    customers,
    estimates,
    learning,
    ledgers,
    loading,
    patterns,
    quality,
    reconciliation,
    reviews,
    steps,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    reconciliation,
    steps,
    quality,
    loading,
    ledgers,
    audits,
    reviews,
    customers,
    patterns,
    estimates,
    learning,
    streams,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
