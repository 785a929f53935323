"""Reconcile the fees charged for bank operations against their tariffs using Apache Spark."""

from feeproof.functions.pricing import ALTERNATIVE, STANDARD, Convention
from feeproof.operators.control import reconcile
from feeproof.operators.summaries import ranked_summary, summarize, top_cases
from feeproof.operators.tariffs import PriceList
from feeproof.session import build_session

__all__ = [
    "ALTERNATIVE",
    "STANDARD",
    "Convention",
    "PriceList",
    "build_session",
    "ranked_summary",
    "reconcile",
    "summarize",
    "top_cases",
]
