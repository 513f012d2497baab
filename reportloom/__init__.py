"""Fetch, validate, type and publish ERP business reports with Spark."""

from reportloom.catalog import STANDARD_CATALOG, Catalog, Field, Handling, Report
from reportloom.operators.landed import Landed
from reportloom.session import build_session
from reportloom.sinks.store import Store

__all__ = [
    "STANDARD_CATALOG",
    "Catalog",
    "Field",
    "Handling",
    "Landed",
    "Report",
    "Store",
    "build_session",
]
