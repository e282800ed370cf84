"""Cohort analytics on immune-cell counts from clinical trials, built on Spark."""

from cytolake.functions.predicates import MISSING
from cytolake.jobs.dashboard import refresh_dashboard
from cytolake.operators.cohorts import Cohort
from cytolake.session import build_session
from cytolake.sources.store import Store, Tables

__all__ = [
    "MISSING",
    "Cohort",
    "Store",
    "Tables",
    "build_session",
    "refresh_dashboard",
]
