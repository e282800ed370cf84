"""Registry of the named queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cytolake.plans import (
    analyses,
    dashboard,
    loading,
    modelling,
    quality,
    reports,
    streams,
    upkeep,
    views,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in (
            loading,
            upkeep,
            reports,
            dashboard,
            views,
            quality,
            analyses,
            modelling,
            streams,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
