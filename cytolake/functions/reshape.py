"""Wide-to-long reshaping with multiple value columns, which ``unpivot`` does not support."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def stack(row_exprs: Sequence[str], *columns: str) -> Column:
    """Generate one row per entry in ``row_exprs``, each a comma-separated list of SQL expressions for ``columns``."""
    return F.expr(
        f"stack({len(row_exprs)}, {', '.join(row_exprs)}) as ({', '.join(columns)})"
    )
