"""What the named queries return, stated a second time as plain DuckDB SQL.

``sql/<query>.sql`` says what the query of that name must give, with no regard for scale, and the
tests compare the two. Views that several statements use are kept once, in ``sql/shared``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files("cytolake.plans") / "sql"


def has_sql_statement(query: str) -> bool:
    """Whether SQL can state the query's result. It can't for estimates, models and random draws."""
    return (_SQL_DIR / f"{query}.sql").is_file()


def build_sql_statement(query: str) -> str:
    """A complete statement for the query, over views named after the tables of a data folder."""
    return prepend_shared_views((_SQL_DIR / f"{query}.sql").read_text(encoding="utf-8"))


def prepend_shared_views(select: str) -> str:
    """Put the shared views that ``select`` reads, directly or through one another, in front of it."""
    views = _resolve_shared_views(select)
    if not views:
        return select
    definitions = ",\n".join(f"{name} AS (\n{body})" for name, body in views.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{select})"


def _resolve_shared_views(select: str) -> dict[str, str]:
    views: dict[str, str] = {}
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", select):
        source = _SQL_DIR / "shared" / f"{name}.sql"
        if source.is_file():
            body = source.read_text(encoding="utf-8")
            views |= _resolve_shared_views(body) | {name: body}
    return views
