"""Compose reference SQL (DuckDB dialect) from named parts.

Each plan module keeps, beside its DataFrame code, the SQL that states what
the plan returns.  Those texts refer to derived relations (``providers``,
``claims``) by name; :func:`with_views` supplies them as common table
expressions so a text runs over the raw tables alone.
"""

from __future__ import annotations


def with_views(query: str, **views: str) -> str:
    """``query`` preceded by ``WITH name AS (view), ...`` in the given order."""
    if not views:
        return query
    ctes = ",\n".join(f"{name} AS ({body})" for name, body in views.items())
    return f"WITH {ctes}\nSELECT * FROM ({query}) AS q"
