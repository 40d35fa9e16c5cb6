"""Reference SQL (DuckDB dialect) for the queries whose result plain SQL can state.

``plans/sql/star_warehouse.sql`` states the whole load as a chain of CTEs over
the five raw tables; each query's own ``.sql`` file, kept beside the module
that implements it, is appended to that chain.  The SQL is an independent
statement of the same rules, used to test the Spark jobs on real extracts.
Queries with approximate or open-ended results (sketches, clustering,
forecasts, streams) have no entry.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent.parent
_FOLDERS = (
    _PACKAGE / "plans" / "sql",
    _PACKAGE / "plans" / "analytics" / "sql",
    _PACKAGE / "operators" / "sql",
)
_PREFIX = _PACKAGE / "plans" / "sql" / "star_warehouse.sql"


def warehouse_sql() -> str:
    """The load as a ``WITH`` list ending in the six star tables."""
    return _PREFIX.read_text(encoding="utf-8")


def reference_queries() -> dict[str, str]:
    """``{query name: complete SQL}`` over views named after the raw tables."""
    prefix = warehouse_sql()
    out = {}
    for folder in _FOLDERS:
        for path in sorted(folder.glob("*.sql")):
            if path == _PREFIX:
                continue
            out[path.stem] = f"{prefix}\n{path.read_text(encoding='utf-8')}"
    return out
