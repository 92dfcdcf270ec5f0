"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Each ``<query>.sql`` file in this folder reads the raw tables, registered as views
under their table names, and computes what the query of the same name returns.
Shared steps (typed launches, enhanced launches) live in ``_*.sql`` files and are
prefixed as common table expressions where a file names them in a ``-- uses:``
first line.
"""

from __future__ import annotations

from importlib import resources

_PACKAGE = "liftoff.plans"


def _read(name: str) -> str:
    return resources.files(_PACKAGE).joinpath(f"{name}.sql").read_text()


def sql_for(name: str) -> str:
    """Full SQL text for one query, with its shared steps prefixed as a WITH clause."""
    body = _read(name)
    first = body.splitlines()[0] if body else ""
    if not first.startswith("-- uses:"):
        return body
    ctes = [c.strip() for c in first[len("-- uses:") :].split(",") if c.strip()]
    parts = [f"{c} AS (\n{_read('_' + c).strip()}\n)" for c in ctes]
    rest = "\n".join(body.splitlines()[1:])
    return "WITH " + ",\n".join(parts) + "\n" + rest


def names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(
        p.name[:-4]
        for p in resources.files(_PACKAGE).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )


def all_sql() -> dict[str, str]:
    return {n: sql_for(n) for n in names()}
