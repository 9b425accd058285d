"""Reference statements of what the queries return, as DuckDB SQL over the source tables.

Each ``<package>/sql/<query>.sql`` file states the result of one query in
plain SQL, written the long way (separate aggregates joined, ``NOT IN``,
brute-force pairs), so that comparing it with the Spark job also checks the
job's one-pass rewrites.  Tables are referred to by their names.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    """All reference statements, keyed by query name."""
    out: dict[str, str] = {}
    for path in sorted(_PACKAGE.glob("*/sql/*.sql")):
        out[path.stem] = path.read_text()
    return out
