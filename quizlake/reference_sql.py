"""Reference SQL that states what a query returns, for checking the Spark jobs.

Each ``<name>.sql`` file sits beside the module that implements ``<name>`` and is written for
DuckDB over the quiz tables registered as views under their own names. Ratios use integer
arithmetic so that they round exactly like the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_FOLDERS = ("operators", "plans", "streaming")


def reference_sql(name: str) -> str:
    """Text of the reference SQL for query ``name``."""
    for folder in _FOLDERS:
        path = _ROOT / folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise KeyError(name)


def available() -> list[str]:
    """Names of all queries that carry reference SQL."""
    return sorted(p.stem for folder in _FOLDERS for p in (_ROOT / folder).glob("*.sql"))
