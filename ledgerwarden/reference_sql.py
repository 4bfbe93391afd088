"""Reference SQL: what each query returns, stated independently of Spark.

Each ``.sql`` file beside the code it checks (``plans/sql``,
``operators/sql``) is plain SQL over the tables registered as views under
their own names, with the queries' default parameters written in. The
test suite runs them with DuckDB and compares the results with the Spark
jobs.
"""

from __future__ import annotations

from pathlib import Path

_FOLDERS = (Path(__file__).parent / "plans" / "sql", Path(__file__).parent / "operators" / "sql")


def reference_sql() -> dict[str, str]:
    """Query name to SQL text, for every reference file."""
    found: dict[str, str] = {}
    for folder in _FOLDERS:
        for path in sorted(folder.glob("*.sql")):
            found[path.stem] = path.read_text(encoding="utf-8")
    return found
