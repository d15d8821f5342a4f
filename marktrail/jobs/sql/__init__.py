"""Reference SQL of the table jobs, one file per job named after it.

Each file states, in plain SQL over the tables registered as views under
their own names, what the job of the same name returns.  The tests run the
SQL in DuckDB and compare its rows with the Spark job's.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return (_HERE / f"{name}.sql").read_text()
