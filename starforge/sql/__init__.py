"""Reference SQL (DuckDB dialect) stating what the jobs compute, for testing.

``star.sql`` derives the star from the operational tables with plain SQL;
each ``{job}.sql`` file appends the SELECT of one job.  The tests run these
against the same Parquet tables and compare with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "star")


def statement(name: str) -> str:
    """The SELECT of job ``name`` over the star, without comments."""
    body = (_HERE / f"{name}.sql").read_text()
    return "\n".join(line for line in body.splitlines() if not line.lstrip().startswith("--"))


def reference_sql(name: str) -> str:
    """The complete reference query of job ``name`` (the star CTEs plus its SELECT)."""
    body = statement(name)
    return (_HERE / "star.sql").read_text() + "\nSELECT * FROM (\n" + body + "\n) AS result\n"
