"""Reference SQL for the jobs whose results plain SQL can state.

Each ``sql/<job>.sql`` file is an independent statement of what the job of
the same name returns, written for DuckDB over the snapshot tables registered
as views under their table names, with the jobs' default dates. The test suite
runs both and compares the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every ``sql/*.sql`` file."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
