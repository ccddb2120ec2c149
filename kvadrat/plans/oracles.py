"""Expected-result SQL for the jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file computes, over the input tables registered as
views under their own names (DuckDB dialect), the rows the job of the same
name must return.  The test suite runs them next to the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _expand(sql: str, texts: dict[str, str]) -> str:
    """Replace ``{{name}}`` with the (expanded) query of ``name.sql`` as a subquery."""
    for name, text in texts.items():
        token = "{{" + name + "}}"
        if token in sql:
            sql = sql.replace(token, "(" + _expand(text, texts) + ")")
    return sql


def oracle_queries() -> dict[str, str]:
    texts = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
    return {name: _expand(text, texts) for name, text in texts.items()}
