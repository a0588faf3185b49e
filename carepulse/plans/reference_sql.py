"""Reference SQL for the jobs, written for DuckDB over the same tables.

Each ``sql/<name>.sql`` file states what one job returns, independently of the
Spark implementation; the test suite runs both and compares the rows. Every
file continues the shared stage definitions in ``sql/visit_stages.sql``: a
file beginning with ``WITH`` adds its own common table expressions after the
stages, a file beginning with ``,`` adds more of them, and any other file is
the final query over the stages.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
STAGES = "visit_stages"


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != STAGES)


def reference_sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text().lstrip()
    stages = (SQL_DIR / f"{STAGES}.sql").read_text().rstrip()
    if text.upper().startswith("WITH"):
        return f"{stages},\n{text[4:]}"
    return f"{stages}\n{text}"
