"""Reference SQL of the jobs, for comparison runs on DuckDB.

Each ``<job>.sql`` file under ``prudentia/operators/sql`` states what a job
returns, written independently of the Spark code over the raw tables
registered as views under their own names. Files continue the shared view
block of ``_common.sql`` (each id once, unknown scenarios as NULL,
settings), which :func:`oracle_queries` puts in front of each.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent.parent / "operators" / "sql"


def oracle_queries() -> dict[str, str]:
    common = (SQL_DIR / "_common.sql").read_text()
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        if path.name.startswith("_"):
            continue
        out[path.stem] = common + "\n" + path.read_text()
    return out
