"""End-to-end jobs over a folder of tables, one function per job.

Each job ``name`` that DuckDB SQL can state has that SQL in ``sql/<name>.sql``
beside this package, written over views named like the tables.  The SQL is
the executable statement of what the job returns, used to check the Spark
plans.  A line ``{name}`` stands for the text of that file, so steps that many
jobs start with are written once, in ``sql/shared``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def expected_sql(name: str) -> str:
    """DuckDB SQL that states what job ``name`` returns."""
    text = (_SQL_DIR / f"{name}.sql").read_text()
    return re.sub(r"^\{([\w/]+)\}$", lambda line: expected_sql(line[1]).rstrip(), text, flags=re.MULTILINE)


def expected_sql_names() -> list[str]:
    """Names of the jobs that have expected SQL."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
