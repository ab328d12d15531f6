"""DuckDB reference queries that define each job's expected output independently of Spark.

Each query is stored next to its job and named after it. A `-- include: name` line is replaced with
the contents of `name.sql`, so queries can build on each other.
"""

from __future__ import annotations

import re
from pathlib import Path

INCLUDE = re.compile(r"^ *-- include: (\w+)$", re.MULTILINE)


def load_expected_sql() -> dict[str, str]:
    """Return all queries by name with includes expanded. The queries expect the input tables as views."""
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parents[1].rglob("*.sql")
    }

    def expand_includes(name: str) -> str:
        return INCLUDE.sub(lambda match: expand_includes(match[1]), sql_by_name[name])

    return {name: expand_includes(name) for name in sorted(sql_by_name)}
