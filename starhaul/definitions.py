"""Reference SQL definitions of the exact (non-approximate) reports.

Each package keeps them in its ``sql`` directory, written in DuckDB SQL against the tables of a data directory.
They favour readability over performance, and the tests compare the Spark jobs' results against them.
"""

import re
from pathlib import Path

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether a SQL definition exists for ``name``."""
    return name in _find_sql_files()


def sql_definition(name: str) -> str:
    """Load the SQL definition for ``name``, recursively expanding each ``{{other}}`` include as a subquery."""
    template = _find_sql_files()[name].read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda match: f"(\n{sql_definition(match[1])})", template)
