"""Reference SQL for the jobs whose results can be specified exactly.

Each query is in a ``.sql`` file next to its job and is written for DuckDB, with the input tables
registered as views. The queries document each job's output and provide expected results for tests.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def find_sql_files() -> dict[str, Path]:
    """Return the path of every SQL file in the package, keyed by query name (the file stem)."""
    return {path.stem: path for path in sorted(_PACKAGE_DIR.rglob("*.sql"))}


def expand_includes(sql: str) -> str:
    """Replace each ``${name}`` placeholder in ``sql`` with the named query, as a subquery."""
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_sql(match[1])})", sql)


def load_sql(name: str) -> str:
    """Load the query ``name`` with all includes expanded."""
    return expand_includes(find_sql_files()[name].read_text(encoding="utf-8"))
