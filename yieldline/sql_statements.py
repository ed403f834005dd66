"""Reference SQL implementations of the jobs, in DuckDB's dialect.

They are stored in the ``sql`` folder beside each job and are written for clarity, not for scale.
The tests use them to cross-check job output. A first line ``-- with: a, b`` includes the statements
``a`` and ``b`` as CTEs of the same names, and ``{{a}}`` inlines the text of ``a``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_DEPENDENCY_PREFIX = "-- with:"


def names() -> set[str]:
    """Return the names of all statements."""
    return set(_files())


def load_statement(name: str) -> str:
    """Load the named statement, resolving its includes and CTE dependencies."""
    sql = _files()[name].read_text(encoding="utf-8")
    sql = re.sub(r"\{\{(\w+)\}\}", lambda match: load_statement(match[1]), sql)
    first_line, _, body = sql.partition("\n")
    if not first_line.startswith(_DEPENDENCY_PREFIX):
        return sql
    dependencies = first_line.removeprefix(_DEPENDENCY_PREFIX).replace(",", " ").split()
    ctes = ",\n".join(f"{dep} AS (\n{load_statement(dep)})" for dep in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{body})\n"


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}
