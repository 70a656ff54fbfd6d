"""Reference implementations of the queries in DuckDB SQL, used for expected results in tests.

The statements refer to the archive's tables by name. They are written to be easy to verify on
typical shop pages, not to scale or to handle every kind of markup. A `-- uses: a, b` directive
makes `a.sql` and `b.sql` available to a statement as CTEs.
"""

from __future__ import annotations

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql(name: str, *columns: str) -> str:
    """Build a query from `<name>.sql` and its dependencies, selecting `columns` (default: all)."""
    ctes = ",\n".join(
        f"{cte} AS (\n{sql})" for cte, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT {', '.join(columns) or '*'} FROM {name}"


def _load_with_dependencies(name: str) -> dict[str, str]:
    sql = (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    ctes: dict[str, str] = {}
    for directive in _USES_PATTERN.findall(sql):
        for dependency in directive.split(", "):
            ctes |= _load_with_dependencies(dependency)
    return ctes | {name: sql}
