"""Reference DuckDB SQL for the exact queries, used as documentation and as a test oracle.

The SQL defines the expected results and is not designed to scale. It reads views named after the
input tables and can reference the CTEs in ``shared`` by file name. Timestamps are naive UTC.
"""

import re
from pathlib import Path

_ROOT = Path(__file__).parent
_SHARED_SQL_DIR = _ROOT / "shared"


def load_sql_definitions() -> dict[str, str]:
    """Load each SQL definition as a self-contained statement, keyed by query name."""
    paths = [
        path for path in sorted(_ROOT.glob("*/*.sql")) if path.parent != _SHARED_SQL_DIR
    ]
    return {path.stem: prepend_shared_ctes(path.read_text("utf-8")) for path in paths}


def prepend_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs that a statement depends on."""
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _resolve_dependencies(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _resolve_dependencies(statement: str) -> dict[str, str]:
    """Recursively collect the shared CTEs that a statement references, in dependency order."""
    dependencies = {}
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement):
        if (path := _SHARED_SQL_DIR / f"{name}.sql").exists():
            sql = path.read_text("utf-8")
            dependencies |= _resolve_dependencies(sql) | {name: sql}
    return dependencies
