"""Independent DuckDB SQL implementations of the named jobs.

Each job's query is in ``sql/<job>.sql``. Shared macros are in ``sql/shared/`` and are included with ``{{name}}``, or
with ``{{name argument}}`` for an expression, where ``$1`` is the placeholder for the argument.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def load_equivalent_sql() -> dict[str, str]:
    """Load each job's SQL query with macros expanded, keyed by job name."""
    return {
        path.stem: expand_sql_macros(path.read_text(encoding="utf-8"))
        for path in sorted(_SQL_DIR.glob("*.sql"))
    }


def expand_sql_macros(statement: str) -> str:
    """Recursively replace the macro references in ``statement`` with their shared SQL definitions."""

    def expand_macro(match: re.Match[str]) -> str:
        macro_sql = (_SQL_DIR / "shared" / f"{match[1]}.sql").read_text(
            encoding="utf-8"
        )
        return f"({expand_sql_macros(macro_sql.replace('$1', match[2]))})"

    return re.sub(r"\{\{(\w+) ?(.*?)\}\}", expand_macro, statement)
