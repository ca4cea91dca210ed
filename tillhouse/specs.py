"""Executable specifications: DuckDB SQL that defines the expected result of a built-in query.

Each specification is named after its query and stored in the ``sql`` folder next to the query's
module. It reads the dataset's tables as views and may use the shared CTEs in ``common_terms.sql``.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_COMMON_CTES_PATH = Path(__file__).with_name("common_terms.sql")


def get_spec_sql(query: Callable) -> str | None:
    """Return a query's self-contained SQL spec, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return with_common_ctes(path.read_text(encoding="utf-8")) if path.exists() else None


def with_common_ctes(sql: str) -> str:
    return f"{_COMMON_CTES_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{sql}\n)"
