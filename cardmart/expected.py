"""Reference DuckDB SQL that the tests use to compute each query's expected result.

A query's SQL is stored in ``sql/<name>.sql`` next to its module. A ``{{name}}`` placeholder
expands to the shared fragment ``cardmart/sql/<name>.sql``.
"""

import re
from collections.abc import Callable
from importlib.resources import files

_FRAGMENT_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def load_expected_sql(query: Callable) -> str | None:
    """Load a query's reference SQL, or return None if it has no fixed result (samples, models)."""
    sql_path = files(query.__module__) / "sql" / f"{query.__name__}.sql"
    return (
        _expand_fragments(sql_path.read_text(encoding="utf-8"))
        if sql_path.is_file()
        else None
    )


def _expand_fragments(sql: str) -> str:
    def load_fragment(match: re.Match) -> str:
        fragment_path = files("cardmart") / "sql" / f"{match[1]}.sql"
        return _expand_fragments(fragment_path.read_text(encoding="utf-8").strip())

    return _FRAGMENT_PATTERN.sub(load_fragment, sql)
