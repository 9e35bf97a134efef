"""Reference SQL for the built-in queries. Tests run it on DuckDB and compare the results.

The SQL is stored next to the query's module as ``sql/FUNCTION_NAME.sql``. A ``{{ name }}`` placeholder expands to the
subquery in ``name.sql``, resolved from the same directory with a fallback to the shared ``farelake/sql``. These files
exist only in the source checkout and are not shipped with the installed package.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "sql"


def get_expected_sql(query: Callable) -> str | None:
    """Return the reference SQL for ``query``, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return _render_sql_template(path) if path.exists() else None


def _render_sql_template(path: Path) -> str:
    def render_subquery(placeholder: re.Match) -> str:
        sibling = path.with_stem(placeholder[1])
        return f"(\n{_render_sql_template(sibling if sibling.exists() else _SHARED_SQL_DIR / sibling.name)})"

    return re.sub(r"\{\{ (\w+) \}\}", render_subquery, path.read_text(encoding="utf-8"))
