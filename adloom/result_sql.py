"""Reference SQL for verifying the results of the predefined queries with DuckDB.

The SQL for ``adloom.<package>.queries.<name>`` is in ``<package>/sql/<name>.sql``. Statements
reference the input tables by name and share the definitions in ``result_terms.sql``.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def build_result_sql(query: Callable) -> str | None:
    """Return a query's full reference SQL, or ``None`` if it has none (estimates and models)."""
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    if not sql_path.is_file():
        return None
    shared_sql = Path(__file__).with_name("result_terms.sql").read_text()
    return f"{shared_sql}SELECT * FROM (\n{sql_path.read_text()})"
