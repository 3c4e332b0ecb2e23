"""Reference SQL queries that define each job's expected output under the default settings.

The queries run on DuckDB against views named after the input tables, and favor clarity over
performance. The tests compare each job with its reference query. Use ``{{name}}`` to include
another query as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_definition(name: str) -> bool:
    """Return whether a reference query with this name exists."""
    return name in _SQL_FILES


def load_definition(name: str) -> str:
    """Load the query in ``NAME.sql``, recursively expanding its subquery placeholders."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_definition(match[1])})", sql
    )
