"""Reference SQL that the tests use to validate the queries whose results SQL can express.

The statements target DuckDB and are not optimised. They read views named ``documents``, ``pages``
and ``benchmark`` with unique ids. A statement can include another as a subquery with ``{{name}}``.
"""

import re
from pathlib import Path


def load_sql(name: str) -> str:
    """Load ``sql/NAME.sql``, recursively inlining referenced statements as subqueries."""
    template = (Path(__file__).parent / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", template)
