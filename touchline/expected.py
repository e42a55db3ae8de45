"""Load the reference SQL that defines expected job results for the tests.

Queries are stored in each package's `sql` folder, use the DuckDB dialect and read input tables by
name. A `{{name}}` placeholder inlines the named query as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def statement_names() -> set[str]:
    """Return all query names. A query named after a job defines that job's expected result."""
    return set(_SQL_FILES)


def expand_sql(sql: str) -> str:
    """Replace each `{{name}}` placeholder in `sql` with the named query."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{expected_sql(match[1])})", sql)


def expected_sql(name: str) -> str:
    """Return the named query with all placeholders expanded."""
    return expand_sql(_SQL_FILES[name].read_text(encoding="utf-8"))
