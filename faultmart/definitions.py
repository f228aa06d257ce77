"""Reference SQL that defines each job's expected output from the input tables.

The queries use the DuckDB dialect and are stored alongside the jobs in `sql/<job>.sql`. They are
written for readability and for validating results on small datasets, not to scale. A `{{name}}`
placeholder expands to the common table expression (CTE) in `plans/sql/shared/<name>.sql`.
"""

import re
from importlib.resources import files

_PACKAGE = files("faultmart")
_SQL_DIRS = (_PACKAGE / "plans" / "sql", _PACKAGE / "streaming" / "sql")
_SHARED_SQL_DIR = _PACKAGE / "plans" / "sql" / "shared"


def expand_shared_expressions(statement: str) -> str:
    """Recursively replace `{{name}}` placeholders with their shared CTEs."""

    def render_cte(match: re.Match) -> str:
        body = (_SHARED_SQL_DIR / f"{match[1]}.sql").read_text(encoding="utf-8")
        return f"{match[1]} AS (\n{expand_shared_expressions(body)})"

    return re.sub(r"\{\{(\w+)\}\}", render_cte, statement)


def sql_definitions() -> dict[str, str]:
    """Return runnable reference SQL, keyed by job name, for each job expressible in SQL."""
    return {
        file.name.removesuffix(".sql"): expand_shared_expressions(
            file.read_text(encoding="utf-8")
        )
        for sql_dir in _SQL_DIRS
        for file in sorted(sql_dir.iterdir(), key=lambda file: file.name)
        if file.name.endswith(".sql")
    }
