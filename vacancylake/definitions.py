"""Reference SQL definitions for the queries over stored tables.

Each `sql/<name>.sql` sits next to its query's implementation and expresses the same logic as simply
as possible, without optimizing for scale. The files use the DuckDB dialect and reference tables by
name. Tests compare every job with its reference SQL. `${name}` inlines another definition as a subquery.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def sql_definition(name: str) -> str:
    """Return the reference SQL for `name`, with its dependencies inlined as subqueries."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    return template.safe_substitute(
        {ref: f"(\n{sql_definition(ref)})" for ref in template.get_identifiers()}
    )
