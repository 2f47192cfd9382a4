"""Reference SQL statements that define the expected query results.

Each package stores them in its ``sql`` directory. They use the DuckDB dialect, query the six input tables,
and favour clarity over scalability. The tests validate the Spark jobs against them. A statement
can include another as a subquery with a ``${name}`` placeholder.
"""

import re
from functools import cache
from pathlib import Path


@cache
def statement_files() -> dict[str, Path]:
    """Return a mapping of statement names to SQL file paths."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_statement(name: str) -> str:
    """Load the named SQL statement, recursively expanding placeholders into subqueries."""
    sql = statement_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match[1])})", sql)
