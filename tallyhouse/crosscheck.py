"""Reference SQL for cross-checking query results with DuckDB.

Each subpackage keeps ``sql/NAME.sql`` next to its code. The statements favour clarity over performance
and share no logic with the Spark code. They read the input tables by name and assume a UTC session
time zone. A ``{{name}}`` placeholder expands to another statement as a subquery.
"""

import re
from functools import cache
from pathlib import Path


@cache
def statements() -> dict[str, str]:
    """Load all SQL statements, keyed by name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def get_crosscheck_sql(name: str) -> str:
    """Return the named statement as a self-contained SELECT, expanding placeholders recursively."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{get_crosscheck_sql(match[1])})",
        statements()[name],
    )
