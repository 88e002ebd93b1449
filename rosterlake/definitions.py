"""Reference implementations of the queries in plain DuckDB SQL over the source tables.

The statements are stored in each package's ``sql`` directory. They favor obvious correctness over speed, and the
tests compare the Spark jobs against them. ``$name`` in a statement expands to the named statement as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return name in _SQL_FILES


def load_sql_definition(name: str) -> str:
    """Load the named SQL statement, recursively inlining its ``$name`` references."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$([a-z_]+)", lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )
