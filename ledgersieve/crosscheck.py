"""Independent DuckDB SQL reference queries for validating the results of the Spark jobs.

The queries favour simplicity over scalability. Each ``.sql`` file is stored next to the job it
validates. Queries read the raw tables by name and can include another file with ``${other}``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_crosscheck_sql(name: str) -> str:
    """Load ``<name>.sql``, recursively inlining the files it references as subqueries."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_crosscheck_sql(match[1])})", sql
    )


def has_crosscheck(name: str) -> bool:
    """Return whether the job ``name`` has a reference SQL query."""
    return name in _SQL_FILES
