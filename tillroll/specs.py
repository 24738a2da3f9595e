"""Reference implementations of the exact queries, written in plain DuckDB SQL over the raw tables.

The statements favour clarity over performance and share no code with the jobs; the tests compare their results.
Each is stored in the ``sql`` directory next to its query. ``@name`` in a statement is a placeholder for the common
table expressions of that name in ``sources/sql``.
"""

import re
from importlib.resources import files


def load_sql(package: str, name: str) -> str:
    """Load the fully expanded reference SQL for a query in ``tillroll.<package>.queries``."""
    return expand_sql(
        (files("tillroll") / package / "sql" / f"{name}.sql").read_text(
            encoding="utf-8"
        )
    )


def expand_sql(statement: str) -> str:
    """Replace every ``@name`` placeholder with the SQL it refers to."""
    return re.sub(
        r"@(\w+)", lambda match: load_sql("sources", match[1]).strip(), statement
    )


def list_sql_queries(package: str) -> list[str]:
    """Return the names of a package's queries that have reference SQL."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in (files("tillroll") / package / "sql").iterdir()
    )
