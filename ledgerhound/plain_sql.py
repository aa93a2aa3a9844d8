"""Reference implementations of the jobs in plain DuckDB SQL, not tuned for scale. Tests compare each job to its SQL.

Queries are stored in the ``sql`` directories next to the jobs. A ``{name}`` placeholder inlines another query.
"""

import re
from importlib.resources import files

_PACKAGES = ("ledgerhound.jobs", "ledgerhound.streaming")


def load_sql(name: str) -> str:
    """Load the named query and expand its placeholders. The query expects views named after the input tables."""
    for package in _PACKAGES:
        sql_file = files(package) / "sql" / f"{name}.sql"
        if sql_file.is_file():
            return re.sub(
                r"\{([a-z_]+)\}",
                lambda match: f"(\n{load_sql(match[1])})",
                sql_file.read_text("utf-8"),
            )
    raise KeyError(f"no SQL named {name}")
