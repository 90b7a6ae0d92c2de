"""Reference implementations of the reports in DuckDB SQL, over views named after the tables.

The SQL favours clarity over speed. It is independent of the Spark code, and the tests compare the results of
the two. A `$name` placeholder in a file expands to the contents of `common/<name>.sql`.
"""

from __future__ import annotations

from importlib.resources import files
from string import Template


def expand_sql_fragments(sql: str) -> str:
    """Replace each `$name` placeholder in `sql` with its shared SQL fragment."""
    fragments = (files(__name__) / "common").iterdir()
    return Template(sql).substitute(
        {
            fragment.name.removesuffix(".sql"): fragment.read_text().strip()
            for fragment in fragments
        }
    )


def load_report_sql(name: str) -> str:
    """Return the fully expanded SQL for the report `name`."""
    return expand_sql_fragments((files(__name__) / f"{name}.sql").read_text())


def names() -> list[str]:
    """Return the sorted names of the reports that have reference SQL."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )
