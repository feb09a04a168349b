"""Reference implementations of the exact queries, as DuckDB SQL over the input tables.

The files in ``sql/`` are written for clarity instead of speed and share no code with the library,
so the tests can compare the two. ``$name`` in a file is a placeholder for the query of that name.
"""

from __future__ import annotations

from importlib.resources import files
from string import Template

_SQL_FOLDER = files(__package__) / "sql"


def names() -> list[str]:
    """Return the names of all queries and shared subqueries that have a SQL file."""
    return sorted(file.name.removesuffix(".sql") for file in _SQL_FOLDER.iterdir())


def load_sql(name: str) -> str:
    """Load a query with its dependencies inlined. It expects each input table as a view of the same name."""
    template = Template((_SQL_FOLDER / f"{name}.sql").read_text())
    return template.substitute(
        {
            dependency: f"({load_sql(dependency)})"
            for dependency in template.get_identifiers()
        }
    )
