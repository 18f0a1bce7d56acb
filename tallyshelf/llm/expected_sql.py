"""Reference SQL defining the expected results of the built-in corpus queries."""

from importlib.resources import files


def get_expected_sql(name: str) -> str:
    """Return the reference DuckDB SQL for the named query, which reads from a `documents` view."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
