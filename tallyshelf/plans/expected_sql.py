"""Reference DuckDB SQL that defines the expected results of the predefined queries.

The statements in `sql/` favor clarity over speed and assume the queries' default dates. They expect
each input table to be registered as a view of the same name. The tests compare each query with its
statement. Any view from `sql/shared/` that a statement references is prepended as a CTE.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

_SQL_DIR = files(__package__) / "sql"


def names() -> list[str]:
    return sorted(_load_statements(_SQL_DIR))


def build_statement(name: str) -> str:
    """Return the query's SQL as a self-contained statement, with shared views inlined as CTEs."""
    shared_views = _load_statements(_SQL_DIR / "shared")
    ctes = {}

    def resolve_dependencies(sql: str) -> None:
        for view in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if view in shared_views and view not in ctes:
                resolve_dependencies(shared_views[view])
                ctes[view] = f"{view} AS (\n{shared_views[view]})"

    body = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    resolve_dependencies(body)
    cte_sql = ",\n".join(ctes.values())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{body})" if ctes else body


def _load_statements(folder: Traversable) -> dict[str, str]:
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
