"""Reference SQL definitions of the queries, in the DuckDB dialect.

The definitions favor readability over scalability. One definition can reference another by its file name, and the
raw tables must be registered as views.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from importlib import resources


@cache
def _load_sql_files() -> dict[str, str]:
    folder = resources.files(__package__) / "sql"
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in folder.iterdir()
    }


def build_query_sql(name: str) -> str:
    """Build a single SQL statement for query ``name``, with its dependencies as common table expressions."""
    sql_by_name = _load_sql_files()
    dependencies = {}
    pending = [name]
    while pending:
        current = pending.pop()
        dependencies[current] = sorted(
            set(re.findall(r"\b(?:FROM|JOIN) (\w+)", sql_by_name[current]))
            & sql_by_name.keys()
        )
        pending += [
            dependency
            for dependency in dependencies[current]
            if dependency not in dependencies
        ]
    ctes = ",\n".join(
        f"{cte} AS (\n{sql_by_name[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
