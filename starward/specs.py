"""Reference SQL queries that specify the jobs' expected output, written for DuckDB.

A job whose output can be specified exactly has a file of the same name in the `sql` folder next to
its module; `<name>_without_keys.sql` specifies the output without its arbitrary surrogate keys. The
queries favour clear correctness over performance and share no code with the jobs, so they serve as
an independent test oracle. They expect each input table to be registered as a view under its name.
"""

import re
from collections.abc import Callable
from importlib.resources import files

_SHARED_SQL_FILES = (
    "sources/sql/shared_definitions.sql",
    "plans/warehouse/sql/shared_definitions.sql",
)


def load_spec_sql(job: Callable, suffix: str = "") -> str | None:
    """Return a job's reference query with the shared CTEs it needs, or None if it has no query."""
    package = job.__module__.rpartition(".")[0]
    sql_file = package and files(package).joinpath(f"sql/{job.__name__}{suffix}.sql")
    if not sql_file or not sql_file.is_file():
        return None
    query = sql_file.read_text("utf-8")
    required_ctes: list[str] = []
    for name, definition in reversed(_load_shared_ctes()):
        if any(re.search(rf"\b{name}\b", text) for text in (query, *required_ctes)):
            required_ctes.insert(0, definition)
    if not required_ctes:
        return query
    return "WITH\n" + ",\n".join(required_ctes) + f"\nSELECT * FROM (\n{query})"


def _load_shared_ctes() -> list[tuple[str, str]]:
    """Return the shared CTEs as (name, definition) pairs. Each depends only on earlier ones."""
    texts = [
        files("starward").joinpath(path).read_text("utf-8")
        for path in _SHARED_SQL_FILES
    ]
    ctes = [cte for text in texts for cte in text.strip().split("\n\n")]
    return [(re.search(r"^(\w+) AS \(", cte, re.MULTILINE)[1], cte) for cte in ctes]
