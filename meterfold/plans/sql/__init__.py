"""DuckDB reference SQL for the named queries, written independently to test the Spark code.

Each file contains one query. An optional first line ``-- with: a, b`` lists the files in ``steps/``
to include as common table expressions (CTEs), which may declare dependencies of their own.
"""

from importlib.resources import files

_HEADER = "-- with:"


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL implementation."""
    filenames = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def load_query_sql(name: str) -> str:
    """Load a query's SQL with all its CTEs. It expects views named after the snapshot tables."""
    return prepend_ctes(_read_sql_file(name))


def prepend_ctes(query_text: str) -> str:
    """Recursively resolve the CTEs listed in a query's ``-- with:`` header and prepend them."""
    ctes: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> str:
        if not sql.startswith(_HEADER):
            return sql
        header, _, body = sql.partition("\n")
        for cte_name in header.removeprefix(_HEADER).replace(",", " ").split():
            if cte_name not in ctes:
                ctes[cte_name] = resolve_dependencies(
                    _read_sql_file(f"steps/{cte_name}")
                )
        return body

    query = resolve_dependencies(query_text)
    if not ctes:
        return query
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{query})"


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
