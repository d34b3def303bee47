"""Reference queries in DuckDB SQL that define the jobs' expected results.

The queries favour clarity over scalability and read each feed as a table of the same name. Tests compare each job with
its query. A first-line header ``-- uses: a, b`` declares the files in ``sql/views`` that a query depends on.
"""

from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"
_USES_PREFIX = "-- uses:"


def list_sql_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a SQL definition."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_FOLDER.iterdir()
        if entry.is_file()
    )


def get_sql_definition(job: str) -> str:
    """Return a self-contained reference query for the job with its default options."""
    return prepend_views((_SQL_FOLDER / f"{job}.sql").read_text(encoding="utf-8"))


def prepend_views(query: str) -> str:
    """Prepend the direct and transitive view dependencies of `query` as CTEs."""
    views: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        header = sql.partition("\n")[0]
        for name in (
            header.removeprefix(_USES_PREFIX).replace(",", " ").split()
            if header.startswith(_USES_PREFIX)
            else ()
        ):
            view_sql = (_SQL_FOLDER / "views" / f"{name}.sql").read_text(
                encoding="utf-8"
            )
            collect_dependencies(view_sql)
            views.setdefault(name, view_sql)

    collect_dependencies(query)
    if not views:
        return query
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{view_sql})" for name, view_sql in views.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query}\n)"
