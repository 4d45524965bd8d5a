"""Reference SQL queries for validating job outputs with DuckDB.

Each ``.sql`` file is stored next to its job's code and reads the input tables as views. An optional
first line, ``-- uses: a, b``, declares the other queries it depends on.
"""

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def list_sql_files() -> dict[str, Path]:
    """Return the paths of all SQL files in the package, keyed by query name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def build_job_sql(name: str) -> str:
    """Build a self-contained query with its dependencies inlined as common table expressions."""
    paths = list_sql_files()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        query = paths[cte_name].read_text(encoding="utf-8")
        if query.startswith(_USES_DIRECTIVE):
            for dependency in (
                query.splitlines()[0].removeprefix(_USES_DIRECTIVE).split(",")
            ):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, query)

    add_cte(name)
    cte_sql = ",\n".join(
        f"{cte_name} AS (\n{query})" for cte_name, query in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
