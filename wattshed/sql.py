"""Reference implementations of the jobs in DuckDB SQL, used to validate their results.

The `sql` directories next to the jobs contain one query per file, written for clarity rather than scale. A query
references the raw sources and other queries by name. `functions/sql` contains single-argument macros,
which a query calls as `$name(column)`.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_QUERY_PATHS = {
    path.stem: path
    for subpackage in ("plans", "streaming")
    for path in (_PACKAGE_DIR / subpackage).glob("sql/*.sql")
}


def _strip_comments(sql: str) -> str:
    return re.sub(r"(?m)^\s*--.*\n", "", sql).strip()


def _expand_macro_call(call: re.Match) -> str:
    body = _strip_comments(
        (_PACKAGE_DIR / "functions" / "sql" / f"{call[1]}.sql").read_text("utf-8")
    )
    return _expand_macros(body.replace("$1", call[2]))


def _expand_macros(sql: str) -> str:
    return re.sub(r"\$(\w+)\(([\w.]+)\)", _expand_macro_call, _strip_comments(sql))


def build_standalone_query(query: str, **overrides: str) -> str:
    """Build a single statement over the raw sources from `query`, with its dependencies prepended as CTEs.

    `overrides` maps dependency names to replacement SQL.
    """
    ctes: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> str:
        sql = _expand_macros(sql)
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if name in _QUERY_PATHS and name not in ctes:
                ctes[name] = resolve_dependencies(
                    overrides.get(name) or _QUERY_PATHS[name].read_text("utf-8")
                )
        return sql

    ctes["result"] = resolve_dependencies(query)
    cte_sql = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM result"


def has_job_sql(name: str) -> bool:
    """Return whether the job `name` has a reference SQL query."""
    return name in _QUERY_PATHS


def build_job_sql(name: str, **overrides: str) -> str:
    """Build the standalone reference query for the job `name`."""
    return build_standalone_query(_QUERY_PATHS[name].read_text("utf-8"), **overrides)
