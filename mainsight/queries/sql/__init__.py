"""Reference implementations of the queries in plain, unoptimised DuckDB SQL, used by the tests.

Each file reads the input tables by name. `-- Uses: a, b` also exposes other files as tables, and
`-- Reads a as b` substitutes file `a` for `b` in all of its direct and transitive dependencies.
"""

import re
from collections.abc import Mapping
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- Uses: (.*)$", re.MULTILINE)
_SUBSTITUTION_PATTERN = re.compile(r"^-- Reads (\w+) as (\w+)$", re.MULTILINE)


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(sql: str, substitutions: Mapping[str, str]) -> dict[str, str]:
    """Return the SQL of a statement's dependencies, keyed by name in topological order."""
    ctes: dict[str, str] = {}
    for line in _USES_PATTERN.findall(sql):
        for name in line.split(", "):
            dependency_sql = _read_sql_file(substitutions.get(name, name))
            if _SUBSTITUTION_PATTERN.search(dependency_sql):
                # Nest this file's dependencies so its substitutions do not affect other files.
                ctes[name] = inline_dependencies(dependency_sql)
            else:
                ctes |= _resolve_dependencies(dependency_sql, substitutions) | {
                    name: dependency_sql
                }
    return ctes


def inline_dependencies(sql: str) -> str:
    """Prepend a statement's dependencies as CTEs, so that it requires only the input tables."""
    substitutions = {
        original: replacement
        for replacement, original in _SUBSTITUTION_PATTERN.findall(sql)
    }
    ctes = _resolve_dependencies(sql, substitutions) | {"result": sql}
    clauses = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})" for name, body in ctes.items()
    )
    return f"WITH {clauses}\nSELECT * FROM result"


def load_sql(name: str) -> str:
    """Load the statement in `<name>.sql` with its dependencies inlined."""
    return inline_dependencies(_read_sql_file(name))
