"""Reference SQL statements that define the expected output of the reports.

Most reports have a ``.sql`` file alongside them with a straightforward equivalent in the DuckDB dialect,
written for one fixed run. The tests compare each Spark plan's output with its statement's. A statement
declares its dependencies in a ``-- uses:`` line, where ``a AS b`` substitutes statement ``a`` for ``b``.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def statement_files() -> dict[str, Path]:
    """Return the path of every SQL file in the package, keyed by statement name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_statement(name: str) -> str:
    """Load the named statement with its dependencies, ready to run against the source tables."""
    return prepend_ctes(statement_files()[name].read_text(encoding="utf-8"))


def prepend_ctes(sql: str) -> str:
    """Prepend the statements that ``sql`` depends on as common table expressions."""
    ctes: dict[str, str] = {}
    _collect_dependencies(sql, ctes)
    if not ctes:
        return sql
    definitions = ",\n".join(
        f"{name} AS (\n{cte_sql})" for name, cte_sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{sql})"


def _collect_dependencies(sql: str, ctes: dict[str, str]) -> None:
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            name, _, alias = dependency.partition(" AS ")
            if (alias or name) not in ctes:
                cte_sql = statement_files()[name].read_text(encoding="utf-8")
                _collect_dependencies(cte_sql, ctes)
                ctes[alias or name] = cte_sql
