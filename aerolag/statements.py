"""Reference DuckDB queries that tests compare job results against. They are not designed to scale.

Each ``.sql`` file is stored next to its job's code and assumes the UTC time zone. A directive such as
``-- uses: a; b = c(a)`` declares two CTEs: ``a``, the result of ``a.sql``, and ``b``, the result of
``c.sql`` with ``a`` substituted for ``$1``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses:(.*)\n", re.MULTILINE)


def list_statement_names() -> list[str]:
    """Return all statement names, including those used only as CTEs in other statements."""
    return sorted(_texts())


def build_statement(name: str) -> str:
    """Build a self-contained query over views named after the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in _resolve_ctes(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_ctes(
    name: str, file_stem: str | None = None, *arguments: str
) -> dict[str, str]:
    sql = _texts()[file_stem or name]
    ctes: dict[str, str] = {}
    for directive in _USES_PATTERN.findall(sql):
        for dependency in directive.split(";"):
            ctes |= _resolve_ctes(*re.findall(r"\w+", dependency))
    return ctes | {
        name: re.sub(
            r"\$(\d)",
            lambda match: arguments[int(match[1]) - 1],
            _USES_PATTERN.sub("", sql),
        )
    }


@cache
def _texts() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }
