"""DuckDB reference SQL for the jobs, used to check them.

Each file in `sql/` holds one SELECT named after what it computes. A line
`-- needs: a, b` names the other files it reads as relations; they are
inlined as common table expressions, dependencies first. The input tables
(`trip_records` and so on) are expected as views of the same names.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_NEEDS = re.compile(r"^--\s*needs:\s*(.+)$", re.MULTILINE)


def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _needs(name: str) -> list[str]:
    m = _NEEDS.search(_text(name))
    return [n.strip() for n in m.group(1).split(",")] if m else []


def _body(name: str) -> str:
    lines = [ln for ln in _text(name).splitlines() if not ln.startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def reference_sql(name: str) -> str:
    """The complete DuckDB query for `name`, with its dependencies inlined."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _needs(n):
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    body = _body(name)
    if not order:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_body(dep)}\n)" for dep in order)
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    """Names of all reference queries."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
