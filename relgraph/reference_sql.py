"""Reference SQL that states what a query returns, for checking the DataFrame code.

Each ``<name>.sql`` file beside the operators is one query in DuckDB's SQL
dialect over the source tables registered as views under their own names.  A
file may read other reference queries as if they were tables; it names them on
a ``-- uses:`` line, and ``reference_sql`` inlines them as common table
expressions, in dependency order.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

_USES = re.compile(r"^--\s*uses:\s*(.+)$", re.MULTILINE)
_PACKAGES = ("relgraph.operators", "relgraph.plans", "relgraph.streaming")


@cache
def _files() -> dict[str, str]:
    found: dict[str, str] = {}
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                found[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return found


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(_files())


def _uses(text: str) -> list[str]:
    out: list[str] = []
    for line in _USES.findall(text):
        out.extend(n.strip() for n in line.split(",") if n.strip())
    return out


def _order(name: str, seen: list[str], visiting: set[str]) -> None:
    if name in seen:
        return
    if name in visiting:
        raise ValueError(f"reference SQL dependency cycle at {name}")
    visiting.add(name)
    for dep in _uses(_files()[name]):
        _order(dep, seen, visiting)
    visiting.discard(name)
    seen.append(name)


def reference_sql(name: str) -> str:
    """Self-contained SQL for ``name`` with the queries it reads inlined."""
    files = _files()
    if name not in files:
        raise KeyError(name)
    ordered: list[str] = []
    _order(name, ordered, set())
    deps = ordered[:-1]
    body = files[name].strip().rstrip(";")
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{files[d].strip().rstrip(';')}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
