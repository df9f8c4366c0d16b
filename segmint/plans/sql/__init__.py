"""DuckDB SQL that states what the queries return, one ``<query>.sql`` file each.

The files are written against the warehouse tables registered as views under
their own names, and serve to check the Spark jobs on small tables. A file
may start with ``-- uses: a, b``: its statement then reads the results of the
queries ``a`` and ``b`` by those names, and :func:`statement` puts their SQL
(and that of everything they use in turn) in front of it as common table
expressions, so every statement runs alone.
"""

from __future__ import annotations

import re
from importlib import resources

_USES = re.compile(r"^--\s*uses:\s*(.+)$", re.MULTILINE)


def _text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def _uses(text: str) -> list[str]:
    found = _USES.search(text)
    return [u.strip() for u in found.group(1).split(",") if u.strip()] if found else []


def _body(text: str) -> str:
    lines = [ln for ln in text.strip().splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def statement(name: str) -> str:
    """The runnable SQL of ``<name>.sql`` with the queries it uses inlined."""
    order: list[str] = []

    def visit(n: str, path: tuple[str, ...]) -> None:
        if n in order:
            return
        if n in path:
            raise ValueError(f"cycle in SQL uses: {' -> '.join((*path, n))}")
        for dep in _uses(_text(n)):
            visit(dep, (*path, n))
        order.append(n)

    visit(name, ())
    deps = order[:-1]
    body = _body(_text(name))
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(_text(d))}\n)" for d in deps)
    if re.match(r"(?i)with\s", body):
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def statements() -> dict[str, str]:
    """Every query that has a SQL file, keyed by its name."""
    names = sorted(
        e.name[: -len(".sql")] for e in resources.files(__name__).iterdir() if e.name.endswith(".sql")
    )
    return {n: statement(n) for n in names}
