"""Reference SQL for checking queries against an independent engine (DuckDB).

Each ``<name>.sql`` file computes one query from the raw tables, which are
expected as views under their own names.  A first line ``-- needs: a, b``
names other reference queries it reads; :func:`reference_sql` inlines them
as common table expressions so the result is one self-contained statement.
"""

from __future__ import annotations

from functools import cache
from importlib import resources


@cache
def _body(name: str) -> tuple[tuple[str, ...], str]:
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    needs: tuple[str, ...] = ()
    first, _, rest = text.partition("\n")
    if first.startswith("-- needs:"):
        needs = tuple(n.strip() for n in first[len("-- needs:"):].split(",") if n.strip())
        text = rest
    return needs, text.strip().rstrip(";")


def available() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )


def reference_sql(name: str) -> str:
    """One self-contained SQL statement for ``name``, dependencies inlined as CTEs."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _body(n)[0]:
            visit(dep)
        if n not in order:
            order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{_body(n)[1]}\n)" for n in order[:-1]]
    main = _body(name)[1]
    return ("WITH " + ",\n".join(ctes) + "\n" + main) if ctes else main
