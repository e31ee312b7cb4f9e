"""Reference SQL for checking the jobs against an independent engine.

Each ``<name>.sql`` file beside a job's code states in plain SQL what the job
returns over the stored tables (registered as views under their table
names).  A file may start with ``-- uses: a, b`` to build on other
statements; :func:`statement` inlines those as common table expressions.  A
name without a statement is a published relation that the caller registers as a
view (:func:`relations`); those are checked by rows worked out by hand.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_ROOT = Path(__file__).resolve().parent


_EXTRA: list[Path] = []


def add_search_dir(path: str | Path) -> None:
    """Also look for statements in ``path`` (for SQL kept beside code outside the package)."""
    p = Path(path).resolve()
    if p not in _EXTRA:
        _EXTRA.append(p)
        _files.cache_clear()


@cache
def _files() -> dict[str, Path]:
    found = {p.stem: p for p in _ROOT.rglob("*.sql")}
    for extra in _EXTRA:
        found.update({p.stem: p for p in extra.rglob("*.sql")})
    return found


def names() -> list[str]:
    """All statements that have a reference SQL file."""
    return sorted(_files())


def _source(name: str) -> str:
    """The statement without its leading comment lines."""
    lines = _files()[name].read_text().splitlines()
    while lines and (not lines[0].strip() or lines[0].lstrip().startswith("--")):
        lines.pop(0)
    return "\n".join(lines).strip().rstrip(";")


def _uses(name: str) -> list[str]:
    for line in _files()[name].read_text().splitlines():
        line = line.strip()
        if line.startswith("-- uses:"):
            return [u.strip() for u in line[len("-- uses:") :].split(",") if u.strip()]
    return []


def relations(name: str) -> list[str]:
    """The published relations that ``name`` reads, itself or through the statements it uses."""
    found = set()
    for dep in _uses(name):
        found |= set(relations(dep)) if dep in _files() else {dep}
    return sorted(found)


def statement(name: str) -> str:
    """The full SQL of ``name`` with every statement it uses inlined as a CTE."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses(n):
            if dep in _files():
                visit(dep)
        if n not in order:
            order.append(n)

    visit(name)
    deps = order[:-1]
    body = _source(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_source(d)}\n)" for d in deps)
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"
