"""Expected-result SQL (DuckDB dialect) stating what several reports return.

Each ``<name>.sql`` file computes the report ``name`` over the raw tables,
registered as views under their own names.  A first-line comment
``-- uses: a, b`` names other reports it reads; :func:`expected_sql` inlines
them as common table expressions, so each result is one self-contained query.
The test suite runs these against the same tables and compares.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Reports that have expected-result SQL (files starting with ``_`` are shared helpers)."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        return [n.strip() for n in first[len("-- uses:"):].split(",") if n.strip()]
    return []


def expected_sql(name: str) -> str:
    """The self-contained SQL for ``name``, with the reports it uses inlined."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses(_text(n)):
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    body = _text(name)
    if not order:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_text(dep).strip().rstrip(';')}\n)" for dep in order)
    return f"WITH {ctes}\nSELECT * FROM (\n{body.strip().rstrip(';')}\n)"
