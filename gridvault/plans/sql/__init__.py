"""DuckDB SQL stating what the jobs return, used as independent oracles in tests.

Each ``<job>.sql`` file holds the final query of one job; files starting with ``_`` define common
table expressions (``name AS (...)``) that queries and other fragments list in a ``-- needs:``
header. :func:`oracle_queries` inlines the needed fragments, in dependency order, into one
``WITH RECURSIVE`` statement per job that runs over the extract tables registered as views.
"""

from __future__ import annotations

import os
import re

HERE = os.path.dirname(__file__)
_NEEDS = re.compile(r"^--\s*needs:(.*)$", re.MULTILINE)


def _read(name: str) -> str:
    with open(os.path.join(HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def _needs(text: str) -> list[str]:
    out = []
    for m in _NEEDS.finditer(text):
        out += [n.strip() for n in m.group(1).replace(",", " ").split() if n.strip()]
    return out


def compose(name: str) -> str:
    """The full SQL of one job: its fragments as common table expressions, then its query."""
    order: list[str] = []

    def visit(frag: str) -> None:
        if frag in order:
            return
        for dep in _needs(_read(f"_{frag}")):
            visit(dep)
        order.append(frag)

    body = _read(name)
    for dep in _needs(body):
        visit(dep)
    if not order:
        return body
    ctes = ",\n".join(_NEEDS.sub("", _read(f"_{f}")).strip() for f in order)
    return f"WITH RECURSIVE {ctes}\n{_NEEDS.sub('', body).strip()}"


def oracle_queries() -> dict[str, str]:
    """Job name → SQL for every job with an oracle file."""
    names = sorted(f[:-4] for f in os.listdir(HERE) if f.endswith(".sql") and not f.startswith("_"))
    return {n: compose(n) for n in names}
