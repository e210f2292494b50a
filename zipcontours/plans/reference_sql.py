"""Reference SQL (DuckDB dialect) stating what some queries return, used to test them.

Each ``sql/<name>.sql`` file computes the result of the query ``<name>`` over the input
tables registered as views under their own names. ``{point_in_zone}`` inside a file is
replaced by the shared point-in-polygon fragment, which judges containment by the
non-zero winding rule with points on an edge counted outside.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent / "sql"


def _load() -> dict[str, str]:
    fragments = {p.stem.lstrip("_"): p.read_text() for p in _DIR.glob("_*.sql")}
    out = {}
    for p in sorted(_DIR.glob("[!_]*.sql")):
        text = p.read_text()
        for _ in range(len(fragments) + 1):
            before = text
            for k, v in fragments.items():
                text = text.replace("{" + k + "}", v)
            if text == before:
                break
        out[p.stem] = text
    return out


REFERENCE_SQL = _load()
