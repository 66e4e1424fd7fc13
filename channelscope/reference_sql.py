"""Reference SQL of the queries, for comparing results with DuckDB.

Each query with a plain-SQL statement of its result keeps it as
``<query>.sql`` beside the module that computes it.  The text is DuckDB SQL
over the raw tables registered as views under their own names; the shared
selection of current exports is spliced in where a file says
``/*current_exports*/``.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent
_PRELUDE = _PACKAGE / "sources" / "current_exports.sql"
_TOKEN = "/*current_exports*/"


@lru_cache(maxsize=None)
def _index() -> dict[str, Path]:
    found = {}
    for path in sorted(_PACKAGE.rglob("*.sql")):
        if path != _PRELUDE:
            found[path.stem] = path
    return found


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(_index())


def reference_sql(name: str) -> str:
    """The DuckDB statement of query ``name``, prelude included."""
    text = _index()[name].read_text()
    if _TOKEN in text:
        prelude = "\n".join(
            line for line in _PRELUDE.read_text().splitlines() if not line.startswith("--")
        )
        text = text.replace(_TOKEN, prelude)
    return text
