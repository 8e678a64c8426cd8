"""Reference SQL kept beside the plan modules, one file per query.

Each ``sql/<query>.sql`` file states, in DuckDB's dialect over the data-folder
tables (``activity_log``, ``song_catalog``, ``wh_songplays`` ...), what the
query of the same name returns.  The tests run both and compare the results.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_ROOT = Path(__file__).resolve().parent


@cache
def _index() -> dict[str, Path]:
    return {p.stem: p for p in sorted(_ROOT.glob("*/sql/*.sql"))}


def query_sql(name: str) -> str | None:
    """The reference SQL of query ``name``, or None if it has none."""
    path = _index().get(name)
    return path.read_text() if path else None


def all_query_sql() -> dict[str, str]:
    """Reference SQL of every query that has one, by query name."""
    return {name: path.read_text() for name, path in _index().items()}
