"""Reference SQL of the operators, for checking them with another engine.

Each ``sql/<query>.sql`` file states one query's result in plain SQL over the
raw snapshot tables registered as views under their own names
(``old_nodes`` ... ``new_users``).  All of them share the views of
``sql/snapshot_views.sql``.  The statements are written for DuckDB and brute
force where the Spark plan is clever (segment pairs, per-row iteration), which
makes them independent checks rather than copies of the plans.
"""

from __future__ import annotations

from pathlib import Path

_FOLDER = Path(__file__).with_name("sql")
_PRELUDE = "snapshot_views"


def names() -> list[str]:
    return sorted(p.stem for p in _FOLDER.glob("*.sql") if p.stem != _PRELUDE)


def statement(name: str) -> str:
    """The full SQL statement giving query ``name``'s rows."""
    prelude = (_FOLDER / f"{_PRELUDE}.sql").read_text()
    body = (_FOLDER / f"{name}.sql").read_text()
    return f"{prelude}\n{body}"
