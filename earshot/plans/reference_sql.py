"""Reference statements in DuckDB SQL, used to check the Spark plans.

Each ``sql/<query>.sql`` states what one query returns, over the tables
registered as views under their own names. A statement that begins with
``WITH`` stands alone; any other is appended to the shared
``decoded_messages.sql`` prelude (decoded plays, the three total levels and
their rankings) and may open with further ``, name AS (...)`` definitions.

These statements are a second, independent formulation of each query for
tests; they are not used to execute anything.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("sql")
_PRELUDE = "decoded_messages"


def names() -> list[str]:
    """Queries that have a reference statement."""
    return sorted(p.stem for p in _DIR.glob("*.sql") if p.stem != _PRELUDE)


def statement(name: str) -> str:
    """The complete reference statement of query ``name``."""
    body = (_DIR / f"{name}.sql").read_text().strip()
    if body.upper().startswith("WITH"):
        return body
    return (_DIR / f"{_PRELUDE}.sql").read_text().rstrip() + "\n" + body
