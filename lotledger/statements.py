"""SQL statements shipped beside the jobs they restate.

Some jobs come with an equivalent SQL statement over the raw tables (named
after them). The statements are plain text files next to the job's module and
are used to cross-check the DataFrame implementation on another engine.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

_ROOT = Path(__file__).resolve().parent


@lru_cache(maxsize=None)
def sql_text(name: str) -> str:
    """Text of ``<name>.sql`` from anywhere in the package."""
    matches = sorted(_ROOT.rglob(f"{name}.sql"))
    if not matches:
        raise KeyError(name)
    return matches[0].read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _ROOT.rglob("*.sql"))
