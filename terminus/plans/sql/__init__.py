"""DuckDB SQL stating what some reports return, used to test them.

Each ``<name>.sql`` file computes the same result as the report of that name,
over views named after the tables.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def load_all() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
