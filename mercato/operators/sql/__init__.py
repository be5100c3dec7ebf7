"""DuckDB statements that state independently what some queries return.

Each ``<query>.sql`` file reads the tables as views named after them
(``shop_orders``, ``buyers``, ...). Tests run them and compare with the
Spark result of the query of the same name.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def statements() -> dict[str, str]:
    """Query name to SQL text for every statement in this folder."""
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
