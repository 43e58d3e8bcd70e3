"""SQL statements of what the queries return, for checking them.

Each ``<query>.sql`` file beside the plan modules states one query's result
in plain SQL over the input tables registered as views under their names.
The tests run these statements in DuckDB and compare them with the Spark
plans; they are never used to compute a view.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def load_checks() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file beside the plans."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
