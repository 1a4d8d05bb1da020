"""Plain-SQL statements of what some jobs return, for checking them with another engine.

Each file is one statement over views named after the input tables
(``invoice_lines``, ``score_snapshots``, ``campaign_plans``). They are written
from the definitions, with plain range joins and window functions, so they
check the Spark plans' rewrites independently.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The SQL statement stored as ``<name>.sql`` beside this module."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    """Names of every stored statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
