"""SQL (DuckDB dialect) stating what some jobs return, for testing.

Each file in ``sql/`` is named for what it computes and reads the tables as
views under their own names.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    """The text of ``sql/<name>.sql``."""
    return resources.files("eventlake.plans").joinpath("sql", f"{name}.sql").read_text()
