"""Reference SQL for queries whose result SQL can state, one ``.sql`` file per query.

Each file is DuckDB SQL over the input tables registered as views under their
table names (``sales_raw``, ``inventory_policy``, ...).  The tests run the
Spark job and the SQL on the same tables and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return out
