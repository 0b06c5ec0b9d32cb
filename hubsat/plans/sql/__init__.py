"""Reference SQL for DuckDB, one file per dataset, over the feeds registered as
views under their table names (``customer_snapshots`` and so on).

The statements restate each dataset's definition directly in SQL (digests,
earliest loads, successive versions, newest rows by a MAX self-join) so the
tests can check the Spark plans against an independent formulation.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Dataset name -> SQL text."""
    out = {}
    for entry in sorted(resources.files(__name__).iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
