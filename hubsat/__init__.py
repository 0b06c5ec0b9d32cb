"""hubsat: a Data Vault warehouse built from Spark DataFrame operators.

Repeated snapshots of source tables become hashed, insert-only hubs, links
and satellites; current-state views and a star schema are rebuilt on top,
with data-quality checks and row-count audits.
"""

__version__ = "0.1.0"
