"""Small planning helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_bounded(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when a bounded count proves it has at most ``max_rows`` rows.

    The count stops after ``max_rows + 1`` rows of ``df`` (its inputs are
    computed once for the check), and a frame that turns out large is returned
    unchanged, to be joined with a shuffle instead. Use it for sides that are
    small by nature, such as geography or a one-row aggregate.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
