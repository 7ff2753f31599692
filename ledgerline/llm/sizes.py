"""Intermediate tables, broadcast only when their size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 100_000


def if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows, else unchanged.

    ``df`` is counted, so pass a checkpointed or written table of narrow rows.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
