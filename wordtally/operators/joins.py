"""Joins against small tables, broadcast only below a measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def semi_join_small(big: DataFrame, small: DataFrame, on: str | list[str], limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``big`` left-semi-joined to ``small``.

    ``small`` is counted first; it is broadcast only when it holds at most
    ``limit`` rows, otherwise Spark plans a shuffled join (AQE may still
    broadcast it once it sees the real size).  For a stream the side is
    treated as a static table.
    """
    if small.count() <= limit:
        small = F.broadcast(small)
    return big.join(small, on, "left_semi")
