"""Join helpers that broadcast a side only when its size has been checked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows a dimension side may have to be broadcast; larger sides are shuffled.
BROADCAST_ROW_LIMIT = 2_000_000


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
    row_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join ``big`` to a dimension ``small``, broadcasting ``small`` only behind a size check.

    With adaptive execution on, Spark measures the materialised side at run
    time and broadcasts it only under ``spark.sql.adaptive.autoBroadcastJoinThreshold``.
    Without it, a cheap count over the narrow side decides: under ``row_limit``
    rows it is broadcast, otherwise the planner's shuffled join is used.
    """
    if big.sparkSession.conf.get("spark.sql.adaptive.enabled", "true") == "true":
        return big.join(small, on, how)
    n = small.limit(row_limit + 1).count()
    side = F.broadcast(small) if n <= row_limit else small
    return big.join(side, on, how)
