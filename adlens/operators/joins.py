"""Broadcasting one side of a join only after its size was measured."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a few numbers each; about 100 MB as a hash table.
BROADCAST_ROWS = 2_000_000


def broadcast_if_small(side: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``side`` marked for broadcast if it has at most ``max_rows`` rows,
    else unchanged, so that the join shuffles both sides.

    ``side`` should be materialised and narrow: it is counted here, and the
    bound is on rows.
    """
    return F.broadcast(side) if side.limit(max_rows + 1).count() <= max_rows else side
