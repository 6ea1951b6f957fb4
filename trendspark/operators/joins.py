"""Join helpers: broadcast only a side whose size has been checked.

``F.broadcast`` ships a whole DataFrame to every executor; on a side that
grows with the data it exhausts executor memory.  ``bounded_broadcast``
counts at most ``max_rows + 1`` rows of the side first (a bounded scan) and
marks it for broadcast only under the bound; otherwise the join stays a
shuffle join planned by Spark (with AQE still free to broadcast it at run
time when its measured size is small).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows, else ``df`` as is."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
