"""Size-checked broadcasting.

A join side is broadcast only after counting it: the count is the proof that it
fits.  Above the bound the plain DataFrame is returned and Spark plans a shuffle
join (and adaptive execution may still broadcast it if it turns out small).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.sources.tables import shared_dir

# Rows of a narrow (two or three numeric columns) side that may be broadcast:
# about 100 MB at a few dozen bytes per row.
DEFAULT_BROADCAST_ROWS = 4_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """A broadcast copy of ``df`` when it has at most ``max_rows`` rows, else ``df``.

    At most ``max_rows + 1`` rows are computed and checkpointed once; when that
    is the whole table, the checkpointed copy is broadcast, so the small side
    is not computed a second time for the join.  A larger table is returned
    as it is and joined without broadcasting.
    """
    if max_rows <= 0:
        return df
    shared_dir(df.sparkSession)
    head = df.limit(max_rows + 1).checkpoint()
    return F.broadcast(head) if head.count() <= max_rows else df
