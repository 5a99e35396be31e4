"""Join helpers: broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound for a side that may be broadcast by row count: small lookup
# tables such as value corrections or a delivery manifest.
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 << 20


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                       max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast only when the side has at most max_rows rows and max_bytes bytes.

    Bytes are those of the rows written as JSON. Measuring first gives the
    size a proven bound; a larger side is returned
    unhinted so Spark plans a shuffle join, with adaptive execution free to
    split skewed partitions.
    """
    rows, size = df.limit(max_rows + 1).agg(
        F.count(F.lit(1)), F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()
    return F.broadcast(df) if rows <= max_rows and (size or 0) <= max_bytes else df
