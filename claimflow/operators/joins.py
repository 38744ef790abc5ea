"""Join helpers.

Only a side whose rows and text have been measured against a bound is
broadcast; any larger side is left to the planner, which shuffles both sides
on the key (sort-merge) and lets adaptive execution split skewed partitions.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

# Rows, and bytes of text in them, that a side may hold and still be broadcast to every executor.
BROADCAST_ROWS = 200_000
BROADCAST_TEXT_BYTES = 32 * 1024 * 1024


def is_small(df: DataFrame) -> bool:
    """Whether ``df`` may be broadcast.

    The check stops reading once there are too many rows, so it is cheap
    even when the answer is no.
    """
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema if isinstance(f.dataType, T.StringType)]
    size = sum(texts, F.lit(0)).cast("long")
    found = (df.select(size.alias("size")).limit(BROADCAST_ROWS + 1)
             .agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("size"), F.lit(0)).alias("size")).first())
    return found.rows <= BROADCAST_ROWS and found["size"] <= BROADCAST_TEXT_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark ``df`` for broadcast only if its size is proven small."""
    if is_small(df):
        return F.broadcast(df)
    log.info("lookup side is too large to broadcast; leaving the join strategy to the planner")
    return df
