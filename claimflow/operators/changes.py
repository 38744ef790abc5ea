"""Latest-change selection and merging of a change feed into a table.

A change feed holds the table's columns plus ``op`` (I insert, U update,
D delete) and ``updated_at``.  For each key only the change with the
greatest ``updated_at`` matters, whatever the order in which changes arrive
(rows equal in key and ``updated_at`` are redelivered copies).  Applying the
same feed twice gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_changes(changes: DataFrame, key: str, columns: Sequence[str],
                   order: str = "updated_at") -> DataFrame:
    """One row per key: the latest change's columns, ``op`` and ``order``.

    An aggregate on the key (partially combined per task), not a window, so
    a key with very many changes is merged piecewise.
    """
    payload = F.struct(*[F.col(c) for c in columns if c != key], F.col("op"), F.col(order))
    latest = changes.groupBy(key).agg(F.max_by(payload, order).alias("_latest"))
    return latest.select(key, "_latest.*")


def apply_changes(current: DataFrame, changes: DataFrame, key: str = "id",
                  order: str = "updated_at") -> DataFrame:
    """``current`` with each key's latest change applied (upsert or delete)."""
    columns = current.columns
    latest = latest_changes(changes, key, columns, order)
    untouched = current.join(latest.select(key), key, "left_anti")
    upserts = latest.where(F.col("op") != "D").select(*columns)
    return untouched.unionByName(upserts)
