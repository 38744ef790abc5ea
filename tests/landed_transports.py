"""Offline transports for the remote-service sources: they answer from
landed Parquet files instead of the network."""

from __future__ import annotations

import datetime as dt

import pyarrow.compute as pc
import pyarrow.parquet as pq


def latest_board_body(board_id: int, options: dict) -> str:
    table = pq.read_table(options["landed"], filters=[("board_id", "=", board_id)])
    rows = sorted(zip(table.column("fetched_at").to_pylist(), table.column("fetch_id").to_pylist(),
                      table.column("body").to_pylist()))
    return rows[-1][2]


def collection_page(start_after, end_at, limit, options):
    table = pq.read_table(options["landed"])
    keys = table.column("doc_id")
    mask = pc.greater(keys, start_after) if start_after is not None else None
    if end_at is not None:
        upper = pc.less_equal(keys, end_at)
        mask = upper if mask is None else pc.and_(mask, upper)
    if mask is not None:
        table = table.filter(mask)
    table = table.sort_by("doc_id").slice(0, limit)
    times = [t if t is None or t.tzinfo else t.replace(tzinfo=dt.timezone.utc)
             for t in table.column("update_time").to_pylist()]
    return list(zip(table.column("doc_id").to_pylist(), times, table.column("body").to_pylist()))
