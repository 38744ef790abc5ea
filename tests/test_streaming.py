"""Streaming jobs end with the same result as their batch counterparts,
whatever the arrival order and batch boundaries, and resume after a stop."""

from __future__ import annotations

import os

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from claimflow.plans import beneficiaries as docs_plan
from claimflow.plans import changes as changes_plan
from claimflow.plans import claims as claims_plan
from claimflow.plans.providers import LATEST_PROVIDERS_SQL
from claimflow.plans.reference_sql import with_views
from claimflow.streaming import beneficiaries as stream_docs
from claimflow.streaming import providers as stream_providers
from tests.oracle import assert_same_bag, duck

STATIC = ["invoices", "invoice_lines", "encounters", "cards", "board_responses", "invoice_updates",
          "beneficiary_docs"]


def land(source: str, folder: str, table: str, pieces: int, sort_by: str | None = None,
         descending: bool = False, first: int | None = None) -> None:
    """Write ``table`` from ``source`` as ``pieces`` files under ``folder``.

    With ``first``, only the first pieces are landed (the rest come later).
    """
    data = pq.read_table(os.path.join(source, f"{table}.parquet"))
    if sort_by:
        data = data.sort_by([(sort_by, "descending" if descending else "ascending")])
    target = os.path.join(folder, f"{table}.parquet")
    os.makedirs(target, exist_ok=True)
    step = -(-data.num_rows // pieces)
    for i in range(pieces if first is None else first):
        pq.write_table(data.slice(i * step, step), os.path.join(target, f"part-{i:03d}.parquet"))


def landing(source: str, folder: str, streamed: str, pieces: int, **kwargs) -> str:
    for table in STATIC:
        if table != streamed:
            land(source, folder, table, 1)
    land(source, folder, streamed, pieces, **kwargs)
    return folder


CLAIMS_SQL = with_views(claims_plan.ENRICHED_CLAIMS_SQL, providers=LATEST_PROVIDERS_SQL)


def incremental_sql() -> str:
    claims = claims_plan.ENRICHED_CLAIMS_SQL.replace("FROM invoices inv", "FROM current_invoices inv")
    return with_views(claims, providers=LATEST_PROVIDERS_SQL,
                      current_invoices=changes_plan.UPSERT_INVOICES_SQL)


def duck_folder(location: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in STATIC:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{location}/{table}.parquet/*.parquet')")
    return con


def test_compare_versions(spark):
    old = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "x"), (4, "x")], "invoiceid long, status string")
    new = spark.createDataFrame([(1, "a"), (2, None), (3, "X"), (5, "x")], "invoiceid long, status string")
    got = {tuple(r) for r in claims_plan.version_differences(old, new).collect()}
    assert got == {(1, 2, 1, "changed"), (3, 1, 1, "changed"), (4, 1, 0, "removed"), (5, 0, 1, "added")}
    assert claims_plan.version_differences(old, old).collect() == []


def test_compared_versions_stay_where_they_are(spark):
    """Only sums per invoice are shuffled; a null that moves to the next column is a change."""
    schema = "invoiceid long, status string, card_type string"
    old = spark.createDataFrame([(1, None, "a"), (2, "b", "b")], schema)
    new = spark.createDataFrame([(1, "a", None), (2, "b", "b")], schema)
    found = claims_plan.version_differences(old, new)
    assert [tuple(r) for r in found.collect()] == [(1, 1, 1, "changed")]
    with_copies = claims_plan.version_differences(old.union(old), old)
    assert {tuple(r) for r in with_copies.collect()} == {(1, 2, 1, "changed"), (2, 2, 1, "changed")}
    exchanges = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in line]
    assert exchanges and not any("status" in line or "card_type" in line for line in exchanges)


def test_export_stream(spark, odd, tmp_path):
    src = landing(odd, str(tmp_path / "land"), "beneficiary_docs", 3, sort_by="update_time",
                  descending=True)
    root = str(tmp_path / "run")
    df = stream_docs.stream_export_beneficiaries(spark, src, root, max_files_per_trigger=1)
    sql = with_views(docs_plan.EXPORT_ROWS_SQL, latest=docs_plan.LATEST_DOCS_SQL)
    assert_same_bag(df, duck(odd), sql, list(docs_plan.EXPORT_FIELDS))
    with open(os.path.join(root, "beneficiaries.csv"), newline="", encoding="utf-8") as handle:
        import csv
        rows = list(csv.reader(handle))
    assert rows[0] == list(docs_plan.EXPORT_FIELDS)
    assert len(rows) - 1 == df.count()


def test_provider_board_stream(spark, sf001, tmp_path):
    src = landing(sf001, str(tmp_path / "land"), "board_responses", 5, sort_by="fetched_at",
                  descending=True)
    df = stream_providers.stream_provider_board(spark, src, str(tmp_path / "run"),
                                                max_files_per_trigger=1)
    assert_same_bag(df, duck(sf001), LATEST_PROVIDERS_SQL,
                    ["mondayapi_id", "mondayapi_code", "mondayapi_name"])
