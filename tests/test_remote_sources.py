"""The board and document-collection sources read every item exactly once,
in parallel, through an offline transport."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from claimflow.jobs.beneficiaries import latest_beneficiary_docs
from claimflow.sources.remote import read_boards, read_collection


def test_board_source_one_partition_per_board(spark, sf001):
    landed = os.path.join(sf001, "board_responses.parquet")
    df = read_boards(spark, [8800310001, 8800310002], "tests.landed_transports:latest_board_body",
                     landed=landed)
    assert df.rdd.getNumPartitions() == 2
    rows = {r.board_id: r.body for r in df.collect()}
    assert set(rows) == {8800310001, 8800310002}
    assert all(body.startswith("{") for body in rows.values())


@pytest.mark.parametrize("page_size,boundaries", [(3, []), (7, ["M", "f"]), (1000, ["5", "Z"]),
                                                  (50, ["0", "M", "a", "z"])])
def test_collection_source_reads_each_document_once(spark, sf0001, tmp_path, page_size, boundaries):
    latest = latest_beneficiary_docs(spark, sf0001).toPandas()
    landed = str(tmp_path / "collection.parquet")
    pq.write_table(pa.Table.from_pandas(latest, preserve_index=False), landed)
    df = read_collection(spark, "tests.landed_transports:collection_page", boundaries, page_size,
                         landed=landed)
    assert df.rdd.getNumPartitions() == len(boundaries) + 1
    got = [r.doc_id for r in df.collect()]
    assert len(got) == len(set(got)) == len(latest)
    assert set(got) == set(latest["doc_id"])
