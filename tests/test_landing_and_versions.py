"""Live boards are fetched once; published versions stay readable and come back."""

from __future__ import annotations

import os
import uuid

import pytest

from claimflow.jobs import claims as claims_jobs
from claimflow.plans.providers import load_providers
from claimflow.sources.remote import read_boards
from claimflow.sources.tables import Source, read_table, table_path


def test_refresh_from_live_boards(spark, sf0001, tmp_path):
    """Without persist(): the boards are fetched once and give the same claims as landed responses."""
    live = read_boards(spark, [8800310001], "tests.landed_transports:latest_board_body",
                       landed=os.path.join(sf0001, "board_responses.parquet"))
    landed = str(tmp_path / "landed.parquet")
    live.write.parquet(landed)
    places = {name: Source(table_path(sf0001, name)) for name in ("invoices", "invoice_lines", "encounters", "cards")}
    got = claims_jobs.refresh_claims(spark, places | {"board_responses": live})
    expected = claims_jobs.refresh_claims(spark, places | {"board_responses": Source(landed)})
    assert expected.count() > 0 and got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()
    providers = claims_jobs.load_providers(spark, places | {"board_responses": live})
    assert providers.count() == load_providers(spark.read.parquet(landed)).count() > 0
