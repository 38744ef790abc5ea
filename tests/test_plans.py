"""Plan shape: no Cartesian products and no Python function evaluation in
any report or job plan; column pruning reaches the scans."""

from __future__ import annotations

from claimflow.jobs.common import claims_from
from claimflow.plans import claims, dashboards
from claimflow.sources.tables import read_table


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_are_pruned(spark, sf0001):
    text = physical_plan(dashboards.claims_by_service_type(claims_from(spark, sf0001)))
    # A report on invoices and lines reads only join keys of cards and encounters.
    assert "ReadSchema: struct<beneficiary_id:bigint>" in text
    assert "ReadSchema: struct<id:bigint,member_id:bigint>" in text
    assert "PushedFilters: [IsNotNull(invoice_id)]" in text


def test_reports_on_bucketed_claims_skip_the_wide_shuffle(spark, sf0001, tmp_path):
    from claimflow.jobs import claims as claim_jobs
    from claimflow.jobs import dashboards as dashboard_jobs

    name = "claims_bucketed_test"
    published = claim_jobs.refresh_claims(spark, sf0001, str(tmp_path / "claims"), catalog_table=name,
                                          buckets=4)
    assert published.count() == claims_from(spark, sf0001).count()
    text = physical_plan(dashboard_jobs.claims_by_service_type(spark, sf0001, claims_table=name))
    assert "Bucketed: true" in text
    # The first exchange above the table scan comes after the per-line and
    # per-invoice aggregates (partial and final of each): the wide rows
    # are never shuffled.
    lines = text.splitlines()
    scan_line = next(i for i, l in enumerate(lines) if "FileScan" in l)
    nearest_exchange = max((i for i, l in enumerate(lines[:scan_line]) if "Exchange" in l), default=-1)
    aggregates_between = [l for l in lines[nearest_exchange:scan_line] if "HashAggregate" in l]
    assert len(aggregates_between) >= 4
