"""Merge the invoice change feed into the invoices table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimflow.operators.changes import apply_changes
from claimflow.plans import changes as plan
from claimflow.session import work_path
from claimflow.sinks.tables import replace_table
from claimflow.sources.tables import read_table


def upsert_invoices(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Apply the latest change per invoice id; write the merged table.

    The merged table is written to ``target`` (a new location: a table is
    never overwritten while it is being read).
    """
    target = target or work_path(spark, "invoices_current")
    merged = apply_changes(read_table(spark, location, "invoices"),
                           read_table(spark, location, "invoice_updates"))
    replace_table(merged, target)
    return spark.read.parquet(target)


def change_feed_summary(spark: SparkSession, location: str) -> DataFrame:
    """Deliveries, changes, redeliveries, ids and late changes per operation."""
    return plan.change_feed_summary(read_table(spark, location, "invoice_updates"))
