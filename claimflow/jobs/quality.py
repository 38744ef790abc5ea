"""Data-quality jobs over the raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimflow.plans import quality as plan
from claimflow.sources.tables import read_table


def dedupe_invoice_lines(spark: SparkSession, location: str) -> DataFrame:
    """Invoice lines with double-posted copies removed (one row per distinct row)."""
    return plan.dedupe_rows(read_table(spark, location, "invoice_lines"))


def dedupe_encounters(spark: SparkSession, location: str) -> DataFrame:
    """Encounters with repeated rows removed (one row per distinct row)."""
    return plan.dedupe_rows(read_table(spark, location, "encounters"))


def invalid_invoice_lines(spark: SparkSession, location: str) -> DataFrame:
    """Lines the claims join or the model cannot use, with the first failing reason."""
    return plan.invalid_invoice_lines(read_table(spark, location, "invoice_lines"),
                                      read_table(spark, location, "invoices"))


def members_without_cards(spark: SparkSession, location: str) -> DataFrame:
    """Members with encounters but no card, with their encounter rows."""
    return plan.members_without_cards(read_table(spark, location, "encounters"),
                                      read_table(spark, location, "cards"))


def line_provider_mismatch(spark: SparkSession, location: str) -> DataFrame:
    """Pairs of invoice provider and line provider that differ, with line and invoice counts."""
    return plan.line_provider_mismatch(read_table(spark, location, "invoice_lines"),
                                       read_table(spark, location, "invoices"))


def double_billed_services(spark: SparkSession, location: str) -> DataFrame:
    """Services that several invoices bill for the same member and day."""
    return plan.double_billed_services(read_table(spark, location, "invoices"), read_table(spark, location, "invoice_lines"),
                                       read_table(spark, location, "encounters"))
