"""Dashboard reports over the claims table computed from the sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimflow.jobs.common import claims_input
from claimflow.plans import dashboards as plan


def claims_by_provider(spark: SparkSession, location: str,
                       claims_table: str | None = None) -> DataFrame:
    """Per provider (id, name): claim rows, invoices, lines, members and billed amount, free of
    card fan-out.
    """
    return plan.claims_by_provider(claims_input(spark, location, claims_table))


def monthly_invoicing(spark: SparkSession, location: str,
                      claims_table: str | None = None) -> DataFrame:
    """Per invoice month: invoices, invoiced total (once per invoice) and billed amount (once per
    line).
    """
    return plan.monthly_invoicing(claims_input(spark, location, claims_table))


def claims_by_service_type(spark: SparkSession, location: str,
                           claims_table: str | None = None) -> DataFrame:
    """Per service type as recorded (case and padding kept, null its own group): invoices, lines,
    billed.
    """
    return plan.claims_by_service_type(claims_input(spark, location, claims_table))


def top_billed_items(spark: SparkSession, location: str,
                     claims_table: str | None = None) -> DataFrame:
    """The 20 line items (names as stored) with the largest billed amount, ranked."""
    return plan.top_billed_items(claims_input(spark, location, claims_table), 20)


def card_mix(spark: SparkSession, location: str,
             claims_table: str | None = None) -> DataFrame:
    """Per card status and card type among members with claims: members, cards, claim rows."""
    return plan.card_mix(claims_input(spark, location, claims_table))


def provider_monthly_trend(spark: SparkSession, location: str,
                           claims_table: str | None = None) -> DataFrame:
    """Per provider and invoice month: invoices and billed amount, to spot volume changes."""
    return plan.provider_monthly_trend(claims_input(spark, location, claims_table))


def diagnosis_to_invoice_lag(spark: SparkSession, location: str,
                             claims_table: str | None = None) -> DataFrame:
    """Per provider: days from diagnosis to invoice, once per invoice, negative lags counted."""
    return plan.diagnosis_to_invoice_lag(claims_input(spark, location, claims_table))


def invoices_by_weekday(spark: SparkSession, location: str,
                        claims_table: str | None = None) -> DataFrame:
    """Per weekday of invoicing (Monday 0): invoices and invoiced total."""
    return plan.invoices_by_weekday(claims_input(spark, location, claims_table))


def top_members_by_billed(spark: SparkSession, location: str,
                          claims_table: str | None = None) -> DataFrame:
    """The 100 members with the largest billed amount, ranked."""
    return plan.top_members_by_billed(claims_input(spark, location, claims_table), 100)


def encounter_to_invoice_lag(spark: SparkSession, location: str,
                             claims_table: str | None = None) -> DataFrame:
    """Per service type: days from encounter start to invoice, once per invoice and encounter."""
    return plan.encounter_to_invoice_lag(claims_input(spark, location, claims_table))


def member_card_fanout(spark: SparkSession, location: str,
                       claims_table: str | None = None) -> DataFrame:
    """Per member: cards, lines and claim rows, to find members whose cards multiply claims."""
    return plan.member_card_fanout(claims_input(spark, location, claims_table))


def claims_by_card_status(spark: SparkSession, location: str,
                          claims_table: str | None = None) -> DataFrame:
    """Per card status: members, cards, invoices, lines, claim rows and billed amount."""
    return plan.claims_by_card_status(claims_input(spark, location, claims_table))
