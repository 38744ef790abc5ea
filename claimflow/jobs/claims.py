"""The claims refresh jobs and the reports that explain their results."""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.jobs.common import board_responses, claims_from, claims_input, providers_from
from claimflow.plans import claims as plan
from claimflow.plans.beneficiaries import member_details
from claimflow.plans.imports import typed_rows
from claimflow.plans.providers import provider_dimension_history, quarantined_provider_items, rejected_board_responses
from claimflow.plans.pseudonyms import pseudonymize
from claimflow.schemas import CLAIMS
from claimflow.session import checkpointed, work_path
from claimflow.sinks.tables import counted_write, replace_catalog_table, replace_table, timed_replace
from claimflow.sinks.versions import list_versions, publish_version, roll_back
from claimflow.sources.boards import MAIN_BOARD
from claimflow.sources.jdbc import read_jdbc, replace_jdbc_table
from claimflow.sources.tables import Location, read_table

log = logging.getLogger(__name__)


def refresh_claims(spark: SparkSession, location: Location, target: str | None = None,
                   catalog_table: str | None = None, buckets: int | None = None,
                   fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Full refresh: join the five sources, replace the claims table, report rows.

    ``location`` is a folder of extracts or names a place for each source.
    ``target`` is the published table's location (a fresh folder under the
    checkpoint directory if not given), in any format that
    Spark writes, with that format's ``options``.  With ``catalog_table`` the table
    is also registered under that name, bucketed by invoice id into
    ``buckets`` (default: the shuffle partition count), so reports over it
    group per invoice without shuffling the wide rows.  Returns the
    published table.
    """
    target = target or work_path(spark, "claims")
    claims = claims_from(spark, location)
    if catalog_table is not None:
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        replace_catalog_table(claims, catalog_table, target, bucket_by="invoiceid", buckets=buckets)
        published = spark.table(catalog_table)
        rows = published.count()
    else:
        rows = counted_write(claims, target, fmt, options=options)
        published = spark.read.schema(claims.schema).format(fmt).options(**(options or {})).load(target)
    log.info("Loaded %d rows into %s.", rows, catalog_table or target)
    return published


def publish_claims_version(spark: SparkSession, location: Location, table: str, claims: DataFrame | None = None) -> DataFrame:
    """Publish ``claims``, by default those of the sources, as the next version of ``table``; returns all versions."""
    rows = publish_version(claims_from(spark, location) if claims is None else claims, table)
    log.info("Loaded %d rows into a new version of %s.", rows, table)
    return list_versions(spark, table)


def roll_back_claims(spark: SparkSession, table: str) -> DataFrame:
    """Put the claims published before the current version back; returns the table's rows."""
    return roll_back(spark, table)


def refresh_claims_no_provider(spark: SparkSession, location: str, target: str | None = None,
                               catalog_table: str | None = None) -> DataFrame:
    """Four-table refresh without the provider lookup.

    Stages the card file as a table first (replacing the old one), then
    drops and recreates the claims table from the join over the staged
    cards: a catalog table when ``catalog_table`` is named, else a Parquet
    table below ``target``.
    """
    root = target or work_path(spark, "claims_no_provider")
    staged_cards = f"{root}/staged_cards"
    timed_replace(read_table(spark, location, "cards"), staged_cards)
    claims = plan.enrich_claims(read_table(spark, location, "invoices"),
                                read_table(spark, location, "invoice_lines"),
                                read_table(spark, location, "encounters"),
                                spark.read.parquet(staged_cards))
    if catalog_table is not None:
        replace_catalog_table(claims, catalog_table, f"{root}/catalog_claims")
        return spark.table(catalog_table)
    claims_table = f"{root}/claims"
    replace_table(claims, claims_table)
    return spark.read.parquet(claims_table)


def stage_cards(spark: SparkSession, location: str, target: str | None = None,
                jdbc_url: str | None = None) -> DataFrame:
    """Load the card file into a staged table, replacing it; time the load.

    With ``jdbc_url`` the staged table is a database table named ``target``
    (default ``cards``); otherwise a Parquet table at ``target``.
    """
    cards = read_table(spark, location, "cards")
    if jdbc_url is not None:
        table = target or "cards"
        started = time.perf_counter()
        replace_jdbc_table(cards, jdbc_url, table)
        staged = read_jdbc(spark, jdbc_url, table)
        log.info("staged %d cards in %.2f s", staged.count(), time.perf_counter() - started)
        return staged
    target = target or work_path(spark, "staged_cards")
    rows, seconds = timed_replace(cards, target)
    log.info("staged %d cards in %.2f s", rows, seconds)
    return spark.read.parquet(target)


def load_providers(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Replace the providers table from the latest usable board response.

    Below ``target``: ``providers`` (the table), ``rejected_fetches``
    (fetches set aside, with the reason) and ``quarantined_items`` (items of
    the chosen fetch whose code is not an integer).
    """
    root = target or work_path(spark, "providers")
    responses = board_responses(spark, location)
    replace_table(rejected_board_responses(responses), f"{root}/rejected_fetches")
    replace_table(quarantined_provider_items(responses), f"{root}/quarantined_items")
    replace_table(providers_from(spark, location, responses), f"{root}/providers")
    return spark.read.parquet(f"{root}/providers")


def preview_claims(spark: SparkSession, location: str, claims_table: str | None = None) -> DataFrame:
    """Two rows of the claims table, in no particular order."""
    if claims_table is not None:
        return plan.preview(claims_input(spark, location, claims_table), 2)
    sources = [read_table(spark, location, name) for name in ("invoices", "invoice_lines", "encounters", "cards")]
    return plan.early_preview(*sources, providers_from(spark, location), 2)


def enrich_claims_with_beneficiaries(spark: SparkSession, location: Location, target: str | None = None,
                                     claims_table: str | None = None) -> DataFrame:
    """Publish the claims with each member's name, gender and payer; report rows."""
    target = target or work_path(spark, "claims_with_beneficiaries")
    members = member_details(read_table(spark, location, "beneficiary_docs"))
    rows, seconds = timed_replace(
        plan.with_beneficiaries(claims_input(spark, location, claims_table), members), target)
    log.info("Loaded %d claims with beneficiaries in %.2f s.", rows, seconds)
    return spark.read.parquet(target)


def export_claims_csv(spark: SparkSession, location: Location, target: str | None = None,
                      claims_table: str | None = None, compression: str = "gzip") -> DataFrame:
    """Write the claims as a folder of UTF-8 CSV files, each with a header; report rows.

    Every value is quoted, so any text reads back unchanged.  The files are
    compressed with ``compression`` (``none`` for plain ones).  Returns the
    exported text.  Without a published ``claims_table`` the claims are
    refreshed first.
    """
    target = target or work_path(spark, "claims_csv")
    claims = claims_input(spark, location, claims_table) if claims_table else refresh_claims(spark, location)
    texts = plan.as_text(claims)
    replace_table(texts, target, "csv", options={
        "header": "true", "quoteAll": "true", "escape": '"', "encoding": "UTF-8", "emptyValue": "",
        "compression": compression,
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"})
    log.info("Wrote %d claims to %s.", texts.count(), target)
    return texts


def publish_claims_partitioned(spark: SparkSession, location: str,
                               target: str | None = None) -> DataFrame:
    """Publish claims partitioned by invoice month; every partition replaced."""
    target = target or work_path(spark, "claims_by_month")
    replace_table(plan.with_invoice_month(claims_from(spark, location)), target,
                  partition_by=["invoice_month"])
    return spark.read.parquet(target)


def claims_join_losses(spark: SparkSession, location: str) -> DataFrame:
    """Rows each inner join of the refresh drops."""
    return plan.join_losses(read_table(spark, location, "invoices"),
                            read_table(spark, location, "invoice_lines"),
                            read_table(spark, location, "encounters"),
                            read_table(spark, location, "cards"),
                            providers_from(spark, location))


def enrich_claims_with_past_providers(spark: SparkSession, location: Location) -> DataFrame:
    """Claims, also of providers on no board today, with the provider name of the invoice date."""
    periods = checkpointed(provider_dimension_history(board_responses(spark, location)).where(F.col("board_id") == MAIN_BOARD))
    return plan.with_past_providers(claims_from(spark, location, with_providers=False), periods)


def pseudonymize_claims(spark: SparkSession, location: Location, secret: str, target: str | None = None,
                        claims_table: str | None = None) -> DataFrame:
    """Publish the claims with pseudonyms for members, cards, visits, lines and invoices.

    The same ``secret`` gives the same pseudonyms in every run; it is written nowhere.
    """
    target = target or work_path(spark, "pseudonymous_claims")
    rows, _ = timed_replace(pseudonymize(claims_input(spark, location, claims_table), secret), target)
    log.info("Loaded %d pseudonymous claims into %s.", rows, target)
    return spark.read.parquet(target)


def import_claims_csv(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Replace the claims table at ``target`` with claims that arrived as CSV files.

    The files have a header and the columns of :func:`export_claims_csv`; the
    order of day and month is found for each date column from all its values.
    """
    target = target or work_path(spark, "imported_claims")
    text = ", ".join(f"{f.name} string" for f in CLAIMS)
    delivered = spark.read.schema(text).csv(folder, header=True, multiLine=True, escape='"', encoding="UTF-8",
                                            enforceSchema=False, emptyValue="", nullValue="\u0000")
    rows, _ = timed_replace(typed_rows(delivered, CLAIMS), target)
    log.info("Loaded %d claims from %s.", rows, folder)
    return spark.read.schema(CLAIMS).parquet(target)
