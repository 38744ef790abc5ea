"""Jobs over the landed beneficiary collection."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.plans import beneficiaries as plan
from claimflow.plans import members
from claimflow.session import checkpointed, work_path
from claimflow.sinks.csv_export import export_csv
from claimflow.sinks.tables import counted_write, read_wide_table, replace_table, replace_wide_table
from claimflow.sources.collection import store_sorted, stored_page
from claimflow.sources.documents import latest_versions
from claimflow.sources.tables import Location, read_table

log = logging.getLogger(__name__)

# Zone of the export's local date text.
EXPORT_ZONE = "+03:00"
PAGE_SIZE = 50_000
# Unreadable dates that an export names in its log; unreadable_document_dates lists all.
REPORTED = 100


def _docs(spark: SparkSession, location: Location) -> DataFrame:
    return read_table(spark, location, "beneficiary_docs")


def latest_beneficiary_docs(spark: SparkSession, location: str) -> DataFrame:
    """Each landed document once, in its latest version."""
    return latest_versions(_docs(spark, location)).select("doc_id", "update_time", "body")


def load_beneficiaries(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Replace the wide beneficiaries table (one column per field)."""
    target = target or work_path(spark, "beneficiaries")
    replace_wide_table(plan.wide_table(_docs(spark, location)), target)
    return read_wide_table(spark, target)


def beneficiary_field_inventory(spark: SparkSession, location: str) -> DataFrame:
    """Per top-level field: documents having it, holding null, and type keys seen."""
    return plan.field_inventory(_docs(spark, location))


def localize_document_dates(spark: SparkSession, location: str, zone: str = EXPORT_ZONE) -> DataFrame:
    """Top-level DATE timestamps of each document rendered in the export zone."""
    return plan.localized_dates(_docs(spark, location), zone)


def unreadable_document_dates(spark: SparkSession, location: Location) -> DataFrame:
    """Timestamps that exports write unchanged because no instant can be read from them."""
    return plan.unreadable_dates(_docs(spark, location))


def build_member_dimension(spark: SparkSession, location: Location, target: str | None = None) -> DataFrame:
    """Publish one clean row per member; values that cannot be read are set aside.

    Below ``target``: ``members`` (the dimension) and ``unreadable_values``
    (doc_id, field and value of everything that became null or, for an id that
    is no integer, left its document out).
    """
    root = target or work_path(spark, "member_dimension")
    cleaned = checkpointed(members.cleaned_documents(_docs(spark, location), EXPORT_ZONE))
    unreadable = counted_write(members.unreadable_values(cleaned), f"{root}/unreadable_values")
    replace_table(members.member_dimension(cleaned), f"{root}/members")
    if unreadable:
        log.warning("%d values could not be read, see %s/unreadable_values.", unreadable, root)
    return spark.read.parquet(f"{root}/members")


def store_sorted_beneficiaries(spark: SparkSession, location: Location, store: str | None = None) -> DataFrame:
    """Store the latest documents in key order, for :func:`beneficiary_page` to read pages from."""
    return store_sorted(_docs(spark, location), store or work_path(spark, "sorted_beneficiaries"))


def beneficiary_page(spark: SparkSession, location: str, cursor: str | None = "M",
                     page_size: int = PAGE_SIZE, store: str | None = None) -> DataFrame:
    """One key-ordered page of documents after a cursor key.

    With a ``store`` written by :func:`store_sorted_beneficiaries` only the
    files that hold the page are read, else the landed collection.
    """
    if store is not None:
        return stored_page(spark, store, cursor, page_size)
    return plan.page_after(_docs(spark, location), cursor, page_size)


def export_skipped_beneficiaries(spark: SparkSession, location: str) -> DataFrame:
    """Documents the export's skip marker leaves out, with the kind of marker."""
    return plan.skipped_documents(_docs(spark, location))


def export_beneficiaries(docs: DataFrame, target: str, fields: Sequence[str] = plan.EXPORT_FIELDS,
                         header: bool = True, zone: str | None = None, after: str | None = None,
                         cap: int = -1, page_size: int = PAGE_SIZE) -> DataFrame:
    """Export ``fields`` of the kept documents to one CSV file at ``target``.

    With ``after`` (the last doc_id already written) only later documents
    are appended to the existing file, without a second header.  With a
    ``cap`` of 0 or more, pages of ``page_size`` documents are written until
    they hold that many kept ones.
    """
    if cap >= 0:
        docs = docs.join(plan.capped_pages(docs, page_size, cap), "doc_id", "left_semi")
    rows = plan.export_rows(docs, fields, zone)
    if after is not None:
        rows = rows.where(F.col("doc_id") > F.lit(after))
    written = export_csv(rows, target, list(fields), order_by="doc_id", header=header,
                         append=after is not None)
    if zone is not None:
        for row in plan.unreadable_dates(docs).where(F.col("field").isin(list(fields))).limit(REPORTED).collect():
            log.warning("%s of document %s is no timestamp, exported as it is: %s", row.field, row.doc_id, row.value)
    return written


def export_beneficiaries_csv(spark: SparkSession, location: str, target: str | None = None,
                             fields: Sequence[str] = plan.EXPORT_FIELDS, header: bool = True,
                             zone: str | None = None, cap: int = -1, page_size: int = PAGE_SIZE) -> DataFrame:
    """Export ``fields`` of every kept document, or of the first pages up to ``cap``."""
    target = target or work_path(spark, "beneficiaries") + ".csv"
    return export_beneficiaries(_docs(spark, location), target, fields, header, zone, cap=cap,
                                page_size=page_size)


def export_beneficiaries_with_key(spark: SparkSession, location: str,
                                  target: str | None = None) -> DataFrame:
    """Export with the document key and the localised birth date."""
    target = target or work_path(spark, "beneficiaries_with_key") + ".csv"
    return export_beneficiaries(_docs(spark, location), target,
                                fields=("FIRESTORE_ID", "name", "id", "DATE_OF_BIRTH"),
                                zone=EXPORT_ZONE)


def resume_beneficiary_export(spark: SparkSession, location: str, target: str,
                              cursor: str) -> DataFrame:
    """Finish an interrupted export at ``target``.

    ``cursor`` is the last doc_id already written; the kept documents after
    it are appended in key order, without a second header, so the finished
    file equals an uninterrupted export.  Returns the rows this run wrote.
    """
    return export_beneficiaries(_docs(spark, location), target, after=cursor)


def capped_beneficiary_export(spark: SparkSession, location: str, page_size: int = PAGE_SIZE,
                              cap: int = 100_000, target: str | None = None) -> DataFrame:
    """Export with a document cap checked after each full page."""
    target = target or work_path(spark, "beneficiaries_capped") + ".csv"
    return export_beneficiaries(_docs(spark, location), target, cap=cap, page_size=page_size)
