"""Data-quality steps on the raw extracts: repeated rows, unusable lines
and members whose encounters can never reach the claims table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions.columns import line_amount, strip_space


def dedupe_rows(df: DataFrame) -> DataFrame:
    """One copy of each distinct row (all columns equal, nulls equal).

    A hash aggregate on all columns with map-side combining: copies are
    merged before the shuffle.
    """
    return df.distinct()


def invalid_invoice_lines(invoice_lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Lines failing a check, with the first failing reason, repeats included.

    Reasons in order: ``null_invoice_id``, ``unknown_invoice``,
    ``null_quantity``, ``null_price``.  Invoice existence comes from a left
    join on the (unique) invoice ids.
    """
    known = invoices.select(F.col("id").alias("_known_id")).distinct()
    joined = invoice_lines.join(known, invoice_lines["invoice_id"] == known["_known_id"], "left")
    reason = (F.when(F.col("invoice_id").isNull(), F.lit("null_invoice_id"))
              .when(F.col("_known_id").isNull(), F.lit("unknown_invoice"))
              .when(F.col("quantity").isNull(), F.lit("null_quantity"))
              .when(F.col("price").isNull(), F.lit("null_price")))
    return (joined.select("id", "invoice_id", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def members_without_cards(encounters: DataFrame, cards: DataFrame) -> DataFrame:
    """Members with encounters but no card, with their encounter rows."""
    members = cards.select(F.col("beneficiary_id").alias("member_id")).distinct()
    # Counted before the join, so a member with many encounters is one row in it.
    counted = (encounters.where(F.col("member_id").isNotNull())
               .groupBy("member_id").agg(F.count(F.lit(1)).alias("encounters")))
    return counted.join(members, "member_id", "left_anti")


def line_provider_mismatch(invoice_lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Pairs of (invoice provider, line provider) that differ, with counts.

    Over distinct lines (copies once) whose invoice exists; lines or
    invoices with a null provider are left out.  ``lines`` counts the
    lines, ``invoices`` the distinct invoices holding such a line.
    """
    lines = (invoice_lines.select("id", "invoice_id", F.col("provider").alias("line_provider"))
             .distinct().where(F.col("line_provider").isNotNull()))
    inv = invoices.select(F.col("id").alias("invoice_id"),
                          F.col("provider").alias("invoice_provider")).where(
        F.col("invoice_provider").isNotNull())
    pairs = lines.join(inv, "invoice_id").where(F.col("line_provider") != F.col("invoice_provider"))
    return pairs.groupBy("invoice_provider", "line_provider").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("invoice_id").alias("invoices"))


LINE_PROVIDER_MISMATCH_SQL = """
WITH l AS (SELECT DISTINCT id, invoice_id, provider AS line_provider FROM invoice_lines
           WHERE provider IS NOT NULL)
SELECT i.provider AS invoice_provider, l.line_provider, count(*) AS lines,
       count(DISTINCT l.invoice_id) AS invoices
FROM l JOIN invoices i ON i.id = l.invoice_id
WHERE i.provider IS NOT NULL AND i.provider <> l.line_provider
GROUP BY ALL
"""

DEDUPE_INVOICE_LINES_SQL = "SELECT DISTINCT * FROM invoice_lines"
DEDUPE_ENCOUNTERS_SQL = "SELECT DISTINCT * FROM encounters"

INVALID_INVOICE_LINES_SQL = """
SELECT l.id, l.invoice_id,
       CASE WHEN l.invoice_id IS NULL THEN 'null_invoice_id'
            WHEN NOT EXISTS (SELECT 1 FROM invoices i WHERE i.id = l.invoice_id) THEN 'unknown_invoice'
            WHEN l.quantity IS NULL THEN 'null_quantity'
            WHEN l.price IS NULL THEN 'null_price' END AS reason
FROM invoice_lines l
WHERE l.invoice_id IS NULL OR NOT EXISTS (SELECT 1 FROM invoices i WHERE i.id = l.invoice_id)
   OR l.quantity IS NULL OR l.price IS NULL
"""

MEMBERS_WITHOUT_CARDS_SQL = """
SELECT member_id, count(*) AS encounters FROM encounters e
WHERE member_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cards c WHERE c.beneficiary_id = e.member_id)
GROUP BY member_id
"""


def double_billed_services(invoices: DataFrame, invoice_lines: DataFrame, encounters: DataFrame) -> DataFrame:
    """Services billed on two or more invoices for the same member and day.

    Copies of a line or an encounter count once.  Lines are summed per invoice
    before invoices of a service are put together.
    """
    billed = (invoice_lines.where("name IS NOT NULL AND quantity > 0 AND invoice_id IS NOT NULL").distinct()
              .select("invoice_id", F.lower(strip_space("name")).alias("item"), line_amount().alias("amount")))
    per_invoice = billed.groupBy("invoice_id", "item").agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("billed"))
    visits = encounters.where("member_id IS NOT NULL AND started_on IS NOT NULL").distinct().select(
        F.col("id").alias("encounter_id"), "member_id", F.to_date("started_on").alias("service_date"))
    places = invoices.select(F.col("id").alias("invoice_id"), "encounter_id").join(visits, "encounter_id")
    return (per_invoice.join(places, "invoice_id").groupBy("member_id", "service_date", "item")
            .agg(F.array_sort(F.collect_list("invoice_id")).alias("invoice_ids"), F.sum("lines").alias("lines"),
                 F.sum("billed").cast("decimal(38,2)").alias("billed"))
            .where(F.size("invoice_ids") > 1))


DOUBLE_BILLED_SQL = r"""
SELECT e.member_id, CAST(e.started_on AS DATE) AS service_date,
       lower(regexp_replace(l.name, '^\s+|\s+$', '', 'g')) AS item, list_sort(list(DISTINCT i.id)) AS invoice_ids,
       count(*) AS lines, CAST(sum(l.quantity * l.price) AS DECIMAL(38,2)) AS billed
FROM (SELECT DISTINCT * FROM invoice_lines) l JOIN invoices i ON l.invoice_id = i.id
JOIN (SELECT DISTINCT * FROM encounters) e ON i.encounter_id = e.id
WHERE l.name IS NOT NULL AND l.quantity > 0 AND e.member_id IS NOT NULL AND e.started_on IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(DISTINCT i.id) > 1
"""
