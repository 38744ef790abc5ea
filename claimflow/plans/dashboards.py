"""Dashboard aggregates over the enriched claims table.

Claims rows fan out over member cards and double-posted lines, so money and
line counts are taken once per distinct line (``invoice_linesid``) and
invoice amounts once per distinct invoice.  Every aggregate runs in levels:
per line, per invoice, then per dashboard group.  The first two levels group
on keys that include the invoice id, which the claims join already
hash-partitions on, so they run without another shuffle of the wide rows;
only the small per-invoice rows are exchanged for the last level.  Partial
(map-side) aggregation keeps hot providers and members cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.functions.columns import line_amount, money_total, month_start, weekday_from_monday


def _one() -> Column:
    return F.count(F.lit(1))


def per_invoice(claims: DataFrame, keys: Sequence[str], extra: Sequence[Column] = ()) -> DataFrame:
    """One row per (keys, invoice): claim rows, distinct lines and billed.

    ``billed`` sums quantity x price once per distinct line; a line with a
    null quantity or price adds nothing.  ``extra`` are aggregates of values
    fixed per invoice, kept with ``max``.
    """
    lines = (claims.groupBy(*keys, "invoiceid", "invoice_linesid")
             .agg(_one().alias("claim_rows"), F.max(line_amount()).alias("amount"), *extra))
    known = set(keys) | {"invoiceid", "invoice_linesid", "claim_rows", "amount"}
    extra_names = [c for c in lines.columns if c not in known]
    return (lines.groupBy(*keys, "invoiceid")
            .agg(F.sum("claim_rows").alias("claim_rows"), _one().alias("lines"),
                 F.sum("amount").alias("billed"),
                 *[F.max(c).alias(c) for c in extra_names]))


def claims_by_provider(claims: DataFrame) -> DataFrame:
    """Per provider: claim rows, invoices, lines, members, billed."""
    keys = ["mondayapi_id", "mondayapi_name"]
    inv = per_invoice(claims, keys, [F.max("member_id").alias("member_id")])
    return inv.groupBy(*keys).agg(
        F.sum("claim_rows").alias("claim_rows"), _one().alias("invoices"),
        F.sum("lines").alias("lines"), F.countDistinct("member_id").alias("members"),
        money_total(F.col("billed")).alias("billed"))


def claims_by_service_type(claims: DataFrame) -> DataFrame:
    """Per service type as stored: invoices, lines, billed."""
    inv = per_invoice(claims, ["service_type"])
    return inv.groupBy("service_type").agg(
        _one().alias("invoices"), F.sum("lines").alias("lines"),
        money_total(F.col("billed")).alias("billed"))


def monthly_invoicing(claims: DataFrame) -> DataFrame:
    """Per invoice month: invoices, invoiced total (once per invoice), billed."""
    dated = claims.withColumn("month", month_start("invoice_date"))
    inv = per_invoice(dated, ["month"], [F.max("invoiced_amount").alias("invoiced_amount")])
    return inv.groupBy("month").agg(
        _one().alias("invoices"), money_total(F.col("invoiced_amount")).alias("invoiced_total"),
        money_total(F.col("billed")).alias("billed"))


def provider_monthly_trend(claims: DataFrame) -> DataFrame:
    """Per provider and invoice month: invoices and billed."""
    dated = claims.withColumn("month", month_start("invoice_date"))
    inv = per_invoice(dated, ["mondayapi_id", "month"])
    return inv.groupBy("mondayapi_id", "month").agg(
        _one().alias("invoices"), money_total(F.col("billed")).alias("billed"))


def card_mix(claims: DataFrame) -> DataFrame:
    """Per (status, card type): members, cards and claim rows."""
    per_card = (claims.groupBy("status", "card_type", "parquetsid")
                .agg(_one().alias("claim_rows"), F.max("member_id").alias("member_id")))
    return per_card.groupBy("status", "card_type").agg(
        F.countDistinct("member_id").alias("members"), _one().alias("cards"),
        F.sum("claim_rows").alias("claim_rows"))


def _ranked(groups: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` groups in ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` plans as a distributed top-k; the window then
    numbers at most ``n`` rows.
    """
    top = groups.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_billed_items(claims: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` line items (names as stored) with the largest billed amount."""
    named = claims.where(F.col("invoice_linesname").isNotNull())
    lines = (named.groupBy("invoice_linesname", "invoiceid", "invoice_linesid")
             .agg(F.max(line_amount()).alias("amount")))
    groups = lines.groupBy("invoice_linesname").agg(
        money_total(F.col("amount")).alias("billed"), _one().alias("lines"))
    order = [F.col("billed").desc_nulls_last(), F.col("invoice_linesname").asc()]
    return _ranked(groups, order, n).select("rank", "invoice_linesname", "billed", "lines")


def top_members_by_billed(claims: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` members with the largest billed amount."""
    inv = per_invoice(claims, ["member_id"])
    groups = inv.where(F.col("member_id").isNotNull()).groupBy("member_id").agg(
        money_total(F.col("billed")).alias("billed"), _one().alias("invoices"))
    order = [F.col("billed").desc_nulls_last(), F.col("member_id").asc()]
    return _ranked(groups, order, n).select("rank", "member_id", "billed", "invoices")


def diagnosis_to_invoice_lag(claims: DataFrame) -> DataFrame:
    """Per provider: days from diagnosis to invoice, once per invoice."""
    inv = (claims.where(F.col("diagnosed_date").isNotNull() & F.col("invoice_date").isNotNull())
           .groupBy("mondayapi_id", "invoiceid")
           .agg(F.max(F.datediff("invoice_date", "diagnosed_date")).alias("lag")))
    return inv.groupBy("mondayapi_id").agg(
        _one().alias("invoices"), F.avg("lag").cast("double").alias("avg_lag_days"),
        F.max("lag").cast("int").alias("max_lag_days"),
        F.count(F.when(F.col("lag") < 0, 1)).alias("negative_lags"))


def encounter_to_invoice_lag(claims: DataFrame) -> DataFrame:
    """Per service type: days from encounter start to invoice, once per pair."""
    pairs = (claims.where(F.col("invoice_date").isNotNull() & F.col("started_on").isNotNull())
             .groupBy("service_type", "invoiceid", "encountersid")
             .agg(F.max(F.datediff("invoice_date", F.to_date("started_on"))).alias("lag")))
    return pairs.groupBy("service_type").agg(
        _one().alias("invoices"), F.avg("lag").cast("double").alias("avg_lag_days"),
        F.count(F.when(F.col("lag") < 0, 1)).alias("negative_lags"))


def invoices_by_weekday(claims: DataFrame) -> DataFrame:
    """Per weekday of invoicing (Monday 0): invoices and invoiced total."""
    inv = (claims.where(F.col("invoice_date").isNotNull())
           .groupBy("invoiceid")
           .agg(F.max(weekday_from_monday("invoice_date")).alias("weekday"),
                F.max("invoiced_amount").alias("invoiced_amount")))
    return inv.groupBy("weekday").agg(
        _one().alias("invoices"), money_total(F.col("invoiced_amount")).alias("invoiced_total"))


def member_card_fanout(claims: DataFrame) -> DataFrame:
    """Per member: distinct cards, distinct lines and claim rows."""
    return claims.groupBy("member_id").agg(
        F.countDistinct("parquetsid").alias("cards"),
        F.countDistinct("invoice_linesid").alias("lines"),
        _one().alias("claim_rows"))


def claims_by_card_status(claims: DataFrame) -> DataFrame:
    """Per card status as stored: members, cards, invoices, lines, billed.

    A line reaches a status once per card of that status, so money and
    counts are again taken once per distinct line and invoice.
    """
    inv = per_invoice(claims, ["status"], [F.max("member_id").alias("member_id")])
    per_status = inv.groupBy("status").agg(
        F.countDistinct("member_id").alias("members"), _one().alias("invoices"),
        F.sum("lines").alias("lines"), F.sum("claim_rows").alias("claim_rows"),
        money_total(F.col("billed")).alias("billed"))
    cards = claims.groupBy("status").agg(F.countDistinct("parquetsid").alias("cards"))
    return per_status.join(cards, per_status["status"].eqNullSafe(cards["status"])).select(
        per_status["status"], "members", "cards", "invoices", "lines", "claim_rows", "billed")


# Reference SQL (DuckDB) over a ``claims`` relation.
CLAIMS_BY_PROVIDER_SQL = """
WITH lines AS (
  SELECT mondayapi_id, mondayapi_name, invoice_linesid, max(quantity * price) AS amount
  FROM claims GROUP BY ALL
)
SELECT c.mondayapi_id, c.mondayapi_name, c.claim_rows, c.invoices, c.lines, c.members, b.billed
FROM (SELECT mondayapi_id, mondayapi_name, count(*) AS claim_rows, count(DISTINCT invoiceid) AS invoices,
             count(DISTINCT invoice_linesid) AS lines, count(DISTINCT member_id) AS members
      FROM claims GROUP BY ALL) c
JOIN (SELECT mondayapi_id, mondayapi_name, CAST(sum(amount) AS DECIMAL(38,2)) AS billed
      FROM lines GROUP BY ALL) b
  ON c.mondayapi_id = b.mondayapi_id AND c.mondayapi_name IS NOT DISTINCT FROM b.mondayapi_name
"""

CLAIMS_BY_SERVICE_TYPE_SQL = """
WITH lines AS (
  SELECT service_type, invoice_linesid, max(quantity * price) AS amount FROM claims GROUP BY ALL
)
SELECT c.service_type, c.invoices, c.lines, b.billed
FROM (SELECT service_type, count(DISTINCT invoiceid) AS invoices, count(DISTINCT invoice_linesid) AS lines
      FROM claims GROUP BY ALL) c
JOIN (SELECT service_type, CAST(sum(amount) AS DECIMAL(38,2)) AS billed FROM lines GROUP BY ALL) b
  ON c.service_type IS NOT DISTINCT FROM b.service_type
"""

MONTHLY_INVOICING_SQL = """
WITH m AS (SELECT *, CAST(date_trunc('month', invoice_date) AS DATE) AS month FROM claims),
inv AS (SELECT month, invoiceid, max(invoiced_amount) AS amt FROM m GROUP BY ALL),
lines AS (SELECT month, invoice_linesid, max(quantity * price) AS amount FROM m GROUP BY ALL)
SELECT i.month, i.invoices, i.invoiced_total, l.billed
FROM (SELECT month, count(*) AS invoices, CAST(sum(amt) AS DECIMAL(38,2)) AS invoiced_total
      FROM inv GROUP BY ALL) i
JOIN (SELECT month, CAST(sum(amount) AS DECIMAL(38,2)) AS billed FROM lines GROUP BY ALL) l
  ON i.month IS NOT DISTINCT FROM l.month
"""

PROVIDER_MONTHLY_TREND_SQL = """
WITH m AS (SELECT *, CAST(date_trunc('month', invoice_date) AS DATE) AS month FROM claims),
lines AS (SELECT mondayapi_id, month, invoice_linesid, max(quantity * price) AS amount FROM m GROUP BY ALL)
SELECT i.mondayapi_id, i.month, i.invoices, l.billed
FROM (SELECT mondayapi_id, month, count(DISTINCT invoiceid) AS invoices FROM m GROUP BY ALL) i
JOIN (SELECT mondayapi_id, month, CAST(sum(amount) AS DECIMAL(38,2)) AS billed FROM lines GROUP BY ALL) l
  ON i.mondayapi_id = l.mondayapi_id AND i.month IS NOT DISTINCT FROM l.month
"""

CARD_MIX_SQL = """
SELECT status, card_type, count(DISTINCT member_id) AS members, count(DISTINCT parquetsid) AS cards,
       count(*) AS claim_rows
FROM claims GROUP BY ALL
"""

TOP_BILLED_ITEMS_SQL = """
WITH lines AS (
  SELECT invoice_linesname, invoice_linesid, max(quantity * price) AS amount
  FROM claims WHERE invoice_linesname IS NOT NULL GROUP BY ALL
), g AS (
  SELECT invoice_linesname, CAST(sum(amount) AS DECIMAL(38,2)) AS billed, count(*) AS lines
  FROM lines GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY billed DESC NULLS LAST, invoice_linesname) AS INTEGER) AS rank,
       invoice_linesname, billed, lines
FROM g ORDER BY rank LIMIT 20
"""

TOP_MEMBERS_BY_BILLED_SQL = """
WITH lines AS (
  SELECT member_id, invoice_linesid, max(quantity * price) AS amount FROM claims GROUP BY ALL
), g AS (
  SELECT l.member_id, CAST(sum(amount) AS DECIMAL(38,2)) AS billed, i.invoices
  FROM lines l JOIN (SELECT member_id, count(DISTINCT invoiceid) AS invoices FROM claims GROUP BY ALL) i
    USING (member_id)
  GROUP BY l.member_id, i.invoices
)
SELECT CAST(row_number() OVER (ORDER BY billed DESC NULLS LAST, member_id) AS INTEGER) AS rank,
       member_id, billed, invoices
FROM g ORDER BY rank LIMIT 100
"""

DIAGNOSIS_TO_INVOICE_LAG_SQL = """
WITH inv AS (
  SELECT DISTINCT mondayapi_id, invoiceid, invoice_date - diagnosed_date AS lag
  FROM claims WHERE diagnosed_date IS NOT NULL AND invoice_date IS NOT NULL
)
SELECT mondayapi_id, count(*) AS invoices, CAST(avg(lag) AS DOUBLE) AS avg_lag_days,
       CAST(max(lag) AS INTEGER) AS max_lag_days, count(*) FILTER (WHERE lag < 0) AS negative_lags
FROM inv GROUP BY ALL
"""

ENCOUNTER_TO_INVOICE_LAG_SQL = """
WITH p AS (
  SELECT DISTINCT service_type, invoiceid, encountersid,
         invoice_date - CAST(started_on AS DATE) AS lag
  FROM claims WHERE invoice_date IS NOT NULL AND started_on IS NOT NULL
)
SELECT service_type, count(*) AS invoices, CAST(avg(lag) AS DOUBLE) AS avg_lag_days,
       count(*) FILTER (WHERE lag < 0) AS negative_lags
FROM p GROUP BY ALL
"""

INVOICES_BY_WEEKDAY_SQL = """
WITH inv AS (
  SELECT DISTINCT invoiceid, CAST(isodow(invoice_date) - 1 AS INTEGER) AS weekday, invoiced_amount
  FROM claims WHERE invoice_date IS NOT NULL
)
SELECT weekday, count(*) AS invoices, CAST(sum(invoiced_amount) AS DECIMAL(38,2)) AS invoiced_total
FROM inv GROUP BY ALL
"""

MEMBER_CARD_FANOUT_SQL = """
SELECT member_id, count(DISTINCT parquetsid) AS cards, count(DISTINCT invoice_linesid) AS lines,
       count(*) AS claim_rows
FROM claims GROUP BY ALL
"""

CLAIMS_BY_CARD_STATUS_SQL = """
WITH lines AS (SELECT status, invoice_linesid, max(quantity * price) AS amount FROM claims GROUP BY ALL)
SELECT c.status, c.members, c.cards, c.invoices, c.lines, c.claim_rows, b.billed
FROM (SELECT status, count(DISTINCT member_id) AS members, count(DISTINCT parquetsid) AS cards,
             count(DISTINCT invoiceid) AS invoices, count(DISTINCT invoice_linesid) AS lines,
             count(*) AS claim_rows
      FROM claims GROUP BY ALL) c
JOIN (SELECT status, CAST(sum(amount) AS DECIMAL(38,2)) AS billed FROM lines GROUP BY ALL) b
  ON c.status IS NOT DISTINCT FROM b.status
"""
