"""Reports on the invoice change feed, with their reference SQL."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A change is *late* when it lands more than this many days after the
# invoice date it carries.
LATE_AFTER_DAYS = 180


def change_feed_summary(changes: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per operation: deliveries, distinct changes, redelivered copies, ids
    touched and late changes.

    A change is identified by (id, updated_at); copies are redeliveries.
    Lateness compares instants (seconds since the epoch), so the session
    time zone does not matter; a change without an invoice date is never
    late.
    """
    due = (F.unix_date("invoice_date").cast("long") + F.lit(late_after_days)) * F.lit(86400)
    per_change = (changes.groupBy("op", "id", "updated_at")
                  .agg(F.count(F.lit(1)).alias("copies"),
                       F.max((F.unix_seconds("updated_at") > due).cast("int")).alias("late")))
    return per_change.groupBy("op").agg(
        F.sum("copies").alias("deliveries"),
        F.count(F.lit(1)).alias("changes"),
        (F.sum("copies") - F.count(F.lit(1))).alias("redelivered"),
        F.countDistinct("id").alias("ids"),
        F.count(F.when(F.col("late") == 1, 1)).alias("late_changes"))


UPSERT_INVOICES_SQL = """
WITH latest AS (
  SELECT * FROM invoice_updates
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
)
SELECT id, provider, service_type, diagnosed_date, invoice_date, encounter_id, invoiced_amount
FROM invoices i WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.id = i.id)
UNION ALL
SELECT id, provider, service_type, diagnosed_date, invoice_date, encounter_id, invoiced_amount
FROM latest WHERE op <> 'D'
"""

CHANGE_FEED_SUMMARY_SQL = """
WITH c AS (
  SELECT op, id, updated_at, count(*) AS copies,
         max(CASE WHEN epoch(updated_at) > ((invoice_date - DATE '1970-01-01') + 180) * 86400
                  THEN 1 ELSE 0 END) AS late
  FROM invoice_updates GROUP BY op, id, updated_at
)
SELECT op, sum(copies) AS deliveries, count(*) AS changes, sum(copies) - count(*) AS redelivered,
       count(DISTINCT id) AS ids, count(*) FILTER (WHERE late = 1) AS late_changes
FROM c GROUP BY op
"""
