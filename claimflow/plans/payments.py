"""Payments received for invoices, and what is still owed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.session import checkpointed

_MONEY = "decimal(38,2)"


def distinct_payments(payments: DataFrame) -> DataFrame:
    """Each payment once; rows with the same id are copies."""
    return payments.select("id", "invoice_id", "paid_on", "amount").distinct()


def reconcile(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Per invoice its payments, their sum, what is outstanding and the last payment date.

    Payments are summed per invoice before the join.
    """
    paid = distinct_payments(payments).where("invoice_id IS NOT NULL").groupBy(F.col("invoice_id").alias("id")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(_MONEY).alias("paid_amount"),
        F.max("paid_on").alias("last_paid_on"))
    amount = F.coalesce("paid_amount", F.lit(0).cast(_MONEY))
    return invoices.select("id", "invoiced_amount").join(paid, "id", "left").select(
        "id", "invoiced_amount", F.coalesce("payments", F.lit(0).cast("long")).alias("payments"),
        amount.alias("paid_amount"), (F.col("invoiced_amount") - amount).cast(_MONEY).alias("outstanding"),
        "last_paid_on")


def unmatched_payments(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments whose invoice is null or unknown."""
    return distinct_payments(payments).join(invoices.select(F.col("id").alias("invoice_id")), "invoice_id",
                                            "left_anti").select("id", "invoice_id", "paid_on", "amount")


# Reference SQL (DuckDB).
RECONCILE_SQL = """
WITH paid AS (SELECT DISTINCT id, invoice_id, paid_on, amount FROM invoice_payments)
SELECT i.id, i.invoiced_amount, count(p.id) AS payments,
       CAST(coalesce(sum(p.amount), 0) AS DECIMAL(38,2)) AS paid_amount,
       CAST(i.invoiced_amount - coalesce(sum(p.amount), 0) AS DECIMAL(38,2)) AS outstanding,
       max(p.paid_on) AS last_paid_on
FROM invoices i LEFT JOIN paid p ON p.invoice_id = i.id
GROUP BY i.id, i.invoiced_amount
"""


def payment_development(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """What share of each month's invoicing was paid by the end of that month and of every later one.

    Money is summed per invoice month and age before anything is expanded, so
    only a few rows per month are left to accumulate.
    """
    months = lambda later, earlier: ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")
    dated = invoices.where("invoice_date IS NOT NULL").select(
        F.col("id").alias("invoice_id"), F.trunc("invoice_date", "month").alias("invoice_month"), "invoiced_amount")
    invoiced = dated.groupBy("invoice_month").agg(F.sum("invoiced_amount").cast(_MONEY).alias("invoiced_total"))
    received = checkpointed(distinct_payments(payments).where("paid_on IS NOT NULL AND amount IS NOT NULL").join(dated, "invoice_id")
                .groupBy("invoice_month", F.trunc("paid_on", "month").alias("paid_month")).agg(F.sum("amount").alias("amount")))
    last_month = F.lit(received.agg(F.max("paid_month")).first()[0]).cast("date")
    ages = (invoiced.withColumn("last_age", F.greatest(F.lit(0), F.coalesce(months(last_month, F.col("invoice_month")), F.lit(0))))
            .select("invoice_month", "invoiced_total", F.explode(F.sequence(F.lit(0), "last_age")).alias("age_months")))
    by_age = (received.withColumn("age_months", F.greatest(F.lit(0), months(F.col("paid_month"), F.col("invoice_month"))))
              .groupBy("invoice_month", "age_months").agg(F.sum("amount").alias("amount")))
    so_far = Window.partitionBy("invoice_month").orderBy("age_months")
    paid = F.coalesce(F.sum("amount").over(so_far), F.lit(0)).cast(_MONEY)
    return (ages.join(by_age, ["invoice_month", "age_months"], "left").withColumn("paid", paid)
            .select("invoice_month", "age_months", "invoiced_total", "paid",
                    (F.col("paid").cast("double") / F.nullif(F.col("invoiced_total").cast("double"), F.lit(0.0))).alias("paid_share")))


# Reference SQL (DuckDB) over ``invoices`` and ``invoice_payments``.
PAYMENT_DEVELOPMENT_SQL = """
WITH dated AS (
  SELECT id, date_trunc('month', invoice_date)::DATE AS invoice_month, invoiced_amount FROM invoices WHERE invoice_date IS NOT NULL
), counted AS (
  SELECT invoice_month, greatest(0, date_diff('month', invoice_month, p.paid_on)) AS age, p.paid_on, p.amount
  FROM (SELECT DISTINCT * FROM invoice_payments) p JOIN dated ON dated.id = p.invoice_id
  WHERE p.paid_on IS NOT NULL AND p.amount IS NOT NULL
), months AS (
  SELECT invoice_month, CAST(sum(invoiced_amount) AS DECIMAL(38,2)) AS invoiced_total FROM dated GROUP BY 1
), ages AS (
  SELECT *, CAST(unnest(range(0, 1 + greatest(0, coalesce(
    date_diff('month', invoice_month, (SELECT max(paid_on) FROM counted)), 0)))) AS INT) AS age_months FROM months
)
SELECT invoice_month, age_months, invoiced_total, paid,
       CAST(paid AS DOUBLE) / nullif(CAST(invoiced_total AS DOUBLE), 0) AS paid_share
FROM (SELECT a.*, CAST(coalesce((SELECT sum(amount) FROM counted c WHERE c.invoice_month = a.invoice_month
                                 AND c.age <= a.age_months), 0) AS DECIMAL(38,2)) AS paid FROM ages a)
"""
