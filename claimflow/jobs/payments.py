"""Jobs over invoice payments."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from claimflow.operators.ranking import exact_split
from claimflow.plans import payment_model as model_plan
from claimflow.plans import payments as plan
from claimflow.plans.model import SPLIT_SEED, TEST_FRACTION
from claimflow.session import checkpointed, work_path
from claimflow.sinks.tables import replace_table
from claimflow.sources.tables import Location, read_table

log = logging.getLogger(__name__)


def reconcile_payments(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """What every invoice still owes.

    Payments that belong to no invoice are set aside in ``unmatched`` below ``target``.
    """
    root = target or work_path(spark, "payments")
    invoices, payments = read_table(spark, location, "invoices"), read_table(spark, location, "invoice_payments")
    replace_table(plan.unmatched_payments(invoices, payments), f"{root}/unmatched")
    return plan.reconcile(invoices, payments)


def invoice_payment_model(spark: SparkSession, location: Location, model_path: str | None = None) -> DataFrame:
    """Train and save the model of invoice payment; score every invoice.

    A seeded fifth of the invoices is kept from training and measures the error.
    """
    model_path = model_path or work_path(spark, "payment_model")
    invoices = model_plan.with_paid(read_table(spark, location, "invoices"),
                                    read_table(spark, location, "invoice_payments"))
    marked = checkpointed(exact_split(checkpointed(invoices), ["id"], SPLIT_SEED, TEST_FRACTION))
    model_plan.fit_payment_model(marked.where("NOT is_test")).write().overwrite().save(model_path)
    scored = model_plan.score_payments(PipelineModel.load(model_path), marked, "id", "is_test", "paid")
    log.info("payment model saved to %s: %s", model_path,
             model_plan.payment_errors(scored.where("is_test")).first().asDict())
    return scored


def score_invoice_payments(spark: SparkSession, location: Location, model_path: str) -> DataFrame:
    """How likely each invoice is to be paid, by a saved model."""
    return model_plan.score_payments(PipelineModel.load(model_path), read_table(spark, location, "invoices"), "id")


def payment_development(spark: SparkSession, location: Location) -> DataFrame:
    """How much of each month's invoicing was paid after no, one, two and more months."""
    return plan.payment_development(read_table(spark, location, "invoices"), read_table(spark, location, "invoice_payments"))
