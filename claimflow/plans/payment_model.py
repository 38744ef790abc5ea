"""How likely an invoice is to be paid.

A logistic regression over what is known when an invoice is written: its
provider, service type, amount, and the weekday and month of diagnosis and
invoicing.  Values are hashed into a fixed number of features, so providers
of any number, also new ones, need no table of codes.  A null is a value of
its own and leaves no invoice out.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASHED_FEATURES = 4096
REGULARISATION = 0.001


# Amounts count by their size class: two classes for each doubling.
FEATURES = {
    "provider": "provider",
    "service_type": "upper(trim(service_type))",
    "amount": "int(sign(invoiced_amount) * round(2 * log2(abs(invoiced_amount) + 1)))",
    "diagnosed_weekday": "weekday(diagnosed_date)",
    "diagnosed_month": "month(diagnosed_date)",
    "invoice_weekday": "weekday(invoice_date)",
    "invoice_month": "month(invoice_date)",
}


def payment_features(invoices: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` of each invoice and its features as text."""
    return invoices.select(*keep, *[F.expr(f"coalesce(string({value}), 'none') AS feature_{name}")
                                    for name, value in FEATURES.items()])


def with_paid(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Invoices with ``paid``: whether any payment names them."""
    paid = payments.select(F.col("invoice_id").alias("id")).where("id IS NOT NULL").distinct()
    return (invoices.join(paid.withColumn("_paid", F.lit(True)), "id", "left")
            .withColumn("paid", F.coalesce("_paid", F.lit(False))).drop("_paid"))


def fit_payment_model(invoices: DataFrame) -> PipelineModel:
    """Fit on invoices with ``paid``."""
    rows = payment_features(invoices, "paid").withColumn("label", F.col("paid").cast("double"))
    names = [f"feature_{name}" for name in FEATURES]
    return Pipeline(stages=[
        FeatureHasher(inputCols=names, outputCol="features", numFeatures=HASHED_FEATURES),
        LogisticRegression(regParam=REGULARISATION, maxIter=50),
    ]).fit(rows)


def score_payments(model: PipelineModel, invoices: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` of each invoice and the ``probability`` that it is paid."""
    scored = model.transform(payment_features(invoices, *keep))
    return scored.select(*keep, vector_to_array("probability")[1].alias("probability"))


def payment_errors(scored: DataFrame) -> DataFrame:
    """Invoices, mean squared error and log loss of probabilities against ``paid``."""
    likelihood = F.when(F.col("paid"), F.col("probability")).otherwise(1 - F.col("probability"))
    return scored.agg(F.count(F.lit(1)).alias("invoices"), F.avg(F.pow(1 - likelihood, 2)).alias("squared_error"),
                      F.avg(-F.log(F.greatest(likelihood, F.lit(1e-15)))).alias("log_loss"))
