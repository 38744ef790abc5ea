"""claimflow: claims-style batch and streaming analytics on Apache Spark.

The library enriches health-insurance claims (invoices, invoice lines,
encounters, member cards and a provider board), publishes the result,
answers dashboard questions over it, exports a schemaless beneficiary
collection to CSV and trains a random-forest price model.  Every step is a
DataFrame or Spark ML operation, so it runs unchanged from a laptop to a
large cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
