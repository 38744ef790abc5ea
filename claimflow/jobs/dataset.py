"""Bring all sources together in one dataset and build the claims there."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from claimflow.jobs.common import board_responses, providers_from
from claimflow.plans.beneficiaries import wide_table
from claimflow.plans.claims import enrich_claims
from claimflow.plans.providers import quarantined_provider_items
from claimflow.session import work_path
from claimflow.sinks.tables import read_wide_table, replace_table, replace_wide_table
from claimflow.sources.tables import Location, read_table, table_path

log = logging.getLogger(__name__)

EXTRACTS = ("invoices", "invoice_lines", "encounters", "cards")


def build_claims_dataset(spark: SparkSession, location: Location, target: str | None = None) -> DataFrame:
    """Load every source into the dataset at ``target``, add the claims, count all tables.

    Each source may lie elsewhere and in another format (see
    :class:`~claimflow.sources.tables.Source`).  The dataset is a folder with one
    ``<table>.parquet`` each, which every other job takes as its location.
    Earlier tables are replaced.  Provider items without an integer code go
    to ``quarantined_provider_items``, which is not counted.
    """
    target = target or work_path(spark, "claims_dataset")
    for name in EXTRACTS:
        replace_table(read_table(spark, location, name), table_path(target, name))
    responses = board_responses(spark, location)
    replace_table(providers_from(spark, location, responses), table_path(target, "providers"))
    replace_table(quarantined_provider_items(responses),
                  table_path(target, "quarantined_provider_items"))
    replace_wide_table(wide_table(read_table(spark, location, "beneficiary_docs")),
                       table_path(target, "beneficiaries"))
    providers = spark.read.parquet(table_path(target, "providers"))
    replace_table(enrich_claims(*[read_table(spark, target, name) for name in EXTRACTS], providers),
                  table_path(target, "claims"))
    counts = [(name, read_wide_table(spark, table_path(target, name)).count())
              for name in (*EXTRACTS, "providers", "beneficiaries", "claims")]
    for name, rows in counts:
        log.info("%s holds %d rows", name, rows)
    return spark.createDataFrame(counts, "table_name string, rows bigint")
