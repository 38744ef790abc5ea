"""Shared inputs of the jobs: declared-schema reads and the claims plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimflow.plans.claims import enrich_claims
from claimflow.plans.providers import load_providers
from claimflow.session import checkpointed
from claimflow.sources.tables import Location, read_table


def board_responses(spark: SparkSession, location: Location) -> DataFrame:
    """The board responses; those of a live source are fetched once and stored for all that read them."""
    responses = read_table(spark, location, "board_responses")
    live = not isinstance(location, str) and isinstance(location["board_responses"], DataFrame)
    return checkpointed(responses) if live else responses


def providers_from(spark: SparkSession, location: Location, responses: DataFrame | None = None) -> DataFrame:
    """The providers table, parsed from the board responses once per job.

    Materialised (checkpointed to the shared folder) so the size check of
    the broadcast lookup and the join itself read the same small table
    instead of parsing every response body twice.
    """
    return checkpointed(load_providers(board_responses(spark, location) if responses is None else responses))


# Invoice lines per task for reports, which group the claims of a task in memory, about 1 KB a row.
LINES_PER_TASK = 500_000


def claims_from(spark: SparkSession, location: Location, with_providers: bool = True,
                lines_per_task: int | None = None) -> DataFrame:
    """The claims table computed from the five sources in ``location``.

    With ``lines_per_task`` the number of tasks follows the number of lines,
    so what a task holds does not grow with the tables.
    """
    providers = providers_from(spark, location) if with_providers else None
    lines = read_table(spark, location, "invoice_lines")
    tasks = lines_per_task and max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                                   -(-lines.count() // lines_per_task))
    return enrich_claims(read_table(spark, location, "invoices"), lines,
                         read_table(spark, location, "encounters"),
                         read_table(spark, location, "cards"),
                         providers, tasks)


def claims_input(spark: SparkSession, location: Location, claims_table: str | None = None) -> DataFrame:
    """The published claims table when given, else claims computed from the sources.

    ``claims_table`` is a catalog table name (read with its bucketing) or a
    path.  Dashboards in production read the published table (one join for
    all reports); computing from the sources keeps a report self-contained.
    """
    if claims_table is None:
        return claims_from(spark, location, lines_per_task=LINES_PER_TASK)
    if "/" in claims_table or ":" in claims_table:
        return spark.read.parquet(claims_table)
    return spark.table(claims_table)
