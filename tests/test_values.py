"""Single values and rows with hand-computed results."""

from __future__ import annotations

import csv
import datetime as dt
import json
import subprocess
import sys

from pyspark.sql import functions as F

from claimflow.plans.payments import reconcile, unmatched_payments
from claimflow.plans.providers import provider_dimension_history
from claimflow.plans.quality import members_without_cards
from claimflow.sources.documents import format_in_zone


def test_zone_text_ignores_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for session_zone in ("America/New_York", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", session_zone)
            instant = F.lit("2024-11-03T06:30:00Z").cast("timestamp")
            assert spark.range(1).select(format_in_zone(instant, "Africa/Nairobi")).first()[0] == "2024-11-03T09:30:00+03:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_null_provider_name_ends_a_period(spark):
    def body(name):
        item = {"id": "5", "name": "7", "column_values": [{"id": "n", "text": name, "title": "n", "type": "t"}]}
        return json.dumps({"data": {"boards": [{"items": [item]}]}})

    rows = [(k, 8800310001, dt.datetime(2024, 1, k), body(name)) for k, name in ((1, "A"), (2, None), (3, "A"))]
    history = provider_dimension_history(spark.createDataFrame(
        rows, "fetch_id long, board_id long, fetched_at timestamp, body string")).collect()
    assert sorted((r.valid_from.day, r.mondayapi_name, r.valid_to and r.valid_to.day) for r in history) == [
        (1, "A", 2), (2, None, 3), (3, "A", None)]


def test_members_without_cards(spark):
    encounters = spark.createDataFrame([(1,), (1,), (2,), (None,)], "member_id long")
    cards = spark.createDataFrame([(2,), (None,)], "beneficiary_id long")
    assert [tuple(r) for r in members_without_cards(encounters, cards).collect()] == [(1, 2)]


def test_payments(spark):
    invoices = spark.createDataFrame([(1, 10), (2, None), (3, 5)], "id long, amount int").select(
        "id", F.col("amount").cast("decimal(12,2)").alias("invoiced_amount"))
    day = dt.date(2023, 1, 2)
    payments = spark.createDataFrame([(1, 1, day, 4), (1, 1, day, 4), (2, 1, None, None), (3, 2, day, 1), (4, None, day, 9),
                                      (5, 99, day, 8)], "id long, invoice_id long, paid_on date, amount int").withColumn(
        "amount", F.col("amount").cast("decimal(12,2)"))
    number = lambda value: None if value is None else float(value)
    got = {r.id: (r.payments, number(r.paid_amount), number(r.outstanding), r.last_paid_on)
           for r in reconcile(invoices, payments).collect()}
    assert got == {1: (2, 4.0, 6.0, day), 2: (1, 1.0, None, day), 3: (0, 0.0, 5.0, None)}
    assert {r.id for r in unmatched_payments(invoices, payments).collect()} == {4, 5}


def test_reports_run_in_a_plain_session(sf0001):
    """A session that names no checkpoint folder and runs a report first."""
    code = ("import sys; from pyspark.sql import SparkSession; from claimflow.jobs.dashboards import claims_by_provider; "
            "spark = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false')"
            ".config('spark.sql.shuffle.partitions', '2').getOrCreate(); "
            "print('rows', claims_by_provider(spark, sys.argv[1]).count())")
    done = subprocess.run([sys.executable, "-c", code, sf0001], capture_output=True, text=True, timeout=300)
    assert "rows" in done.stdout, done.stderr[-2000:]
