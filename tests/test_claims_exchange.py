"""Claims that leave or enter: pseudonyms, CSV deliveries, past provider names; payments and double billing."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from claimflow.jobs import claims as jobs
from claimflow.jobs import payments as payment_jobs
from claimflow.jobs import quality as quality_jobs
from claimflow.plans.imports import date_orders
from claimflow.plans.payments import PAYMENT_DEVELOPMENT_SQL
from claimflow.plans.pseudonyms import IDENTIFIERS
from claimflow.plans.quality import DOUBLE_BILLED_SQL
from tests.oracle import assert_same_bag, duck


@pytest.fixture(params=["sf0.01", "odd"])
def location(request, sf001, odd):
    return {"sf0.01": sf001, "odd": odd}[request.param]


def test_double_billed_services(spark, location):
    assert_same_bag(quality_jobs.double_billed_services(spark, location), duck(location), DOUBLE_BILLED_SQL,
                    ["member_id", "service_date", "item", "invoice_ids", "lines", "billed"])


def test_payment_development(spark, location):
    assert_same_bag(payment_jobs.payment_development(spark, location), duck(location), PAYMENT_DEVELOPMENT_SQL,
                    ["invoice_month", "age_months", "invoiced_total", "paid", "paid_share"])


def test_pseudonyms(spark, sf0001, tmp_path):
    claims = jobs.refresh_claims(spark, sf0001, str(tmp_path / "claims"))
    table = str(tmp_path / "claims")
    hidden = [jobs.pseudonymize_claims(spark, sf0001, secret, claims_table=table) for secret in ("one", "one", "two")]
    assert hidden[0].columns == claims.columns
    rest = [c for c in claims.columns if c not in IDENTIFIERS]
    assert hidden[0].select(rest).exceptAll(claims.select(rest)).isEmpty() and hidden[0].count() == claims.count()
    assert hidden[0].exceptAll(hidden[1]).isEmpty()
    assert hidden[0].where("encounter_id <> encountersid").isEmpty()
    for name in IDENTIFIERS:
        groups = [Counter(Counter(r[0] for r in df.select(name).collect() if r[0] is not None).values())
                  for df in (claims, hidden[0])]
        assert groups[0] == groups[1]
        assert hidden[0].select(name).intersect(hidden[2].select(name).where(F.col(name).isNotNull())).isEmpty()
        # Pseudonyms do not compress: longer ones would make up most of the table.
        assert hidden[0].where(F.length(name) > 22).isEmpty()
    with pytest.raises(ValueError):
        jobs.pseudonymize_claims(spark, sf0001, "")


def test_imported_claims_equal_the_exported_ones(spark, sf0001, tmp_path):
    texts = jobs.export_claims_csv(spark, sf0001)
    us = lambda c: F.when(F.col(c) == "", "").otherwise(F.concat_ws("/", F.substring(c, 6, 2), F.substring(c, 9, 2), F.substring(c, 1, 4)))
    eu = lambda c: F.when(F.col(c) == "", "").otherwise(F.concat(F.substring(c, 9, 2), F.lit("/"), F.substring(c, 6, 2), F.lit("/"),
                                                                 F.substring(c, 1, 4), F.substring(c, 11, 100)))
    delivery = texts.withColumns({"diagnosed_date": us("diagnosed_date"), "invoice_date": eu("invoice_date"), "started_on": eu("started_on")})
    folder = str(tmp_path / "delivery")
    delivery.write.csv(folder, header=True, quoteAll=True, escape='"', emptyValue="",
                       ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    got = jobs.import_claims_csv(spark, folder)
    claims = jobs.refresh_claims(spark, sf0001)
    expected = claims.select([F.nullif(c, F.lit("")).alias(c) if t == "string" else F.col(c) for c, t in claims.dtypes])
    assert got.dtypes == claims.dtypes
    assert got.count() == expected.count() and got.exceptAll(expected).isEmpty()


def test_exported_claims_are_compressed(spark, sf0001, tmp_path):
    table, target = str(tmp_path / "claims"), str(tmp_path / "csv")
    jobs.refresh_claims(spark, sf0001, table)
    texts = jobs.export_claims_csv(spark, sf0001, target, claims_table=table)
    names = [n for n in os.listdir(target) if n.startswith("part-")]
    assert names and all(n.endswith(".csv.gz") for n in names)
    back = spark.read.csv(target, header=True, multiLine=True, escape='"', emptyValue="", nullValue="\u0000")
    assert back.count() == texts.count() and back.exceptAll(texts).isEmpty()
    jobs.export_claims_csv(spark, sf0001, target, claims_table=table, compression="none")
    assert all(n.endswith(".csv") for n in os.listdir(target) if n.startswith("part-"))


def test_date_orders(spark):
    rows = spark.createDataFrame([("01/02/2024", "31/01/2024", "13/01/2024"), ("", "01/02/2024", "01/13/2024"),
                                  (None, "29/02/2024", "01/01/2024")], "both string, day string, neither string")
    assert date_orders(rows, {"both": "date", "day": "date"}) == {"both": "month first", "day": "day first"}
    with pytest.raises(ValueError, match="neither"):
        date_orders(rows, {"day": "date", "neither": "date"})
