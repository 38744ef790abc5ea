"""The model of invoice payment, and the choice of the price forest's settings."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal

import pytest

from claimflow import schemas
from claimflow.jobs import payments
from claimflow.sources.tables import read_table


@pytest.fixture(scope="module")
def scored(spark, sf001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model") / "payment")
    return path, payments.invoice_payment_model(spark, sf001, path).collect()


def test_every_invoice_is_scored(spark, sf001, scored):
    path, rows = scored
    invoices = {r.id: tuple(r)[1:] for r in read_table(spark, sf001, "invoices").drop("encounter_id").collect()}
    paying = {r.invoice_id for r in read_table(spark, sf001, "invoice_payments").collect()}
    assert sorted(r.id for r in rows) == sorted(invoices)
    assert all(r.paid == (r.id in paying) and 0 <= r.probability <= 1 for r in rows)
    assert sum(r.is_test for r in rows) == math.ceil(0.2 * len(rows))
    later = {r.id: r.probability for r in payments.score_invoice_payments(spark, sf001, path).collect()}
    assert all(later[r.id] == pytest.approx(r.probability) for r in rows)


def test_paid_invoices_look_likelier(scored):
    groups = defaultdict(list)
    for r in scored[1]:
        if r.is_test:
            groups[r.paid].append(r.probability)
    mean = {paid: sum(values) / len(values) for paid, values in groups.items()}
    assert mean[True] > mean[False] + 0.02


def test_split_ignores_partitioning_and_nulls_take_part(spark):
    # Made-up invoices: dental ones go unpaid; every fifth has no features at all.
    day = dt.date(2022, 5, 2)
    invoices = spark.createDataFrame(
        [(i, None, None, None, None, None, None) if i % 5 == 0 else
         (i, i % 3, "Dental" if i % 2 else "Optical", day, day, i, Decimal("12.50")) for i in range(200)],
        schemas.INVOICES)
    paid = spark.createDataFrame([(i, i, day, Decimal(1)) for i in range(0, 200, 2)], schemas.INVOICE_PAYMENTS)
    runs = []
    for parts in (1, 7):
        table = {"invoices": invoices.repartition(parts), "invoice_payments": paid.union(paid)}
        runs.append({r.id: r for r in payments.invoice_payment_model(spark, table).collect()})
    assert {i for i, r in runs[0].items() if r.is_test} == {i for i, r in runs[1].items() if r.is_test}
    assert len(runs[0]) == 200 and runs[0][2].probability > 0.8 > 0.2 > runs[0][1].probability
    assert len({runs[0][i].probability for i in range(0, 200, 5)}) == 1
