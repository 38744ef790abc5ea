"""The member dimension: every form of a value, the chosen document, and what cannot be read."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from claimflow import schemas
from claimflow.jobs import beneficiaries as jobs
from claimflow.plans import members
from claimflow.plans.beneficiaries import LATEST_DOCS_SQL
from claimflow.plans.reference_sql import with_views
from tests.oracle import assert_same_bag, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_dimension(spark, request, folder):
    location = request.getfixturevalue(folder)
    assert_same_bag(jobs.build_member_dimension(spark, location), duck(location),
                    with_views(members.MEMBER_DIMENSION_SQL, latest=LATEST_DOCS_SQL), members.COLUMNS)


def _documents(spark, *rows):
    return spark.createDataFrame([(key, dt.datetime(2022, 1, day), json.dumps(body)) for key, day, body in rows],
                                 schemas.BENEFICIARY_DOCS)


def test_forms_and_unreadable_values(spark, tmp_path):
    # Made-up documents with every form of a value and some that have none.
    def text(value):
        return {"stringValue": value}

    docs = _documents(
        spark,
        ("a", 1, {"id": {"integerValue": "1"}, "name": text(" Ann\tB "), "gender": text(" feMale"),
                  "payer_code": text("PAY-007"), "DATE_OF_BIRTH": {"timestampValue": "1990-05-01T21:30:00Z"}}),
        ("b", 1, {"id": text(" 2\n"), "gender": text(" other "), "payer_code": {"integerValue": "7"},
                  "DATE_OF_BIRTH": text("29/02/2000"), "TO_SKIP": {"nullValue": None}}),
        ("c", 1, {"id": text("3"), "name": {"nullValue": None}, "payer_code": text("seven"),
                  "DATE_OF_BIRTH": text("31/02/1990")}),
        ("d", 1, {"id": text("4"), "DATE_OF_BIRTH": {"timestampValue": "soon"}}),
        ("e", 1, {"id": text("x5")}), ("f", 1, {}),
        ("g", 3, {"id": text("6"), "name": text("late, larger key")}),
        ("fa", 3, {"id": text("6"), "name": text("late")}), ("ea", 2, {"id": text("6"), "name": text("early")}))
    target = str(tmp_path / "dimension")
    got = {r.member_id: tuple(r)[1:] for r in
           jobs.build_member_dimension(spark, {"beneficiary_docs": docs}, target).collect()}
    assert got == {
        1: ("a", "Ann\tB", "F", 7, dt.date(1990, 5, 2)), 2: ("b", None, "other", 7, dt.date(2000, 2, 29)),
        3: ("c", None, None, None, None), 4: ("d", None, None, None, None), 6: ("fa", "late", None, None, None)}
    aside = spark.read.parquet(f"{target}/unreadable_values").collect()
    assert sorted(map(tuple, aside), key=str) == sorted([
        ("c", "payer_code", "seven"), ("c", "DATE_OF_BIRTH", "31/02/1990"), ("d", "DATE_OF_BIRTH", "soon"),
        ("e", "id", "x5"), ("f", "id", None)], key=str)


def test_empty_collection(spark):
    assert jobs.build_member_dimension(spark, {"beneficiary_docs": _documents(spark)}).collect() == []
