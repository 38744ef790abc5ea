"""Beneficiary collection: latest versions, the wide table, profiling, paging,
date localisation and the CSV exports."""

from __future__ import annotations

import csv

import pytest

from claimflow.jobs import beneficiaries as jobs
from claimflow.plans import beneficiaries as plan
from claimflow.plans.reference_sql import with_views
from tests.oracle import assert_same_bag, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def location(request, sf001, odd):
    return {"sf0.01": sf001, "odd": odd}[request.param]


def _latest(sql):
    return with_views(sql, latest=plan.LATEST_DOCS_SQL)


def read_csv(path):
    with open(path, newline="", encoding="utf-8") as handle:
        return list(csv.reader(handle))


def test_latest_docs(spark, location):
    df = jobs.latest_beneficiary_docs(spark, location)
    assert_same_bag(df, duck(location), plan.LATEST_DOCS_SQL, ["doc_id", "update_time", "body"])


def test_field_inventory(spark, location):
    df = jobs.beneficiary_field_inventory(spark, location)
    assert_same_bag(df, duck(location), _latest(plan.FIELD_INVENTORY_SQL),
                    ["field", "present", "nulls", "types"])


def test_localized_dates(spark, location):
    df = jobs.localize_document_dates(spark, location)
    assert_same_bag(df, duck(location), _latest(plan.LOCALIZED_DATES_SQL),
                    ["doc_id", "field", "utc_value", "local_text"])


def test_page(spark, location):
    df = jobs.beneficiary_page(spark, location)
    assert_same_bag(df, duck(location), _latest(plan.PAGE_SQL), ["doc_id", "update_time", "body"])


def test_pages_cover_every_document_once(spark, sf0001):
    seen, cursor = [], None
    while True:
        page = [r.doc_id for r in jobs.beneficiary_page(spark, sf0001, cursor, 37).collect()]
        seen.extend(page)
        if len(page) < 37:
            break
        cursor = page[-1]
    assert len(seen) == len(set(seen)) == jobs.latest_beneficiary_docs(spark, sf0001).count()


def test_skipped(spark, location):
    df = jobs.export_skipped_beneficiaries(spark, location)
    assert_same_bag(df, duck(location), _latest(plan.SKIPPED_SQL), ["doc_id", "reason"])


def test_wide_table(spark, location):
    df = jobs.load_beneficiaries(spark, location)
    assert df.columns == ["doc_id", *plan.KNOWN_FIELDS]
    con = duck(location)
    got = df.select("doc_id", "name", "gender", "payer_code", "id", "TO_SKIP", "DATE_OF_BIRTH",
                    "ENROLMENT_DATE", "end_date", "FIRESTORE_ID", "notes", "active")
    sql = _latest(plan.WIDE_TABLE_SQL)
    sql = (f"SELECT doc_id, name, gender, payer_code, id, TO_SKIP, DATE_OF_BIRTH, ENROLMENT_DATE, "
           f"end_date, FIRESTORE_ID, notes, active FROM ({sql})")
    assert_same_bag(got, con, sql)


def test_export_csv(spark, location, tmp_path):
    target = str(tmp_path / "export.csv")
    written = jobs.export_beneficiaries(jobs._docs(spark, location), target)
    rows = read_csv(target)
    assert rows[0] == ["name", "gender", "payer_code", "id"]
    con = duck(location)
    want = con.sql(_latest(plan.EXPORT_ROWS_SQL.replace("FROM latest WHERE", ", doc_id FROM latest WHERE"))
                   + " ORDER BY doc_id").fetchall()
    assert [tuple(r) for r in rows[1:]] == [tuple(r[:4]) for r in want]
    assert written.count() == len(want)
    raw = open(target, "rb").read()
    assert raw.count(b"\r\n") >= len(want) + 1


def test_export_with_key(spark, location, tmp_path):
    target = str(tmp_path / "export_key.csv")
    written = jobs.export_beneficiaries(jobs._docs(spark, location), target,
                                        fields=("FIRESTORE_ID", "name", "id", "DATE_OF_BIRTH"),
                                        zone=jobs.EXPORT_ZONE)
    rows = read_csv(target)
    assert rows[0] == ["FIRESTORE_ID", "name", "id", "DATE_OF_BIRTH"]
    want = duck(location).sql(_latest(plan.EXPORT_WITH_KEY_SQL) + " ORDER BY FIRESTORE_ID").fetchall()
    assert [tuple(r) for r in rows[1:]] == [tuple(r) for r in want]
    assert written.count() == len(want)


def test_capped_export(spark, sf001, tmp_path):
    docs = jobs._docs(spark, sf001)
    latest = jobs.latest_beneficiary_docs(spark, sf001).orderBy("doc_id").collect()
    kept = {r.doc_id for r in plan.export_rows(docs).collect()}
    for page_size, cap in [(500, 600), (500, 0), (500, -1), (700, 1200)]:
        expect, kept_so_far = [], 0
        for start in range(0, len(latest), page_size):
            page = latest[start:start + page_size]
            if start > 0 and not (cap < 0 or kept_so_far < cap):
                break
            rows = [r.doc_id for r in page if r.doc_id in kept]
            expect.extend(rows)
            kept_so_far += len(rows)
        got = plan.capped_pages(docs, page_size, cap).where("_kept").select("doc_id").collect()
        assert sorted(r.doc_id for r in got) == sorted(expect), (page_size, cap)


def test_export_rejects_unordered_fields(spark, sf0001, tmp_path):
    with pytest.raises(ValueError):
        plan.export_rows(jobs._docs(spark, sf0001), {"name", "id"})
