"""Landing recorded API pages: paging, retries, partial rewrites and resumption.

All pages, codes and runs here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from tests.builders import frame
from vaxpanel import jobs
from vaxpanel.plans import landing
from vaxpanel.sources.landed import read_landed

T0 = dt.datetime(2025, 1, 1, 0, 0, 0)


def _pop_records(n, year, start=0):
    return [{"YEAR": year, "COUNTRY_FK": f"C{start + i:06d}", "POP_SOURCE_FK": "UNPD2022", "GENDER_FK": "BOTH",
             "POP_TYPE_FK": "SURVIVING_INFANT", "VALUE": float(i), "META": {"SOURCE": "t", "REVISION": 1}}
            for i in range(n)]


def _pages(table, year, total, run="r1", page=10_000, t0=T0, start_id=0, fail_first=False):
    rows, rid, skip, k = [], start_id, 0, 0
    while True:
        n = max(0, min(page, total - skip))
        body = json.dumps({"value": _pop_records(n, year, skip)})
        if fail_first and skip == 0:
            rows.append({"request_id": rid, "run_id": run, "table_name": table, "year": year, "skip": skip,
                         "fetched_at": t0 + dt.timedelta(seconds=k), "status": 503, "body": None})
            rid, k = rid + 1, k + 1
        rows.append({"request_id": rid, "run_id": run, "table_name": table, "year": year, "skip": skip,
                     "fetched_at": t0 + dt.timedelta(seconds=k), "status": 200, "body": body})
        rid, k = rid + 1, k + 1
        if n == 0:
            return rows
        skip += page


def test_paging_and_empty_years(spark):
    rows = _pages("REF_POPULATIONS", 2020, 25_000, fail_first=True) + _pages("REF_POPULATIONS", 2021, 0, start_id=100)
    pages = frame(spark, "api_pages", rows)
    summary = {(r.table_name, r.year): r for r in landing.landing_summary(pages).collect()}
    assert set(summary) == {("REF_POPULATIONS", 2020)}
    s = summary[("REF_POPULATIONS", 2020)]
    assert (s.n_records, s.n_pages, s.complete) == (25_000, 3, True)
    audit = {r.year: r for r in landing.extraction_audit(pages).collect()}
    assert (audit[2020].n_requests, audit[2020].n_failed, audit[2020].n_records) == (5, 1, 25_000)
    assert (audit[2021].n_requests, audit[2021].ended, audit[2021].n_records) == (1, True, 0)


def test_latest_refetch_counts_once(spark):
    rows = _pages("REF_POPULATIONS", 2020, 5)
    again = dict(rows[0], request_id=50, fetched_at=T0 + dt.timedelta(minutes=5))
    pages = frame(spark, "api_pages", rows + [again])
    s = landing.landing_summary(pages).collect()[0]
    assert s.n_records == 5 and s.n_pages == 1
    assert landing.extraction_audit(pages).collect()[0].n_refetched == 1


def test_landing_resumes_without_rewriting(spark):
    out = tempfile.mkdtemp(prefix="landing-")
    pages = frame(spark, "api_pages", _pages("REF_POPULATIONS", 2020, 3))
    jobs.land_tables(pages, out)
    table = os.path.join(out, "population")
    before = sorted(os.listdir(table))
    jobs.land_tables(pages, out)
    assert sorted(os.listdir(table)) == before and len(before) == 1


def test_landing_writes_only_changed_years(spark):
    out = tempfile.mkdtemp(prefix="landing-")
    kept, old = _pages("REF_POPULATIONS", 2020, 3), _pages("REF_POPULATIONS", 2021, 4, start_id=10)
    jobs.land_tables(frame(spark, "api_pages", kept + old), out)
    new = _pages("REF_POPULATIONS", 2021, 6, start_id=20)
    jobs.land_tables(frame(spark, "api_pages", kept + new), out)
    table = os.path.join(out, "population")
    first, second = sorted(os.listdir(table))
    years = [sorted(d for d in os.listdir(os.path.join(table, load)) if d.startswith("YEAR=")) for load in (first, second)]
    assert years == [["YEAR=2020", "YEAR=2021"], ["YEAR=2021"]]
    counts = {r.YEAR: r["count"] for r in read_landed(spark, out, "population").groupBy("YEAR").count().collect()}
    assert counts == {2020: 3, 2021: 6}


def _financing_page(value, at):
    rec = {"COUNTRY": "AAA", "YEAR": 2020, "TYPE": "TEV", "VALUE_TRANSFORMED": value}
    return {"request_id": 1, "run_id": "r", "table_name": "MT_AD_IA2030_FINANCING", "year": 2020, "skip": 0,
            "fetched_at": at, "status": 200, "body": json.dumps({"value": [rec]})}


def test_batches_merge_in_turn(spark):
    folder = tempfile.mkdtemp(prefix="batches-")
    frame(spark, "financing", [
        {"COUNTRY": c, "YEAR": 2020, "TYPE": "TEV", "VALUE_TRANSFORMED": 1.0, "UPDATED_AT": T0} for c in ("AAA", "BBB")]
    ).write.parquet(f"{folder}/financing.parquet")
    day = dt.timedelta(days=1)
    # The second batch is older than the first, the third newer: the first counts until the third comes.
    for value, at, want in ((2.0, T0 + 2 * day, 2.0), (3.0, T0 + day, 2.0), (4.0, T0 + 3 * day, 4.0)):
        frame(spark, "api_pages", [_financing_page(value, at)]).write.mode("overwrite").parquet(f"{folder}/api_pages.parquet")
        got = {r.COUNTRY: (r.VALUE_TRANSFORMED, r.source) for r in jobs.financing_merge_api_batch(spark, folder).collect()}
        assert got == {"AAA": (want, "api"), "BBB": (1.0, "table")}


def test_api_record_wins_time_tie(spark):
    fin = frame(spark, "financing", [
        {"COUNTRY": "AAA", "YEAR": 2020, "TYPE": "TEV", "VALUE_TRANSFORMED": 1.0, "UPDATED_AT": T0},
        {"COUNTRY": "BBB", "YEAR": 2020, "TYPE": "TEV", "VALUE_TRANSFORMED": 7.0, "UPDATED_AT": T0}])
    rec = {"COUNTRY": "AAA", "YEAR": 2020, "TYPE": "TEV", "VALUE_TRANSFORMED": 2.0, "META": {"SOURCE": "t"}}
    body = json.dumps({"value": [rec]})
    pages = frame(spark, "api_pages", [
        {"request_id": 1, "run_id": "r", "table_name": "MT_AD_IA2030_FINANCING", "year": 2020, "skip": 0,
         "fetched_at": T0, "status": 200, "body": body}])
    got = {r.COUNTRY: (r.VALUE_TRANSFORMED, r.source) for r in landing.merge_api_batch(fin, pages).collect()}
    assert got == {"AAA": (2.0, "api"), "BBB": (7.0, "table")}
