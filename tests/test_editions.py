"""What a new extraction or release changes, worked out by hand; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from tests.builders import fin_row, financing, frame, infants, weo
from vaxpanel.plans import financing as fin
from vaxpanel.plans import landing, macro
from vaxpanel.sources.landed import read_drifting
from vaxpanel.schemas import GNI_CURRENT

T0 = dt.datetime(2025, 1, 1)


def _page(table, records, request=1, year=2020, **other):
    return {"request_id": request, "run_id": "r", "table_name": table, "year": year, "skip": 0, "fetched_at": T0,
            "status": 200, "body": json.dumps({"value": records}), **other}


def test_extraction_impact_compares_sets_of_values(spark):
    def record(name, year, value):
        return {"NAME": name, "YEAR": year, "BOP": value}

    new = [record("same", 2020, 1.0), record("same", 2020, 2.0), record("same", 2020, 1.0), record("fewer", 2020, 1.0),
           record("null", 2020, None), record("new", 2020, 5.0), record(None, 2020, 9.0), record("Same", 2020, 1.0)]
    pages = frame(spark, "api_pages", [
        _page("V_AD_COV_BOP_LONG", new), _page("V_AD_COV_BOP_LONG", [record("failed", 2020, 1.0)], 2, status=503),
        _page("MT_AD_IA2030_FINANCING", [{"COUNTRY": "A", "YEAR": 2020, "TYPE": "TEV", "VALUE_TRANSFORMED": 3.0}], 3),
        _page("AD_COVERAGES", [{"COUNTRY": "A", "YEAR": 2021, "VACCINECODE": "MCV1", "COVERAGE_CATEGORY": "ADMIN",
                                "PERCENTAGE": 90.0, "TARGETNUMBER": 7.0}], 4, 2021)])
    stored = {
        "protection": [record("same", 2020, 2.0), record("same", 2020, 1.0), record("fewer", 2020, 1.0),
                       record("fewer", 2020, 4.0), record("null", 2020, 0.0), record("gone", 2020, 1.0),
                       record("gone", 2021, 1.0)],
        "financing": [fin_row("A", 2020, "TEV", 1.0, updated=T0), fin_row("A", 2020, "TEV", 3.0, updated=T0 + dt.timedelta(1))],
        "coverage": [{"COUNTRY": "A", "YEAR": 2021, "VACCINECODE": "MCV1", "COVERAGE_CATEGORY": "ADMIN",
                      "PERCENTAGE": 90.0, "TARGETNUMBER": 8.0}],
        "population": [], "health_finance": []}
    got = landing.extraction_impact(pages, {name: frame(spark, name, rows) for name, rows in stored.items()})
    assert got.columns == ["table_name", "year", "n_added", "n_changed", "n_same", "n_dropped"]
    assert {tuple(r) for r in got.collect()} == {
        ("V_AD_COV_BOP_LONG", 2020, 2, 2, 1, 1), ("MT_AD_IA2030_FINANCING", 2020, 0, 0, 1, 0), ("AD_COVERAGES", 2021, 0, 1, 0, 0)}


def test_release_revisions_tell_added_withdrawn_and_revised_cells(spark):
    release = weo(spark, [("AAA", "NGDP_D", {2020: "1,100.5", 2021: "7.0", 2022: "n/a", 2023: "5.0"}, "2021"),
                          ("AAA", "NGDP_D", {2020: "1,100.5", 2021: "7.0", 2022: "n/a", 2023: "5.0"}, "2021")])

    def old(year, value, days=0, iso="AAA", table="weo_release"):
        return {"table_name": table, "entity": iso, "item": "NGDP_D", "year": year, "old_value": value,
                "replaced_at": T0 + dt.timedelta(days)}

    log = frame(spark, "replaced_values", [
        old(2020, 1.0), old(2020, 1000.5, 30),  # the later one is the edition before
        old(2021, 7.0, 30), old(2021, 6.0),     # unchanged since then
        old(2022, 4.0), old(2022, None, -1), old(2023, 1.0), old(2023, None, 30),
        old(2024, 2.0, iso="GON"), old(2025, None, iso="GON"), old(2010, 1.0), old(2020, 1.0, 90, table="protection")])
    got = macro.release_revisions(release, log)
    assert got.columns == ["country_code", "subject", "year", "previous", "current", "change", "kind", "is_estimate"]
    assert {tuple(r) for r in got.collect()} == {
        ("AAA", "NGDP_D", 2020, 1000.5, 1100.5, 100.0, "revised", False),
        ("AAA", "NGDP_D", 2022, 4.0, None, None, "withdrawn", True),
        ("AAA", "NGDP_D", 2023, None, 5.0, None, "added", True),
        ("GON", "NGDP_D", 2024, 2.0, None, None, "withdrawn", None)}


def test_spending_stands_beside_every_income_row(spark):
    rows = [fin_row("A", 2020, "TEV", 10.0), fin_row("A", 2020, "TEV", 30.0), fin_row("A", 2021, "TERI", 5.0, gavi="Not Gavi"),
            fin_row("Z", 2020, "TEV", 0.0), fin_row("I", 2020, "TEV", 1.0)]
    gni = frame(spark, "gni_current", [{"country_code": "A", "year": 2020, "current_gni_usd": v} for v in (1.0, 2.0)])
    constant = frame(spark, "gni_constant", [{"country_code": "A", "year": 2021, "constant_gni_2015_usd": 9.0}])
    people = infants(spark, [("A", 2020, 10.0), ("A", 2021, 4.0), ("Z", 2020, 1.0), ("I", 2020, 0.0)])
    got = fin.spend_and_income(financing(spark, rows), people, gni, constant)
    assert got.columns == ["country_code", "country", "region", "GAVI", "year", "TEV", "TERI", "current_gni_usd",
                           "constant_gni_2015_usd"]
    groups = {r.GAVI for r in got.where("country_code = 'A'").collect()}
    assert len(groups) == 2  # both income groups count in both years
    assert sorted((r[0], r.GAVI, *r[4:]) for r in got.where("country_code = 'A'").collect()) == sorted(
        ("A", g, *values) for g in groups for values in (
            (2020, 2.0, None, 1.0, None), (2020, 2.0, None, 2.0, None), (2021, None, 1.25, None, 9.0)))
    assert [r.TEV for r in got.where("country_code = 'I'").collect()] == [float("inf")]
    assert got.where("country_code = 'Z'").count() == 0


def test_files_are_read_by_schema_not_one_by_one(spark, tmp_path):
    for year in range(2000, 2012):
        kind = "long" if year % 2 else "double"
        spark.createDataFrame([("A", year, 1)], "country_code string, year int, v long").selectExpr(
            "country_code", "year", f"cast(v as {kind}) as current_gni_usd").coalesce(1).write.parquet(f"{tmp_path}/{year}")
    df = read_drifting(spark, [f"{tmp_path}/{year}" for year in range(2000, 2012)], GNI_CURRENT)
    assert sorted(map(tuple, df.collect())) == [("A", year, 1.0) for year in range(2000, 2012)]
    assert df._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 2
