"""Hand-worked cases for the jobs that explain how metrics move. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from tests.builders import fin_row, financing, frame, infants, panel_rows, weo
from vaxpanel.plans import macro, movements

AS_OF = dt.datetime(2022, 1, 1)


def test_composition_separates_reporters_from_trend(spark):
    # A and B report in 2020, A and C in 2021: the mean moves from 15 to 31, A alone only from 10 to 12.
    rows = spark.createDataFrame(
        [("A", "R", None, 2020, 10.0), ("B", "R", None, 2020, 20.0), ("A", "R", None, 2021, 12.0), ("C", "R", None, 2021, 50.0),
         ("D", "R", None, 2021, float("inf")), (None, "R", None, 2021, 9.0), ("A", "S", None, 2021, 1.0)],
        "country string, region string, GAVI string, year int, v double")
    got = [tuple(r) for r in movements.composition(rows, "v", [2020, 2021]).collect()]
    assert got == [("region", "R", 2021, 31.0, 15.0, 12.0, 10.0, 1, 1, 1)]


def test_earliest_later_replacement_gives_the_former_value(spark):
    log = frame(spark, "replaced_values", [
        {"table_name": "population", "entity": "AAA", "item": "SURVIVING_INFANT", "year": 2020, "old_value": v, "replaced_at": at}
        for v, at in ((1.0, dt.datetime(2021, 5, 1)), (None, dt.datetime(2022, 5, 1)), (3.0, dt.datetime(2023, 5, 1)))]
        + [{"table_name": "weo_release", "entity": "AAA", "item": "NGDP_D", "year": 2021, "old_value": 7.5,
            "replaced_at": dt.datetime(2023, 1, 1)}])

    class Tables:
        replaced_values = log
        population = infants(spark, [("AAA", 2020, 9.0), ("AAA", 2021, 8.0)])
        weo_release = weo(spark, [("AAA", "NGDP_D", {2020: "1", 2021: "2"}, None)])
        financing = financing(spark, [fin_row("AAA", 2020, "TEV", 1.0, updated=AS_OF),
                                      fin_row("AAA", 2020, "TEV", 2.0, updated=AS_OF + dt.timedelta(seconds=1))])
        health_finance, protection, coverage = (frame(spark, t, []) for t in ("health_finance", "protection", "coverage"))
        gni_current = gni_constant = None

    then = movements.known_at(Tables, AS_OF)
    assert {r.YEAR: r.VALUE for r in then.population.collect()} == {2020: None, 2021: 8.0}
    assert {r.year: r.NGDP_D for r in macro.macro_panel(then.weo_release).collect()} == {2020: 1.0, 2021: 7.5}
    assert [r.VALUE_TRANSFORMED for r in then.financing.collect()] == [1.0]


def test_outlook_keeps_countries_without_a_value(spark):
    fin = financing(spark, [fin_row(c, 2024, "TEV", v) for c in ("AAA", "BBB") for v in (1.0, 2.0)]
                    + [fin_row("CCC", 2024, "TEV", 1.0)])
    cover = frame(spark, "protection", [{"NAME": "Name AAA", "YEAR": 2024, "BOP": 70.0}, {"NAME": "Name AAA", "YEAR": 2024, "BOP": 80.0}])
    spend = {"GGX_NGDP": 100.0, "GGXONLB_NGDP": 0.0, "GGXCNL_NGDP": 0.0}
    panel = panel_rows(spark, [("BBB", 2023, {**spend, "NGDPRPC": 200.0}), ("BBB", 2024, {**spend, "NGDPRPC": 210.0})])
    got = {r.country_code: (r.BOP, r.LCU) for r in movements.risk_opportunity(fin, cover, panel).collect()}
    # CCC has a single row in its year, which the breadth metric leaves out.
    assert got == {"AAA": (75.0, None), "BBB": (None, 105.0)}
