"""Spending against income, moves between income groups, the outlook, and what single countries and gaps do to the metrics.

All rows of the hand-worked cases are made up for the tests.
"""

from __future__ import annotations

import math
from collections import defaultdict
from types import SimpleNamespace

import pytest

from tests.builders import fin_row, financing, frame, infants, panel_rows, weo
from vaxpanel import jobs
from vaxpanel.plans import movements, outlook


def test_spending_is_compared_with_countries_of_like_income(spark):
    # Spending is the square root of income, but for D, which spends twice that and shifts the line.
    incomes = {"A": 4.0, "B": 16.0, "C": 64.0, "D": 16.0}
    spends = {"A": 2.0, "B": 4.0, "C": 8.0, "D": 8.0}
    rows = [fin_row(c, 2020, "TEV", v) for c, v in spends.items()] + [fin_row(c, 2021, "TEV", 1.0) for c in "AB"]
    rows += [fin_row("N", 2020, "TEV", 5.0), fin_row("A", 2017, "TEV", 5.0)]
    people = infants(spark, [(c, y, 1.0) for c in "ABCDN" for y in (2017, 2020, 2021)])
    health = frame(spark, "health_finance", [{"COUNTRY": c, "YEAR": y, "INDCODE": "LP", "VALUE": 10.0} for c in "ABCD" for y in (2020, 2021)])
    gni = frame(spark, "gni_current", [{"country_code": c, "year": y, "current_gni_usd": 10 * v} for c, v in incomes.items() for y in (2020, 2021)])
    got = {(r.country_code, r.year): r for r in outlook.spend_against_income(
        financing(spark, rows), people, health, gni, frame(spark, "gni_constant", [])).collect()}
    assert set(got) == {*((c, 2020) for c in "ABCD"), ("A", 2021), ("B", 2021)}
    assert got["A", 2021].ratio is None and got["A", 2021].elasticity is None
    shift = 2 ** 0.25  # the line keeps its slope and rises by a quarter of D's surplus
    assert got["B", 2020].elasticity == pytest.approx(0.5) and got["B", 2020].expected == pytest.approx(4 * shift)
    assert got["D", 2020].ratio == pytest.approx(2 / shift)
    assert math.prod(got[c, 2020].ratio for c in "ABCD") == pytest.approx(1)


def test_money_and_infants_share_a_change_of_spending_per_infant(spark):
    rows = [fin_row("A", 2019, "TEV", 100.0), fin_row("A", 2021, "TEV", 300.0), fin_row("A", 2022, "TEV", 300.0),
            fin_row("A", 2020, "TEV", None), fin_row("A", 2021, "GEV", 7.0), fin_row("B", 2021, "TEV", 5.0), fin_row("B", 2022, "TEV", 5.0)]
    people = infants(spark, [("A", 2019, 10.0), ("A", 2020, 10.0), ("A", 2021, 10.0), ("A", 2022, 15.0), ("A", 2022, 25.0),
                             ("B", 2021, 0.0), ("B", 2022, 5.0)])
    got = {tuple(r)[:3]: tuple(r)[3:] for r in outlook.spend_per_infant_drivers(financing(spark, rows), people).collect()}
    assert set(got) == {("A", 2021, 2019), ("A", 2022, 2021)}
    assert got["A", 2021, 2019] == pytest.approx((30, 20, 20, 0))
    assert got["A", 2022, 2021] == pytest.approx((15, -15, 0, -15))


def test_shares_around_a_change_of_income_group(spark):
    low, middle = "Gavi low income", "non-Gavi middle income"

    def years(code, moved, shares):
        return [row for year, share in shares.items() for row in (
            fin_row(code, year, "TEV", 100.0, gavi=middle if year >= moved else low),
            fin_row(code, year, "GEV", share, gavi=middle if year >= moved else low))]

    rows = years("A", 2020, {2018: 10.0, 2019: 20.0, 2020: 50.0, 2024: 90.0}) + years("B", 2021, {2017: 1.0, 2021: 30.0, 2022: 40.0})
    got = {r.years_after: tuple(r)[3:] for r in outlook.spending_after_income_group_change(financing(spark, rows)).collect()}
    assert got == {-2: (1, 10.0, 1, -10.0), -1: (1, 20.0, 1, 0.0), 0: (2, 40.0, 1, 30.0), 1: (1, 40.0, 0, None)}


def test_budget_outlook_follows_the_spending_index(spark):
    rows = [fin_row(c, 2023, kind, v, region="r", gavi=None, name=n) for c, n, kind, v in (
        ("A", "x", "TEV", 100.0), ("A", "x", "GEV", 50.0), ("B", "x", "TEV", 20.0), ("B", "x", "GEV", 10.0),
        ("C", "c", "TEV", 9.0), ("C", "c", "GEV", None), ("D", "d", "TEV", 9.0), ("D", "d", "GEV", 9.0))]
    base = {"GGX_NGDP": 100.0, "GGXONLB_NGDP": 0.0, "GGXCNL_NGDP": 0.0}
    panel = panel_rows(spark, [(c, y, {**base, "NGDPRPC": v}) for c, y, v in (
        ("A", 2023, 10.0), ("A", 2024, 12.0), ("B", 2023, 10.0), ("C", 2023, 1.0), ("D", 2024, 1.0))])
    got = {(r.level, r.entity, r.year): tuple(r)[3:] for r in outlook.vaccine_budget_outlook(financing(spark, rows), panel).collect()}
    assert got == {(level, entity, year): values for level, entity in (("region", "r"), ("country", "x"))
                   for year, values in ((2023, (60.0, 120.0, 50.0, 2)), (2024, (60.0, 100.0, 60.0, 1)))}


def test_missing_cells_name_the_table_that_lacks_them(spark):
    rows = [fin_row("A", 2018, "TEV", 1.0), fin_row("A", 2019, "TEV", 1.0), fin_row("A", 2020, "TEV", None), fin_row("A", 2020, "DEV", 1.0),
            fin_row("A", 2021, "TEV", 0.0), fin_row("A", 2022, "TEV", 5.0)]
    tables = SimpleNamespace(
        financing=financing(spark, rows), population=infants(spark, [("A", y, 1.0) for y in (2019, 2020, 2021, 2022, 2023)]),
        protection=frame(spark, "protection", [{"NAME": "Name A", "YEAR": y, "BOP": v} for y, v in ((2018, 5.0), (2019, None), (2020, 7.0))]),
        health_finance=frame(spark, "health_finance", []), coverage=frame(spark, "coverage", []),
        weo_release=weo(spark, [("A", "NGDP_D", {2024: "100", 2025: "101"}, "2024")]),
        gni_current=frame(spark, "gni_current", []), gni_constant=frame(spark, "gni_constant", []))
    found = defaultdict(dict)
    for r in movements.missing_cell_reasons(tables).collect():
        found[r.metric][r.year] = r.reason
    assert found["vaccine_spent"] == {2018: "no_source", 2020: "no_value", 2021: "excluded", 2023: "no_financing"}
    assert found["bop"] == {2018: "excluded", 2019: "no_value", 2021: "no_source", 2022: "no_source", 2023: "no_financing"}
    assert found["usd"] == {2024: "no_value", 2025: "no_value", **{y: "no_source" for y in (2023, 2026, 2027, 2028, 2029)}}


def test_means_without_each_country_keep_their_laws(spark, sf0001):
    rows = jobs.metric_country_influence(spark, sf0001).collect()
    assert {r.metric for r in rows} == {"vaccine_spent", "bop", "usd", "gghed_gge", "fin_sus"}
    weights = defaultdict(float)
    for r in rows:
        weights[r.metric, r.level, r.entity, r.year] += r.weight
        if r.value_without is None:
            assert r.weight == 1 and r.value == pytest.approx(r.country_value)
        else:
            assert r.value == pytest.approx(r.weight * r.country_value + (1 - r.weight) * r.value_without)
    assert all(w == pytest.approx(1) for w in weights.values())


def test_every_missing_cell_has_one_reason(spark, sf0001):
    reasons = jobs.missing_cell_reasons(spark, sf0001).collect()
    missing = jobs.published_completeness(spark, sf0001).where("level = 'country'").groupBy("metric").sum("n_missing").collect()
    counts = defaultdict(int)
    for r in reasons:
        counts[r.metric] += 1
    assert counts == {r.metric: r[1] for r in missing if r[1]}
    assert len({(r.metric, r.country, r.year) for r in reasons}) == len(reasons)
