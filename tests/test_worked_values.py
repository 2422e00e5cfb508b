"""Results worked out by hand from the definitions, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from tests.builders import T0, fin_row, financing, frame, infants, panel_rows, weo
from vaxpanel.plans import financing as fin
from vaxpanel.plans import macro, quality
from vaxpanel.plans import revisions as rev


def _days(n: int) -> dt.datetime:
    return T0 + dt.timedelta(days=n)


def _set(df) -> set[tuple]:
    return {tuple(tuple(x) if isinstance(x, list) else x for x in row) for row in df.collect()}


def _level(df, level: str) -> dict[tuple, float | None]:
    return {(r.entity, r.year): r.value for r in df.where(f"level = '{level}'").collect()}


# --- revisions ---------------------------------------------------------------------------

def test_latest_revision_ties(spark):
    rows = [fin_row("TIME", 2020, "TEV", 9.0, updated=_days(0)), fin_row("TIME", 2020, "TEV", None, updated=_days(1)),
            fin_row("VALUE", 2020, "TEV", None), fin_row("VALUE", 2020, "TEV", -2.0), fin_row("VALUE", 2020, "TEV", -3.0),
            fin_row("NAME", 2020, "TEV", 1.0, name="b"), fin_row("NAME", 2020, "TEV", 1.0, name="B"),
            fin_row("REGION", 2020, "TEV", 1.0, region=None), fin_row("REGION", 2020, "TEV", 1.0, region="WPRO"),
            fin_row("GROUP", 2020, "TEV", 1.0, gavi="b"), fin_row("GROUP", 2020, "TEV", 1.0, gavi="a"),
            fin_row("GROUP", 2020, "TEV", 1.0, gavi="a")]
    got = {r.COUNTRY: r for r in rev.financing_latest_revision(financing(spark, rows)).collect()}
    assert got["TIME"].VALUE_TRANSFORMED is None and got["TIME"].n_versions == 2
    assert got["VALUE"].VALUE_TRANSFORMED == -2.0 and got["NAME"].NAMEWORKEN == "B"
    assert got["REGION"].WHOREGIONC == "WPRO" and (got["GROUP"].GAVI_INCOME_STATUS, got["GROUP"].n_versions) == ("a", 3)


def test_change_log_ends_with_the_latest_revision(spark):
    rows = [fin_row("A", 2020, "TEV", v, name=n, updated=_days(d)) for v, n, d in
            [(5.0, "x", 1), (5.0, "x", 1), (None, "x", 1), (7.0, "x", 0), (5.0, "a", 1), (5.0, "x", 2)]]
    got = sorted((r.version, r.value, r.previous_value, r.changed) for r in rev.financing_change_log(financing(spark, rows)).collect())
    # Of the rows that share the second moment, the null comes first and the least name last.
    assert got == [(1, 7.0, None, True), (2, None, 7.0, True), (3, 5.0, None, True), (4, 5.0, 5.0, False), (5, 5.0, 5.0, False)]


def test_snapshot_knows_nothing_of_later_rows(spark):
    past, later = dt.datetime(2022, 1, 1), dt.datetime(2022, 1, 1, 0, 0, 1)
    rows = [fin_row("A", 2020, "TEV", 1.0, updated=past), fin_row("A", 2020, "TEV", 2.0, updated=later), fin_row("B", 2020, "TEV", 3.0, updated=later)]
    assert [(r.COUNTRY, r.VALUE_TRANSFORMED, r.n_versions) for r in rev.financing_snapshot_as_of(financing(spark, rows)).collect()] == [("A", 1.0, 1)]


def test_income_group_history_takes_the_most_frequent_label(spark):
    labels = {2018: ["b", "a", "b"], 2019: ["b", None, None], 2021: ["b", "a"], 2022: [None], 2023: ["a"], 2024: ["b"]}
    rows = [fin_row("A", year, "TEV", 1.0, gavi=g) for year, found in labels.items() for g in found]
    # 2021 is a tie that goes to a; the gap of 2020 and the empty 2022 break nothing.
    assert _set(rev.income_group_history(financing(spark, rows))) == {("A", "b", 2018, 2019), ("A", "a", 2021, 2023), ("A", "b", 2024, 2024)}


def test_heavy_hitters_include_ties_for_the_tenth_place(spark):
    rows = []
    for i in range(12):  # countries 0 to 8 have two revised keys, 9 to 11 one
        for year in (2020, 2021) if i < 9 else (2020,):
            rows += [fin_row(f"C{i}", year, "TEV", v) for v in (1.0, None)]
    rows += [fin_row("SAME", 2020, "TEV", 1.0), fin_row("SAME", 2020, "TEV", 1.0), fin_row("C0", 2022, "TEV", 1.0)]
    got = {r.country_code: (r.n_revised_keys, r.n_rows) for r in rev.revision_heavy_hitters(financing(spark, rows)).collect()}
    assert got == {**{f"C{i}": (2, 4 + (i == 0)) for i in range(9)}, **{f"C{i}": (1, 2) for i in (9, 10, 11)}}


def test_yearly_change_skips_years_without_a_value(spark):
    rows = [fin_row("A", 2018, "TEV", 0.0), fin_row("A", 2019, "TEV", 4.0), fin_row("A", 2020, "TEV", None), fin_row("A", 2021, "TEV", 1.0),
            fin_row("A", 2021, "TEV", 5.0, updated=_days(1)), fin_row("A", 2022, "GEV", 9.0)]
    assert _set(rev.year_over_year_spend_change(financing(spark, rows)).select(
        "country_code", "year", "value", "previous_year", "change", "pct_change")) == {
        ("A", 2018, 0.0, None, None, None), ("A", 2019, 4.0, 2018, 4.0, None), ("A", 2021, 5.0, 2019, 1.0, 25.0)}


# --- metrics -----------------------------------------------------------------------------

def test_share_of_sums_counts_complete_country_years(spark):
    rows = [fin_row("A", 2020, "TEV", 100.0, region="r"), fin_row("A", 2020, "GEV", 10.0), fin_row("B", 2020, "TEV", 300.0, region="r"),
            fin_row("B", 2020, "GEV", 150.0), fin_row("C", 2020, "TEV", 999.0, region="r"), fin_row("D", 2020, "TEV", 0.0, region="zero"),
            fin_row("D", 2020, "GEV", 1.0), fin_row("A", 2017, "TEV", 1.0, region="r"), fin_row("A", 2017, "GEV", 1.0)]
    got = rev.fin_sus_ratio_of_sums(financing(spark, rows)).where("level = 'region'")
    assert _set(got.select("entity", "year", "share_pct", "n_countries")) == {("r", 2020, 40.0, 2), ("zero", 2020, None, 1)}


def test_constant_dollar_means_count_every_tuple(spark):
    rows = [fin_row("A", 2020, "TEV", 1.0, name="Aa", region="r", gavi="x"), fin_row("A", 2021, "DEV", 1.0, name="Aa", region="r", gavi="y"),
            fin_row("B", 2020, "TEV", 1.0, name="Bb", region="r", gavi="x"), fin_row("N", 2020, "TEV", 1.0, name="Nn", region="r", gavi="x")]
    indicators = spark.createDataFrame(
        [("A", 2023, 10.0), ("B", 2023, 40.0004), ("B", 2022, 7.0), ("B", 2024, None)],
        "country_code string, year int, GGX_MinusInterestPayments_ConstantUSD_percapita_rebased double")
    got = macro.usd_comparator(financing(spark, rows), indicators)
    assert _level(got, "region") == {("r", 2023): 20.0, ("r", 2024): None}  # A has two income groups: (10 + 10 + 40) / 3
    assert _level(got, "gavi") == {("x", 2023): 25.0, ("y", 2023): 10.0, ("x", 2024): None}
    countries = _level(got, "country")
    assert len(countries) == 3 * 7 and {k: v for k, v in countries.items() if v is not None} == {("Aa", 2023): 10.0, ("Bb", 2023): 40.0}


def test_constant_dollars_of_a_panel(spark):
    year = {"GGX_NGDP": 30.0, "GGXONLB_NGDP": -1.0, "GGXCNL_NGDP": -3.0}  # 2 % of GDP are interest, so 28 % remain
    panel = panel_rows(spark, [("A", 2023, {**year, "NGDPRPC": 500.0, "NGDPPC": 1000.0, "NGDPDPC": 100.0, "NGDP_D": 80.0}),
                               ("A", 2024, {**year, "NGDPRPC": 500.0, "NGDPPC": 2000.0, "NGDPDPC": 500.0, "NGDP_D": 120.0})])
    got = {r.year: r[2] for r in macro.constant_usd_per_capita(panel).collect()}
    # 280 per head at 2023 prices are 420 at those of 2024, and a unit is worth a quarter dollar then.
    assert got == {2023: 105.0, 2024: 140.0}


def test_spending_by_the_dimensions_of_each_year(spark):
    rows = [fin_row("A", 2020, "TEV", 10.0, name="Aa", region="r", gavi="x"), fin_row("A", 2021, "TEV", 30.0, name="Aa", region="r", gavi="y"),
            fin_row("B", 2020, "TEV", 20.0, name="Bb", region="r", gavi="x"), fin_row("B", 2021, "TERI", 0.0, name="Bb", region="r", gavi="x")]
    people = infants(spark, [(c, y, 10.0) for c in "AB" for y in (2020, 2021)])
    got = fin.vaccine_spent_comparator_yearly_dimension(financing(spark, rows), people)
    assert _level(got, "gavi") == {("x", 2020): 1.5, ("y", 2021): 3.0}
    assert _level(got, "region") == {("r", 2020): 1.5, ("r", 2021): 3.0}


def test_each_name_has_one_vote_in_protection_means(spark):
    rows = [fin_row("A", 2020, t, 1.0, name="Aa", region="r") for t in ("TEV", "GEV", "DEV")] + [
        fin_row("B", 2020, t, 1.0, name="Bb", region="r") for t in ("TEV", "GEV")] + [fin_row("C", 2020, "TEV", 1.0, name="Cc", region="r")]
    protection = frame(spark, "protection", [{"NAME": n, "YEAR": 2020, "BOP": v} for n, v in (("Aa", 10.0), ("Aa", 20.0), ("Bb", 45.0), ("Cc", 99.0))])
    facts = financing(spark, rows)
    assert _level(fin.bop_comparator_entity_weighted(facts, protection), "region") == {("r", 2020): 30.0}  # (15 + 45) / 2
    assert _level(fin.bop_comparator(facts, protection), "region") == {("r", 2020): 22.5}  # (3 * 10 + 3 * 20 + 2 * 45) / 8


def test_relaxed_names_match_despite_case_spacing_and_form(spark):
    rows = [fin_row("A", 2020, t, 1.0, name="Côte  Land") for t in ("TEV", "GEV")]
    protection = frame(spark, "protection", [{"NAME": " côte land ", "YEAR": 2020, "BOP": 12.0}])
    got = _level(quality.bop_comparator_relaxed_names(financing(spark, rows), protection), "country")
    assert got[("Côte  Land", 2020)] == 12.0
    assert _level(fin.bop_comparator(financing(spark, rows), protection), "country")[("Côte  Land", 2020)] is None


# --- data quality ------------------------------------------------------------------------

def test_income_panel_flags_repeated_keys(spark):
    current = frame(spark, "gni_current", [{"country_code": c, "year": 2020, "current_gni_usd": v} for c, v in (("A", 1.0), ("B", 2.0), ("B", 2.0))])
    constant = frame(spark, "gni_constant", [{"country_code": c, "year": 2020, "constant_gni_2015_usd": v} for c, v in (("B", 3.0), ("C", None))])
    assert _set(quality.gni_panel(current, constant)) == {
        ("A", 2020, 1.0, None, False), ("B", 2020, None, 3.0, True), ("C", 2020, None, None, False)}


def test_name_code_conflicts(spark):
    rows = [fin_row(c, 2020, "TEV", 1.0, name=n) for c, n in (("A", "x"), ("A", "X"), ("B", "x"), ("C", "c"), ("C", "c"))]
    assert _set(quality.name_code_conflicts(financing(spark, rows))) == {("code", "A", ("X", "x")), ("name", "x", ("A", "B"))}


def test_reasons_for_missing_denominators(spark):
    reasons = {"absent": [], "null": [None, None], "zero": [0.0, None], "duplicate": [5.0, 0.0], "fine": [5.0, None], "late": []}
    rows = [fin_row(c, 2017 if c == "late" else 2020, "TERI", 1.0) for c in reasons] + [fin_row("other", 2020, "GEV", 1.0)]
    people = infants(spark, [(c, 2020, v) for c, values in reasons.items() for v in values])
    assert _set(quality.missing_infant_denominators(financing(spark, rows), people)) == {
        (c, 2020, c) for c in ("absent", "null", "zero", "duplicate")}


def test_zero_dose_children_by_region(spark):
    def covered(code, percent, target):
        return {"COUNTRY": code, "YEAR": 2022, "VACCINECODE": "DTPCV1", "COVERAGE_CATEGORY": "WUENIC", "PERCENTAGE": percent, "TARGETNUMBER": target}

    coverage = frame(spark, "coverage", [covered("A", 90.0, 100.0), covered("A", 70.0, 100.0), covered("B", 50.0, 10.0), covered("C", 0.0, 7.0)])
    rows = [fin_row("A", 2022, t, 1.0, region=r, gavi=None) for t, r in (("TEV", "r"), ("GEV", "r"), ("DEV", "s"))]
    rows += [fin_row("B", 2022, t, 1.0, region=r, gavi=None) for t, r in (("TEV", "s"), ("GEV", "r"))] + [fin_row("C", 2021, "TEV", 1.0)]
    assert _set(quality.zero_dose_by_region(coverage, financing(spark, rows)).select("level", "entity", "total", "n_countries")) == {
        ("region", "r", 25.0, 2)}


def test_gaps_between_known_years_are_interpolated(spark):
    cells = {2012: "10", 2013: "n/a", 2014: "junk", 2015: "16"}
    got = quality.macro_gap_interpolation(macro.cells_long(weo(spark, [("A", "NGDP_D", cells, "n/a"), ("A", "NGDP_D", {2012: "12"}, "n/a")])))
    known = {r.year: (round(r.value, 9), r.filled) for r in got.collect() if r.value is not None}
    assert known == {2012: (11.0, False), 2013: (round(11 + 5 / 3, 9), True), 2014: (round(11 + 10 / 3, 9), True), 2015: (16.0, False)}
    assert got.count() == 19
