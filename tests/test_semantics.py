"""Hand-worked cases for the semantic traps of the published metrics.

Expected values are worked out by hand from the metric definitions.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.builders import fin_row, financing, frame, infants, panel_rows, weo
from vaxpanel.functions.cells import cell_class, parse_cell
from vaxpanel.functions.numeric import divide, round_half_even, round_published
from vaxpanel.operators.comparator import comparator, comparator_series
from vaxpanel.plans import financing as fin
from vaxpanel.plans import macro


def values(df, col):
    return [r[col] for r in df.collect()]


def test_cell_parsing(spark):
    cells = ["1,234.5", "--", "n/a", "abc", "1d", "", None, "-2.5e3", "NaN", "12,345.678"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(parse_cell("c")).collect()]
    assert got == [1234.5, 0.0, None, None, None, None, None, -2500.0, None, 12345.678]
    classes = [r[0] for r in df.select(cell_class("c")).collect()]
    assert classes == ["number", "zero_token", "missing_token", "junk", "junk", "missing_token",
                       "missing_token", "number", "missing_token", "number"]


def test_estimate_flag(spark):
    w = weo(spark, [("AAA", "NGDP_D", {2022: "1", 2023: "2"}, "2022"), ("BBB", "NGDP_D", {2022: "1"}, "n/a")])
    rows = {(r.country_code, r.year): r.is_estimate for r in macro.cells_long(w).collect()}
    assert rows[("AAA", 2022)] is False and rows[("AAA", 2023)] is True
    assert rows[("BBB", 2022)] is False and rows[("BBB", 2023)] is False


def test_pivot_averages_repeats_and_drops_empty_rows(spark):
    w = weo(spark, [("AAA", "NGDP_D", {2020: "1"}, None), ("AAA", "NGDP_D", {2020: "3"}, None),
                    ("BBB", "NGDP_D", {2020: "n/a"}, None)])
    panel = macro.macro_panel(w)
    rows = [(r.country_code, r.year, r.NGDP_D) for r in panel.collect()]
    assert rows == [("AAA", 2020, 2.0)]


def _real_spend_panel(spark, series):
    # GGX 100, no interest, so real spend per head equals NGDPRPC.
    return panel_rows(spark, [("AAA", y, {"GGX_NGDP": 100.0, "GGXONLB_NGDP": 0.0, "GGXCNL_NGDP": 0.0,
                                          "NGDPRPC": v}) for y, v in series])


def test_index_and_band(spark):
    panel = _real_spend_panel(spark, [(2023, 200.0), (2024, 210.0), (2025, 190.0), (2026, 230.0)])
    idx = macro.real_spend_index(panel).orderBy("year")
    assert [round(v, 9) for v in values(idx, "GGX_MinusInterestPayments_LCU_index")] == [100.0, 105.0, 95.0, 115.0]
    f = financing(spark, [fin_row("AAA", 2023, "TEV", 1.0)])
    ind = idx.withColumn("GGX_MinusInterestPayments_ConstantUSD_percapita_rebased", F.lit(None).cast("double"))
    bands = macro.fiscal_band(f, ind).orderBy("year")
    assert values(bands, "band") == [3, 3, 1, 5]


def test_index_base_is_first_row_even_when_null(spark):
    panel = _real_spend_panel(spark, [(2023, None), (2024, 210.0)])
    assert values(macro.real_spend_index(panel), "GGX_MinusInterestPayments_LCU_index") == [None, None]
    panel = _real_spend_panel(spark, [(2024, 210.0), (2025, 231.0)])
    got = values(macro.real_spend_index(panel).orderBy("year"), "GGX_MinusInterestPayments_LCU_index")
    assert [round(v, 9) for v in got] == [100.0, 110.0]


ROW_2023 = {"GGX_NGDP": 30.0, "GGXONLB_NGDP": -1.0, "GGXCNL_NGDP": -3.0, "NGDPPC": 1000.0, "NGDP_D": 100.0}


def test_constant_usd(spark):
    panel = panel_rows(spark, [("AAA", 2023, ROW_2023),
                               ("AAA", 2024, {"NGDP_D": 110.0, "NGDPPC": 1200.0, "NGDPDPC": 600.0})])
    usd = macro.constant_usd_per_capita(panel).where("year = 2023").collect()[0][2]
    assert usd == pytest.approx(154.0)


def test_anchor_fill_crosses_countries_only_forward(spark):
    panel = panel_rows(spark, [("AAA", 2023, ROW_2023), ("ZZZ", 2023, ROW_2023),
                               ("BBB", 2024, {"NGDP_D": 200.0, "NGDPPC": 1000.0, "NGDPDPC": 100.0})])
    nxt = {r[0]: r[2] for r in macro.constant_usd_per_capita(panel).where("year = 2023").collect()}
    assert nxt["AAA"] == pytest.approx(56.0) and nxt["ZZZ"] is None
    own = {r[0]: r[2] for r in macro.constant_usd_per_capita_in_country(panel).where("year = 2023").collect()}
    assert own["AAA"] is None and own["ZZZ"] is None


def test_anchor_fill_across_many_buckets(spark):
    # Donors only in a few key prefixes; every key takes the next donor in code order.
    import random
    rng = random.Random(5)
    codes = sorted({"".join(rng.choice("ABCDEFG") for _ in range(3)) for _ in range(300)})
    donors = {c: float(i) for i, c in enumerate(codes) if rng.random() < 0.1}
    rows = [(c, 2024, {"NGDP_D": donors.get(c), "NGDPPC": 1.0}) for c in codes]
    panel = panel_rows(spark, rows)
    got = {r.country_code: r.anchor_deflator for r in macro.rebase_deflator(panel).collect()}
    for c in codes:
        later = [donors[d] for d in codes if d >= c and d in donors]
        assert got[c] == (later[0] if later else None)


def test_zero_dose_rounds_half_to_even(spark):
    cov = frame(spark, "coverage", [
        {"COUNTRY": c, "YEAR": 2022, "VACCINECODE": "DTPCV1", "COVERAGE_CATEGORY": "WUENIC", "PERCENTAGE": 75.0,
         "TARGETNUMBER": t} for c, t in (("AAA", 10.0), ("BBB", 14.0))])
    got = {r.country_code: r.zerodose for r in macro.zero_dose(cov).collect()}
    assert got == {"AAA": 2.0, "BBB": 4.0}


def test_published_rounding_uses_exact_binary_value(spark):
    df = spark.createDataFrame([(2.675,), (0.125,), (-0.001,), (float("inf"),), (None,)], "x double")
    assert [r[0] for r in df.select(round_published("x")).collect()] == [2.67, 0.12, 0.0, float("inf"), None]
    for x in [0.0005, 1.0005, 2.5, 1234.5675]:
        got = spark.range(1).select(round_half_even(F.lit(x), 3)).collect()[0][0]
        import numpy as np
        assert got == float(np.round(x, 3))


def test_division_policies(spark):
    df = spark.createDataFrame([(5.0, 0.0), (0.0, 0.0), (-5.0, 0.0), (None, 1.0), (1.0, 4.0)], "a double, b double")
    keep = [r[0] for r in df.select(divide("a", "b", "keep")).collect()]
    assert keep == [math.inf, None, -math.inf, None, 0.25]
    assert [r[0] for r in df.select(divide("a", "b", "zero")).collect()] == [0.0, None, 0.0, None, 0.25]
    assert [r[0] for r in df.select(divide("a", "b", "null")).collect()] == [None, None, None, None, 0.25]


def test_vaccine_spent_filters(spark):
    rows = [fin_row("AAA", 2020, "TEV", 1000.0), fin_row("BBB", 2020, "TEV", 1000.0),
            fin_row("BBB", 2020, "TERI", 0.0), fin_row("CCC", 2020, "TEV", 1000.0)]
    pop = infants(spark, [("AAA", 2020, 100.0), ("BBB", 2020, 100.0), ("CCC", 2020, 0.0)])
    out = fin.vaccine_spent_comparator(financing(spark, rows), pop, years=[2020])
    got = {r.entity: r.value for r in out.where("level = 'country'").collect()}
    assert got == {"Name AAA": 10.0, "Name CCC": math.inf}


def test_vaccine_spent_group_change_counts_twice(spark):
    rows = [fin_row("AAA", 2020, "TEV", 1000.0, gavi="Gavi low income"),
            fin_row("AAA", 2021, "TEV", 1000.0, gavi="High income"),
            fin_row("BBB", 2020, "TEV", 4000.0)]
    pop = infants(spark, [("AAA", 2020, 100.0), ("AAA", 2021, 100.0), ("BBB", 2020, 100.0)])
    out = fin.vaccine_spent_comparator(financing(spark, rows), pop, years=[2020])
    region = [r.value for r in out.where("level = 'region' AND year = 2020").collect()]
    assert region == [20.0]


def test_bop_weighting_and_group_filter(spark):
    rows = ([fin_row("A", 2020, "TEV", 1.0, name="A")] * 3 + [fin_row("B", 2020, "TEV", 1.0, name="B")] * 2
            + [fin_row("C", 2020, "TEV", 1.0, name="C")])
    prot = frame(spark, "protection", [{"NAME": "A", "YEAR": 2020, "BOP": 90.0}, {"NAME": "B", "YEAR": 2020, "BOP": 60.0},
                                       {"NAME": "C", "YEAR": 2020, "BOP": 10.0}])
    out = fin.bop_comparator(financing(spark, rows), prot, years=[2020])
    assert [r.value for r in out.where("level = 'region'").collect()] == [78.0]
    assert sorted(values(out.where("level = 'country'"), "entity")) == ["A", "B"]


def test_health_share_zero_fill(spark):
    rows = [fin_row(c, 2020, "TEV", 10.0, name=c) for c in ("A", "B", "C")]
    hf = frame(spark, "health_finance", [{"COUNTRY": "A", "YEAR": 2020, "INDCODE": "GGHED_GGE", "VALUE": 10.0},
                                         {"COUNTRY": "B", "YEAR": 2020, "INDCODE": "LP", "VALUE": 5.0}])
    out = fin.gghed_gge_comparator(financing(spark, rows), infants(spark, []), hf, years=[2020])
    got = {(r.level, r.entity): r.value for r in out.collect()}
    assert got[("country", "A")] == 10.0 and got[("country", "B")] == 0.0
    assert got[("region", "African Region")] == 5.0
    assert ("country", "C") not in got


def test_government_share_cases(spark):
    pairs = [(20.0, 100.0), (20.001, 100.0), (5.0, 0.0), (0.0, 0.0), (150.0, 100.0)]
    rows = []
    for i, (g, t) in enumerate(pairs):
        rows += [fin_row(f"C{i}", 2020, "TEV", t), fin_row(f"C{i}", 2020, "GEV", g)]
    got = {r.country_code: (r.share_pct, r.band) for r in fin.government_share_detail(financing(spark, rows)).collect()}
    assert got["C0"] == (20.0, 1) and got["C1"] == (20.0, 2) and got["C2"] == (0.0, 1)
    assert got["C3"] == (None, 0) and got["C4"] == (150.0, 5)


def test_government_share_pairs_multiply(spark):
    rows = [fin_row("A", 2020, "TEV", 100.0)] * 2 + [fin_row("A", 2020, "GEV", 10.0), fin_row("A", 2020, "GEV", 30.0)]
    out = fin.fin_sus_comparator(financing(spark, rows), years=[2020])
    assert [r.value for r in out.where("level = 'country'").collect()] == [20.0]
    assert fin.government_share_detail(financing(spark, rows)).count() == 4


def test_comparator_window(spark):
    df = spark.createDataFrame([("X", "R", "G", 2024, 5.0)], "country string, region string, GAVI string, year int, v double")
    rows = comparator(df, "v", list(range(2018, 2024))).collect()
    assert all(r.level == "country" and r.value is None for r in rows) and len(rows) == 6
    series = {(r.level, r.entity): r.series for r in comparator_series(df, "v", list(range(2018, 2024))).collect()}
    assert series[("region", "R")] == {} and series[("gavi", "G")] == {}
    assert series[("country", "X")] == {str(y): None for y in range(2018, 2024)}


def test_division_of_odd_values(spark):
    inf = float("inf")
    pairs = [(1.0, 0.0), (-1.0, 0.0), (0.0, 0.0), (None, 0.0), (1.0, None), (inf, 2.0), (-inf, 2.0), (inf, inf), (3.0, 2.0), (1e308, 1e-10)]
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a double, b double")
    want = {"keep": [inf, -inf, None, None, None, inf, -inf, None, 1.5, inf],
            "null": [None, None, None, None, None, None, None, None, 1.5, None],
            "zero": [0.0, 0.0, None, None, None, 0.0, 0.0, None, 1.5, 0.0]}
    for policy, values in want.items():
        got = rows.select("i", divide("a", "b", policy).alias("q")).orderBy("i").collect()
        assert [r.q for r in got] == values
