"""Queries without a fixed output: held-out accuracy, stability, recomputation and round trips."""

from __future__ import annotations

import codecs
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from vaxpanel import jobs
from vaxpanel.operators.comparator import comparator
from vaxpanel.sources.landed import read_release_text
from vaxpanel.sources.tables import Sources


def test_imputation_keeps_reported_values(spark, sf001):
    out = jobs.gghed_gge_imputation(spark, sf001)
    reported = out.where(~F.col("imputed"))
    assert reported.where(F.col("GGHED_GGE").isNull()).count() == 0
    assert out.where(F.col("imputed") & F.col("GGHED_GGE").isNull()).count() == 0


def test_peer_clusters_are_stable_and_complete(spark, sf001):
    a = {r.country_code: r.cluster for r in jobs.fiscal_peer_clusters(spark, sf001).collect()}
    b = {r.country_code: r.cluster for r in jobs.fiscal_peer_clusters(spark, sf001).collect()}
    assert a == b and len(set(a.values())) <= 6 and len(a) > 0


def test_financing_ratios_recompute_from_their_columns(spark, sf001):
    rows = jobs.financing_ratios(spark, sf001).collect()
    assert rows
    for r in rows[:500]:
        for name, den in (("D", r.LP), ("F", r.NGDPD), ("G", r.CHE_USD)):
            want = None if not den or r.TE is None else round(r.TE / den, 3)
            got = getattr(r, name)
            assert (got is None and want is None) or abs(got - want) <= 0.0015 * max(1.0, abs(want))


def test_release_text_with_byte_order_mark(spark):
    folder = tempfile.mkdtemp(prefix="weo-")
    header = "\t".join(["weo_country_code", "iso", "weo_subject_code"] + [f"c{i}" for i in range(6)]
                       + [f"y{y}" for y in range(1980, 2030)] + ["estimates_start_after"])
    cells = ["1", "ÅÉÜ", "NGDP_D"] + ["note"] * 6 + ["n/a"] * 40 + ["1,234.5"] + ["--"] * 9 + ["2021"]
    with open(os.path.join(folder, "part-0.tsv"), "wb") as f:
        f.write(codecs.BOM_UTF16_LE + (header + "\n" + "\t".join(cells) + "\n").encode("utf-16-le"))
    with open(os.path.join(folder, "part-1.tsv"), "wb") as f:
        f.write((header + "\n" + "\t".join(["2", "XYZ"] + cells[2:]) + "\n").encode("utf-16-le"))
    df = read_release_text(spark, folder)
    got = sorted((r.iso, r.y2020, r.y2021) for r in df.collect())
    assert got == [("XYZ", "1,234.5", "--"), ("ÅÉÜ", "1,234.5", "--")]


def _rank_ok(sorted_vals, q, p, n):
    """``q`` is a group value whose rank is within 0.01 n of ceil(p n), or lies between the bound values."""
    import math
    target = math.ceil(p * n)
    slack = 0.01 * n
    lo_rank, hi_rank = max(1, math.floor(target - slack)), min(n, math.ceil(target + slack))
    return sorted_vals[lo_rank - 1] - 1e-9 <= q <= sorted_vals[hi_rank - 1] + 1e-9


def test_approx_quartiles_are_within_rank_bounds(spark, sf001):
    from vaxpanel.functions.numeric import is_finite
    from vaxpanel.plans import financing as fin
    src = Sources(spark, sf001)
    d = fin.spend_per_infant_detail(src.financing, src.population)
    r = F.col("expenditure_per_infant")
    d = d.where((F.col("vaccine") == "TEV") & is_finite(r) & F.col("region").isNotNull()
                & F.col("year").between(2018, 2023))
    groups = {}
    for row in d.select("region", "year", "expenditure_per_infant").collect():
        groups.setdefault((row.region, row.year), []).append(row.expenditure_per_infant)
    out = jobs.approx_spend_per_infant_quantiles(spark, sf001).collect()
    assert {(o.region, o.year) for o in out} == set(groups)
    for o in out:
        vals = sorted(groups[(o.region, o.year)])
        assert o.n == len(vals)
        for q, p in ((o.q1, 0.25), (o.median, 0.5), (o.q3, 0.75)):
            assert _rank_ok(vals, q, p, len(vals))


def test_approx_bop_median_within_rank_bounds(spark, sf001):
    from vaxpanel.plans import financing as fin
    src = Sources(spark, sf001)
    rows = fin.protection_rows(src.financing, src.protection).where("n_group > 1 AND GAVI IS NOT NULL")
    per = {}
    for r in rows.where(F.col("year").between(2018, 2023)).collect():
        if r.BOP is not None:
            s, w = per.get((r.country, r.GAVI, r.year), (0.0, 0))
            per[(r.country, r.GAVI, r.year)] = (s + r._w * r.BOP, w + r._w)
    groups = {}
    for (c, g, y), (s, w) in per.items():
        groups.setdefault((g, y), []).append(s / w)
    out = jobs.approx_bop_median_by_income(spark, sf001).collect()
    assert {(o.GAVI, o.year) for o in out} == set(groups)
    for o in out:
        vals = sorted(groups[(o.GAVI, o.year)])
        assert o.n == len(vals) and _rank_ok(vals, o.median, 0.5, len(vals))
