"""Properties: roundings equal their Python and NumPy definitions; results ignore partitioning."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vaxpanel.functions.numeric import round_half_even, round_published
from vaxpanel.operators.comparator import comparator

finite = st.floats(min_value=-1e9, max_value=1e9, allow_nan=False, allow_infinity=False)


@settings(max_examples=5, deadline=None)
@given(st.lists(finite, min_size=1, max_size=200))
def test_roundings_match_definitions(spark, xs):
    # Values on a 3-place grid land on 2-place ties often, the case that matters.
    xs = xs + [round(x, 3) for x in xs]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = df.select("x", round_published("x").alias("p"), round_half_even("x", 3).alias("r")).collect()
    for r in got:
        assert r.p == round(r.x, 2) + 0.0
        assert r.r == float(np.round(r.x, 3))


@settings(max_examples=3, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.sampled_from(["R1", "R2", None]),
                          st.integers(2018, 2025), st.one_of(st.none(), st.integers(0, 10**6))),
                min_size=1, max_size=60))
def test_comparator_ignores_partitioning(spark, rows):
    data = [(c, r, "G", y, None if v is None else v / 1000) for c, r, y, v in rows]
    df = spark.createDataFrame(data, "country string, region string, GAVI string, year int, v double")
    one = sorted(tuple(r) for r in comparator(df.coalesce(1), "v", range(2018, 2024), grid=3).collect())
    many = sorted(tuple(r) for r in comparator(df.repartition(7), "v", range(2018, 2024), grid=3).collect())
    assert one == many


@settings(max_examples=3, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["R1", "R2", "R3"]), st.integers(0, 20)), min_size=1, max_size=120))
def test_rank_within_matches_brute_force(spark, rows):
    from vaxpanel.operators.windows import rank_within
    data = [(g, f"c{i}", float(v)) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "g string, c string, v double")
    got = {r.c: (r.rank, r.n) for r in rank_within(df, ["g"], "v", size_col="n", partitions=5).collect()}
    for g, c, v in data:
        same = [w for h, _, w in data if h == g]
        assert got[c] == (1 + sum(w > v for w in same), len(same))


@settings(max_examples=3, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 9)), min_size=1, max_size=80))
def test_exact_median_matches_numpy(spark, rows):
    from vaxpanel.operators.windows import exact_median
    df = spark.createDataFrame([(k, float(v)) for k, v in rows], "k string, v double")
    got = {r.k: r.m for r in exact_median(df, ["k"], "v", "m").collect()}
    for k in {k for k, _ in rows}:
        assert got[k] == float(np.median([v for kk, v in rows if kk == k]))


@settings(max_examples=3, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "x", "y"]), st.integers(0, 10_000),
                          st.one_of(st.none(), st.integers(0, 5))), min_size=1, max_size=150, unique_by=lambda t: (t[0], t[1])))
def test_sequence_within_spans_partitions(spark, rows):
    from vaxpanel.operators.windows import sequence_within
    df = spark.createDataFrame([(k, t, None if v is None else float(v)) for k, t, v in rows], "k string, t long, v double")
    got = {(r.k, r.t): (r.version, r.previous_value)
           for r in sequence_within(df, ["k"], [F.col("t").asc()], "v", partitions=7).collect()}
    for k in {k for k, _, _ in rows}:
        series = sorted((t, v) for kk, t, v in rows if kk == k)
        for i, (t, v) in enumerate(series):
            prev = series[i - 1][1] if i else None
            assert got[(k, t)] == (i + 1, None if prev is None else float(prev))


def test_means_are_rounded_once_on_their_exact_value(spark):
    rows = [("A", "R", "G", 2020, 0.3749998), ("B", "S", "G", 2020, 0.125), ("C", "S", "H", 2020, 0.1250001)]
    df = spark.createDataFrame(rows, "country string, region string, GAVI string, year int, v double")
    got = {(r.level, r.entity): r.value for r in comparator(df, "v", [2020]).collect()}
    assert got[("region", "R")] == 0.37
    assert got[("country", "B")] == 0.12
    assert got[("region", "S")] == 0.13
