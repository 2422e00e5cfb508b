"""Joins of keys with very many pairs; the rows are made up for the tests."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tests.builders import fin_row, financing
from vaxpanel.operators.relational import ROWS_PER_CELL, join_in_cells, join_on
from vaxpanel.operators.windows import rank_within
from vaxpanel.plans import financing as fin


def test_crowded_key_is_dealt_to_many_tasks(spark):
    m, n = 3 * ROWS_PER_CELL + 5, 2 * ROWS_PER_CELL + 7
    left = spark.createDataFrame([("hot", i) for i in range(m)] + [("cold", 1), ("left", 1), (None, 1)], "k string, a int")
    right = spark.createDataFrame([("hot", i) for i in range(n)] + [("cold", 2), ("cold", 3), (None, 1)], "k string, b int")
    pairs = join_in_cells(left, right, ["k"])
    assert pairs.columns == ["k", "a", "b"]
    assert pairs.count() == m * n + 2 == pairs.distinct().count()
    per_task = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    assert len(per_task) >= 4 and max(per_task) < m * n / 2


def test_few_pairs_and_empty_sides(spark):
    left = spark.createDataFrame([("x", 1), ("x", 2)], "k string, a int")
    assert join_in_cells(left, left.withColumnRenamed("a", "b"), ["k"]).count() == 4
    assert join_in_cells(left, left.where("false").withColumnRenamed("a", "b"), ["k"]).count() == 0


def test_government_share_of_a_hot_country_equals_brute_force(spark):
    rows = [fin_row("HOT", 2020, "TEV", float(i % 400)) for i in range(600)]
    rows += [fin_row("HOT", 2020, "GEV", float(i % 300) if i else None) for i in range(450)]
    rows += [fin_row("B", 2020, "TEV", 8.0), fin_row("B", 2020, "GEV", 2.0), fin_row("B", 2021, "GEV", 2.0)]
    want = Counter((a["COUNTRY"], a["VALUE_TRANSFORMED"], b["VALUE_TRANSFORMED"])
                   for a in rows if a["TYPE"] == "TEV" for b in rows
                   if b["TYPE"] == "GEV" and (a["COUNTRY"], a["YEAR"]) == (b["COUNTRY"], b["YEAR"]))
    detail = fin.government_share_detail(financing(spark, rows))
    got = detail.groupBy("country_code", "expenditure_tev", "expenditure_gev").count().collect()
    assert {tuple(r)[:3]: r["count"] for r in got} == want
    weighted = fin.government_share_pairs(financing(spark, rows)).groupBy("country_code").agg(F.sum("_w")).collect()
    assert {tuple(r) for r in weighted} == {("HOT", 600 * 450), ("B", 1)}


def test_pairs_of_a_hot_country_are_added_up(spark):
    inf = float("inf")
    tev = [float(i % 397 + 1) for i in range(500)] + [None, 0.0, 0.0, inf, -3.0]
    gev = [i * 0.37 for i in range(400)] + [1.11, None, inf, -2.0]
    table = financing(spark, [fin_row("HOT", 2020, "TEV", v) for v in tev] + [fin_row("HOT", 2020, "GEV", v) for v in gev])

    def share(t, g):
        if t is None or g is None or (t == 0 and g == 0) or (abs(t) == inf and abs(g) == inf):
            return None
        return 0 if t == 0 or abs(g) == inf else round(g / t * 1e4)

    pairs = [share(t, g) for t in tev for g in gev]
    known = [p for p in pairs if p is not None]
    rows = fin.government_share_pairs(table).collect()
    assert len(rows) <= 3 * len(set(tev))  # and not one for each of the 160,000 pairs
    assert sum(r["_w"] for r in rows) == len(pairs)
    assert sum(r["_w"] for r in rows if r.share_pct is not None) == len(known)
    assert sum(r["_w"] * round(r.share_pct * 100) for r in rows if r.share_pct is not None) == sum(known)


def test_missing_groups_are_ranked_as_one_group(spark):
    rows = spark.createDataFrame([(None, 1.0), (None, 3.0), ("g", 2.0)], "g string, v double")
    assert {tuple(r) for r in rank_within(rows, ["g"], "v").select("g", "v", "rank").collect()} == {
        (None, 3.0, 1), (None, 1.0, 2), ("g", 2.0, 1)}


def test_missing_keys_match_only_when_asked(spark):
    rows = spark.createDataFrame([(None, 1), ("k", 2)], "k string, v int")
    other = rows.withColumnRenamed("v", "w")
    assert join_on(rows, other, ["k"]).count() == 1 and join_on(rows, other, ["k"], null_safe=True).count() == 2


def test_a_pair_is_divided_in_one_place(spark, capsys):
    """Code generated from a division that is written out again and again is too large to be compiled."""
    rows = [fin_row("B", 2020, "TEV", 8.0), fin_row("B", 2020, "GEV", 2.0)]
    fin.government_share_detail(financing(spark, rows)).explain("extended")
    optimized = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert 1 <= optimized.count("gev#") <= 20


def test_years_outside_the_window_are_not_paired_value_by_value(spark):
    table = financing(spark, [fin_row("HOT", y, t, float(i + 1)) for y in (2016, 2020) for t in ("TEV", "GEV") for i in range(30)])
    rows = fin.government_share_pairs(table, [2020]).groupBy("year").agg(
        F.count("*").alias("n"), F.sum("_w").alias("w"), F.count("share_pct").alias("known")).collect()
    assert {tuple(r) for r in rows} == {(2016, 1, 900, 0), (2020, 900, 900, 900)}
    assert {r.entity for r in fin.fin_sus_comparator(table, [2018]).collect()} == {"Name HOT"}
