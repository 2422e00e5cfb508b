"""Source readers: paged API data source, prefix reads with drifting types, null-safe joins.

Pages and files here are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from tests import fake_api
from vaxpanel.operators.relational import join_on
from vaxpanel.plans import landing
from vaxpanel.schemas import FINANCING, GNI_CURRENT
from vaxpanel.sources import paged_api
from vaxpanel.sources.landed import read_income_text, read_prefix


def test_paged_source_reads_until_an_empty_page(spark):
    root = tempfile.mkdtemp(prefix="pages-")
    fake_api.write_table(root, "REF_POPULATIONS", 2020, 25_000)
    fake_api.write_table(root, "REF_POPULATIONS", 2021, 0)
    paged_api.register(spark)
    pages = (spark.read.format("paged_api").option("tables", "REF_POPULATIONS").option("years", "2020,2021")
             .option("fetch", "tests.fake_api:fetch").option("fetch.root", root).option("page_size", "10000").load())
    per_year = {r.year: r["count"] for r in pages.groupBy("year").count().collect()}
    assert per_year == {2020: 4, 2021: 1}
    summary = landing.landing_summary(pages).collect()
    assert [(s.year, s.n_records, s.n_pages) for s in summary] == [(2020, 25_000, 3)]


def test_prefix_read_aligns_drifting_files(spark):
    root = tempfile.mkdtemp(prefix="prefix-")
    spark.createDataFrame([("A", 2018, 5)], "COUNTRY string, YEAR int, VALUE_TRANSFORMED long") \
        .write.parquet(os.path.join(root, "MT_AD_IA2030_FINANCING_2018.parquet"))
    spark.createDataFrame([("B", 2019, 2.5, "x")], "COUNTRY string, YEAR int, VALUE_TRANSFORMED double, TYPE string") \
        .write.parquet(os.path.join(root, "MT_AD_IA2030_FINANCING_2019.parquet"))
    df = read_prefix(spark, root, "MT_AD_IA2030", FINANCING)
    got = sorted((r.COUNTRY, r.VALUE_TRANSFORMED, r.TYPE) for r in df.collect())
    assert got == [("A", 5.0, None), ("B", 2.5, "x")]
    with pytest.raises(FileNotFoundError):
        read_prefix(spark, root, "REF_POPULATION", FINANCING)


def test_income_text_goes_by_column_name(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="income-"), "current_gni.csv")
    with open(path, "w") as f:
        f.write("note,year,current_gni_usd,country_code\nx,2020,12.5,AAA\n,2021,,BBB\n")
    df = read_income_text(spark, path, GNI_CURRENT)
    assert df.schema == GNI_CURRENT
    assert sorted(map(tuple, df.collect())) == [("AAA", 2020, 12.5), ("BBB", 2021, None)]


def test_null_safe_join_matches_missing_keys(spark):
    left = spark.createDataFrame([("a", None, 1), ("b", "x", 2)], "k string, j string, lv int")
    right = spark.createDataFrame([("a", None, 10), ("b", "x", 20)], "k string, j string, rv int")
    assert join_on(left, right, ["k", "j"]).count() == 1
    got = sorted((r.k, r.j, r.lv, r.rv) for r in join_on(left, right, ["k", "j"], "left", null_safe=True).collect())
    assert got == [("a", None, 1, 10), ("b", "x", 2, 20)]
