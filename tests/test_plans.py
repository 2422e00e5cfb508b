"""Plan checks: filters and column pruning reach the scan, no Python in the metric hot paths."""

from __future__ import annotations

from tests.builders import financing
from vaxpanel import jobs
from vaxpanel.plans import financing as fin


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fin_sus_pushes_type_filter_and_prunes(spark, sf001):
    # The facts are read once, for the distinct rows that the metric stores and pairs.
    scan = _plan(fin.share_facts(jobs.Sources(spark, sf001).financing))
    assert "In(TYPE, [GEV,TEV])" in scan.split("PushedFilters")[1].split("\n")[0]
    assert "UPDATED_AT" not in scan.split("ReadSchema")[1].split("\n")[0]
    pairs = _plan(jobs.fin_sus_comparator(spark, sf001))
    assert "FileScan" not in pairs
    assert all("PythonUDF" not in plan and "ArrowEvalPython" not in plan for plan in (scan, pairs))


def test_metric_plans_stay_on_the_jvm(spark, sf001):
    for name in ["vaccine_spent_comparator", "bop_comparator", "usd_comparator", "gghed_gge_comparator",
                 "financing_latest_revision", "weo_macro_panel"]:
        plan = _plan(getattr(jobs, name)(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_fact_windows_are_partitioned(spark, sf001):
    # Windows over financing rows are partitioned by a key: no single-partition exchange feeds them.
    for name in ["bop_comparator", "financing_change_log", "fin_sus_comparator"]:
        plan = _plan(getattr(jobs, name)(spark, sf001))
        assert "SinglePartition" not in plan, name
    # The cross-country fill meets in one place only for its one-row-per-partition carry table.
    plan = _plan(jobs.usd_comparator(spark, sf001))
    assert plan.count("SinglePartition") <= 1


def test_latest_revision_is_an_aggregate(spark, sf001):
    from vaxpanel.plans import revisions
    plan = _plan(revisions.financing_latest_revision(jobs.Sources(spark, sf001).financing))
    assert "Window" not in plan and "Aggregate" in plan


def test_distinct_spending_rows_are_not_grouped_again(spark):
    rows = spark.createDataFrame([], "country_code string, country string, region string, GAVI string, year int, "
                                     "vaccine string, expenditure double, _w long")
    assert "Exchange" not in _plan(fin.share_sides(rows)[0])
