"""Source validation: quarantined rows agree with the counts; an empty table fails the run.

Rows here are made up for the tests.
"""

from __future__ import annotations

import os

import pytest

from tests.builders import fin_row, frame
from vaxpanel import jobs, session


def _write_sources(spark, folder, financing_rows):
    tables = {
        "financing": frame(spark, "financing", financing_rows),
        "population": frame(spark, "population", [{"COUNTRY_FK": "A", "YEAR": 2020, "VALUE": 0.0}]),
        "health_finance": frame(spark, "health_finance", [{"COUNTRY": "A", "YEAR": 2020, "INDCODE": "LP"}]),
        "protection": frame(spark, "protection", [{"NAME": "A", "YEAR": 2020, "BOP": 120.0}]),
        "coverage": frame(spark, "coverage", [{"COUNTRY": "A", "YEAR": 2020, "PERCENTAGE": 101.0,
                                               "TARGETNUMBER": 5.0}]),
    }
    for name, df in tables.items():
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_rules_on_hand_made_rows(spark):
    folder = session.new_run_dir(spark, "validation-test")
    rows = [fin_row("A", 2020, "TEV", -1.0), fin_row("A", 2020, "TEV", -1.0), fin_row("B", 2020, "XYZ", None,
                                                                                          region="AFRICA")]
    _write_sources(spark, folder, rows)
    got = {(r.table_name, r.rule): (r.n_rows, r.n_total) for r in jobs.source_validation(spark, folder).collect()}
    assert got[("financing", "negative_value")] == (2, 3)
    assert got[("financing", "repeated_row")] == (1, 3)
    assert got[("financing", "null_value")] == (1, 3) and got[("financing", "unknown_type")] == (1, 3)
    assert got[("financing", "unmapped_region")] == (1, 3)
    assert got[("population", "zero_value")] == (1, 1) and got[("health_finance", "null_value")] == (1, 1)
    assert got[("protection", "out_of_range")] == (1, 1) and got[("coverage", "over_100")] == (1, 1)


def test_empty_table_fails(spark):
    folder = session.new_run_dir(spark, "validation-empty")
    _write_sources(spark, folder, [])
    with pytest.raises(ValueError, match="financing"):
        jobs.source_validation(spark, folder)
