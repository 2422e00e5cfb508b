"""Fetching tables from the paged API, with failures and a stop; all records are made up for the tests."""

from __future__ import annotations

import os

import pytest

from tests import fake_api
from vaxpanel import jobs
from vaxpanel.sources.landed import read_landed
from vaxpanel.sources.paged_api import PagedApiReader, TableYear


def _requests(root):
    with open(f"{root}/requests") as log:
        return log.readlines()


def test_a_stopped_extraction_goes_on_with_unfinished_years(spark, tmp_path):
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    os.mkdir(source)
    for table, year, n in (("REF_POPULATIONS", 2020, 25), ("REF_POPULATIONS", 2021, 12), ("REF_POPULATIONS", 2022, 0)):
        fake_api.write_table(source, table, year, n)
    for api_table, (table, layout) in jobs.API_TABLES.items():  # what is stored before the extraction
        old = spark.createDataFrame([tuple(2022 if c == "YEAR" else None for c in layout.names)], layout)
        jobs.storage.write_loads(old, f"{out}/{table}", "YEAR")

    def extract(run):
        return jobs.extract_tables(spark, out, "tests.fake_api:fetch_until_broken", run, years=[2020, 2021, 2022],
                                   page_size="10", pause="0.001", attempts="3", **{"fetch.root": source})

    open(f"{source}/broken", "w").close()
    with pytest.raises(Exception, match="HTTP 503"):
        extract("first")
    os.rename(f"{source}/broken", f"{source}/mended")
    assert {r.YEAR for r in read_landed(spark, out, "population").select("YEAR").distinct().collect()} == {2020, 2022}
    before = len(_requests(source))
    summary = {(r.table_name, r.year): (r.n_records, r.n_entities, r.n_values, r.total) for r in extract("first").collect()}
    assert summary[("REF_POPULATIONS", 2020)] == (25, 25, 25, sum(range(25)))
    assert summary[("REF_POPULATIONS", 2021)] == (12, 12, 12, sum(range(12)))
    assert summary[("REF_POPULATIONS", 2022)] == (1, 0, 0, None)  # the source has no records, so the old one stays
    assert {line.split()[1] for line in _requests(source)[before:]} == {"2021"}
    before = len(_requests(source))
    extract("first")
    assert len(_requests(source)) == before
    extract("second")
    assert {line.split()[1] for line in _requests(source)[before:]} == {"2020", "2021", "2022"}


def test_each_page_is_passed_on_before_the_next_is_fetched(tmp_path):
    fake_api.write_table(str(tmp_path), "REF_POPULATIONS", 2020, 25)
    reader = PagedApiReader({"tables": "REF_POPULATIONS", "years": "2020", "page_size": "10",
                             "fetch": "tests.fake_api:fetch", "fetch.root": str(tmp_path)})
    batches = list(reader.read(TableYear("REF_POPULATIONS", 2020)))
    assert [b.num_rows for b in batches] == [1, 1, 1, 1]
    assert [b.to_pylist()[0]["skip"] for b in batches] == [0, 10, 20, 25]
