"""Streaming jobs: restart from the checkpoint without losing or double-counting rows.

The financing rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from tests.builders import fin_row, financing
from vaxpanel.plans import financing as fin
from vaxpanel.plans import revisions
from vaxpanel.schemas import FINANCING
from vaxpanel.streaming import financing as streams


def _batches():
    t = dt.datetime(2021, 3, 1)
    day = dt.timedelta(days=40)
    return [
        [fin_row("A", 2020, "TEV", 100.0, updated=t), fin_row("A", 2020, "GEV", 20.0, updated=t),
         fin_row("B", 2019, "TEV", None, updated=t)],
        [fin_row("A", 2020, "TEV", 50.0, updated=t + day), fin_row("B", 2019, "GEV", 5.0, updated=t + day)],
        [fin_row("B", 2019, "TEV", 10.0, updated=t + 30 * day), fin_row("A", 2020, "GEV", 0.0, updated=t + 30 * day),
         fin_row("A", 2020, "GEV", 0.0, updated=t + 30 * day)],
    ]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _stream(spark, folder):
    return spark.readStream.schema(FINANCING).option("maxFilesPerTrigger", 1).parquet(folder)


def test_restart_continues_from_checkpoint(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    folder = os.path.join(root, "in")
    batches = _batches()
    for i, b in enumerate(batches[:2]):
        financing(spark, b).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    src = os.path.join(folder, "*")
    streams.latest_revision_stream(_stream(spark, src), f"{root}/latest", f"{root}/cp_latest")
    streams.arrivals_stream(_stream(spark, src), f"{root}/arrivals", f"{root}/cp_arrivals")
    streams.fin_sus_stream(_stream(spark, src), f"{root}/fin_sus", f"{root}/cp_fin_sus")
    # A stop, then more rows arrive; the restarted queries must pick up only the new file.
    financing(spark, batches[2]).coalesce(1).write.parquet(os.path.join(folder, "part2"))
    streams.latest_revision_stream(_stream(spark, src), f"{root}/latest", f"{root}/cp_latest")
    streams.arrivals_stream(_stream(spark, src), f"{root}/arrivals", f"{root}/cp_arrivals")
    streams.fin_sus_stream(_stream(spark, src), f"{root}/fin_sus", f"{root}/cp_fin_sus")

    everything = financing(spark, [r for b in batches for r in b])
    assert _rows(streams.read_latest_revision(spark, f"{root}/latest")) == _rows(
        revisions.financing_latest_revision(everything))
    assert _rows(streams.read_arrivals(spark, f"{root}/arrivals")) == _rows(
        revisions.financing_arrivals_by_month(everything))
    assert _rows(streams.read_fin_sus(spark, f"{root}/fin_sus")) == _rows(fin.fin_sus_comparator(everything))
    latest = {(r.COUNTRY, r.TYPE): r.n_versions for r in streams.read_latest_revision(spark, f"{root}/latest").collect()}
    assert latest[("A", "GEV")] == 3 and latest[("A", "TEV")] == 2


def test_replayed_batch_is_not_applied_twice(spark):
    from vaxpanel.streaming import sinks
    root = tempfile.mkdtemp(prefix="sink-")
    df = spark.createDataFrame([("k", 1)], "key string, n long")
    sinks.write_batch(df, f"{root}/t", 0)
    sinks.write_batch(spark.createDataFrame([("k", 2)], "key string, n long"), f"{root}/t", 1)
    sinks.write_batch(spark.createDataFrame([("k", 2)], "key string, n long"), f"{root}/t", 1)
    log = sinks.read_log(spark, f"{root}/t", df.schema)
    assert _rows(sinks.newest_rows(log, ["key"]).drop("batch_id")) == [("k", 2)]
    assert log.count() == 2


def test_merged_batches_are_not_listed_again(spark, monkeypatch):
    from vaxpanel.streaming import sinks
    monkeypatch.setattr(sinks, "BATCHES_BETWEEN_MERGES", 3)
    path = os.path.join(tempfile.mkdtemp(prefix="merge-"), "t")

    def write(batch, value):
        rows = spark.createDataFrame([("k", value), (f"only {batch}", value)], "key string, n int")
        sinks.write_batch(rows, path, batch, merge=lambda log: sinks.newest_rows(log, ["key"]))

    for batch in range(8):
        write(batch, batch)
    write(7, 70)  # the last batch again, as after a failure
    current = sinks.newest_rows(sinks.read_log(spark, path, "key string, n int"), ["key"]).drop("batch_id")
    assert _rows(current) == sorted([("k", 70), *((f"only {b}", b) for b in range(7)), ("only 7", 70)], key=repr)
    assert sorted(os.listdir(path)) == ["from=0", "from=3", "from=6"]
    assert sorted(p for p in os.listdir(f"{path}/from=6") if p.startswith("batch")) == ["batch_id=6", "batch_id=7"]
    # A merge that has not finished yet has no mark: readers stay with the folder before it.
    os.makedirs(f"{path}/from=8/merged=x")
    assert _rows(sinks.newest_rows(sinks.read_log(spark, path, "key string, n int"), ["key"]).drop("batch_id")) == _rows(current)


def test_share_of_a_stream_without_pairs_is_empty(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    for i, kind in enumerate(["DEV", "GEV"]):
        financing(spark, [fin_row("A", 2020, kind, 1.0)]).coalesce(1).write.parquet(f"{root}/in/part{i}")
        streams.fin_sus_stream(_stream(spark, f"{root}/in/*"), f"{root}/out", f"{root}/checkpoint")
        result = streams.read_fin_sus(spark, f"{root}/out")
        assert result.columns == ["level", "entity", "year", "value"] and result.count() == 0
    financing(spark, [fin_row("A", 2020, "TEV", 4.0)]).coalesce(1).write.parquet(f"{root}/in/part2")
    streams.fin_sus_stream(_stream(spark, f"{root}/in/*"), f"{root}/out", f"{root}/checkpoint")
    assert ("country", "Name A", 2020, 25.0) in _rows(streams.read_fin_sus(spark, f"{root}/out"))
