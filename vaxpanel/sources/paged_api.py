"""A Spark data source that pages through an OData-style API on the executors.

Each (table, year) is one input partition.  The partition's reader asks for
``page_size`` records at offset ``skip`` (0, page_size, ...) until a page comes
back empty, and yields one row per request, in the same layout as the recorded
``api_pages`` table, so landing works the same on live or recorded responses.
Each row is a batch of its own: a page may take megabytes, and thousands of them
would otherwise be gathered before the first one is passed on.
The offset advances by the number of records received, not by the page size
requested, so a server returning short pages loses nothing.  A failed request is
repeated up to ``attempts`` times, after pauses that double from ``pause`` seconds on;
then the read fails, so a table-year that was read is complete.

The HTTP call is supplied by the caller as ``fetch="package.module:function"``,
a function ``fetch(table, year, skip, top, **args) -> (status, body_text)``
importable on the executors; options named ``fetch.<name>`` are passed to it as
``args``.  This keeps credentials and transport out of the library.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import importlib
import json
import time

import pyarrow as pa
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from vaxpanel.schemas import API_PAGES

DEFAULT_PAGE_SIZE = 10_000
#: One request as a row of ``api_pages``.
_REQUEST = pa.schema([("request_id", pa.int64()), ("run_id", pa.string()), ("table_name", pa.string()),
                      ("year", pa.int32()), ("skip", pa.int64()), ("fetched_at", pa.timestamp("us", "UTC")),
                      ("status", pa.int32()), ("body", pa.string())])


class TableYear(InputPartition):
    def __init__(self, table: str, year: int):
        super().__init__((table, year))
        self.table, self.year = table, year


def _load(path: str):
    module, _, name = path.partition(":")
    return getattr(importlib.import_module(module), name)


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.tables = [t.strip() for t in options["tables"].split(",") if t.strip()]
        self.years = [int(y) for y in options["years"].split(",") if y.strip()]
        self.page_size = int(options.get("page_size", DEFAULT_PAGE_SIZE))
        self.fetch = options["fetch"]
        self.fetch_args = {k[len("fetch."):]: v for k, v in options.items() if k.lower().startswith("fetch.")}
        self.run_id = options.get("run_id", "run")
        self.attempts = int(options.get("attempts", 5))
        self.pause = float(options.get("pause", 1))

    def partitions(self):
        return [TableYear(t, y) for t in self.tables for y in self.years]

    def read(self, partition: TableYear):
        fetch = _load(self.fetch)
        skip, request, failures = 0, 0, 0
        # Request ids: a stable hash of (run, table, year) in the high bits, the request number below.
        digest = hashlib.blake2b(f"{self.run_id}|{partition.table}|{partition.year}".encode(), digest_size=5)
        base = int.from_bytes(digest.digest(), "big") << 16
        while True:
            status, body = fetch(partition.table, partition.year, skip, self.page_size, **self.fetch_args)
            row = (base + request, self.run_id, partition.table, partition.year, skip,
                   dt.datetime.now(dt.timezone.utc), status, body)
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _REQUEST, strict=True)], schema=_REQUEST)
            request += 1
            if status != 200 or body is None:
                failures += 1
                if failures == self.attempts:
                    raise RuntimeError(f"{partition.table} {partition.year} skip={skip}: HTTP {status}")
                time.sleep(self.pause * 2 ** (failures - 1))
                continue
            failures = 0
            n = len(json.loads(body).get("value") or [])
            if n == 0:
                return
            skip += n


class PagedApiSource(DataSource):
    """``spark.read.format("paged_api").option("tables", ...).option("years", ...).option("fetch", ...)``."""

    @classmethod
    def name(cls) -> str:
        return "paged_api"

    def schema(self):
        return API_PAGES

    def reader(self, schema):
        return PagedApiReader(self.options)


def register(spark) -> None:
    spark.dataSource.register(PagedApiSource)
