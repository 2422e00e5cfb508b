"""Recorded responses of the paged source API, turned into table rows.

Each request of an extraction run is one row: table, year, offset (``skip``),
HTTP status and the JSON body, whose ``value`` array holds the records.  A
page counts when it succeeded (status 200 with a body); when the same offset
was fetched several times in one run, only the latest successful fetch counts.
Parsing uses a declared schema per table, so key order and extra keys in the
records do not matter, and nested objects are flattened to dotted names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaxpanel.schemas import API_META, API_TABLES

PAGE_KEY = ["run_id", "table_name", "year", "skip"]


def usable(pages: DataFrame):
    return (F.col("status") == 200) & F.col("body").isNotNull()


def page_size(body: str = "body"):
    """Number of records in a page body (NULL for a body without a ``value`` array)."""
    return F.json_array_length(F.get_json_object(F.col(body), "$.value"))


def counted_pages(pages: DataFrame) -> DataFrame:
    """The latest usable fetch of each (run, table, year, offset) with its record count."""
    ok = pages.where(usable(pages))
    latest = ok.groupBy(*PAGE_KEY).agg(
        F.max_by("body", "fetched_at").alias("body"), F.max("fetched_at").alias("fetched_at"))
    return latest.withColumn("n_records", page_size())


def record_schema(api_table: str) -> T.StructType:
    _, layout = API_TABLES[api_table]
    return T.StructType(list(layout.fields) + [T.StructField("META", API_META, True)])


def flatten(df: DataFrame, prefix: str = "") -> DataFrame:
    """Nested struct columns become top-level columns named ``outer.inner``."""
    cols = []
    for f in df.schema.fields:
        name = f"{prefix}{f.name}"
        if isinstance(f.dataType, T.StructType):
            cols += [F.col(f"`{f.name}`.`{c.name}`").alias(f"{name}.{c.name}") for c in f.dataType.fields]
        else:
            cols.append(F.col(f"`{f.name}`").alias(name))
    out = df.select(*cols)
    if any(isinstance(f.dataType, T.StructType) for f in out.schema.fields):
        return flatten(out)
    return out


def records(pages: DataFrame, api_table: str, *, keep: list[str] = ()) -> DataFrame:
    """Records of one API table from its counted pages, flattened.

    ``keep`` carries page columns along, renamed ``page_<name>``.
    """
    body_schema = T.StructType([T.StructField("value", T.ArrayType(record_schema(api_table)), True)])
    mine = pages.where(F.col("table_name") == api_table)
    parsed = mine.select(*[F.col(k).alias(f"page_{k}") for k in keep],
                         F.from_json("body", body_schema).alias("_b"))
    rows = parsed.select(*[f"page_{k}" for k in keep], F.inline(F.col("_b.value")))
    return flatten(rows)
