"""Landing the paged API extracts as per-table, per-year datasets, and auditing the runs."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaxpanel.functions.numeric import is_finite
from vaxpanel.operators.changes import value_set_changes
from vaxpanel.operators.revisions import latest_revision
from vaxpanel.schemas import API_TABLES, FINANCING
from vaxpanel.sources import api_pages as api


def landing_summary(pages: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """Per (table, year) with records: records, non-empty counted pages, and whether a run ended.

    ``counted`` may pass in the already computed counted pages of ``pages``.
    """
    counted = api.counted_pages(pages) if counted is None else counted
    per = counted.groupBy("table_name", "year").agg(
        F.sum("n_records").alias("n_records"),
        F.count(F.when(F.col("n_records") > 0, 1)).alias("n_pages"),
        F.max(F.coalesce(F.col("n_records") == 0, F.lit(False))).alias("complete"))
    return per.where(F.col("n_records") > 0).select(
        "table_name", F.col("year").cast("int"), F.col("n_records").cast("long"), "n_pages", "complete")


def landed_records(pages: DataFrame, api_table: str, counted: DataFrame | None = None) -> DataFrame:
    """Flattened records of one API table, with ``YEAR`` from the record (or its page)."""
    rows = api.records(api.counted_pages(pages) if counted is None else counted, api_table, keep=["year"])
    return rows.withColumn("YEAR", F.coalesce(F.col("YEAR"), F.col("page_year"))).drop("page_year")


def extraction_audit(pages: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """Per run, table and year: requests, failures, re-fetched offsets, records, clean end, times."""
    key = ["run_id", "table_name", "year"]
    ok = api.usable(pages)
    base = pages.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(~ok, 1)).alias("n_failed"),
        F.max(F.when(ok, F.coalesce(api.page_size() == 0, F.lit(False)))).alias("ended"),
        F.min("fetched_at").alias("first_fetch"), F.max("fetched_at").alias("last_fetch"))
    refetched = pages.groupBy(*key, "skip").agg(F.count(F.lit(1)).alias("n")).groupBy(*key).agg(
        F.count(F.when(F.col("n") > 1, 1)).alias("n_refetched"))
    counted = api.counted_pages(pages) if counted is None else counted
    recs = counted.groupBy(*key).agg(F.sum("n_records").alias("n_records"))
    return base.join(refetched, key, "left").join(recs, key, "left").select(
        *key, "n_requests", "n_failed", F.coalesce("n_refetched", F.lit(0)).alias("n_refetched"),
        F.coalesce(F.col("n_records"), F.lit(0)).cast("long").alias("n_records"),
        F.coalesce(F.col("ended"), F.lit(False)).alias("ended"), "first_fetch", "last_fetch")


def stored_summary(stored: Mapping[str, DataFrame]) -> DataFrame:
    """Per table (by its name in the API) and year: records, distinct countries, and count and sum of finite values."""
    def summary(api_table: str, df: DataFrame) -> DataFrame:
        key, values = RECORD_KEYS[API_TABLES[api_table][0]]
        value = F.when(is_finite(values[0]), F.col(values[0]))
        return df.groupBy(F.lit(api_table).alias("table_name"), F.col("YEAR").alias("year")).agg(
            F.count("*").alias("n_records"), F.countDistinct(key[0]).alias("n_entities"),
            F.count(value).alias("n_values"), F.sum(value).alias("total"))

    return reduce(DataFrame.unionByName, (summary(*table) for table in stored.items()))


#: What identifies a record of each table, and the values that a new extraction may change.
RECORD_KEYS = {
    "financing": (["COUNTRY", "YEAR", "TYPE"], ["VALUE_TRANSFORMED"]),
    "population": (["COUNTRY_FK", "YEAR", "POP_SOURCE_FK", "GENDER_FK", "POP_TYPE_FK"], ["VALUE"]),
    "health_finance": (["COUNTRY", "YEAR", "INDCODE"], ["VALUE"]),
    "protection": (["NAME", "YEAR"], ["BOP"]),
    "coverage": (["COUNTRY", "YEAR", "VACCINECODE", "COVERAGE_CATEGORY"], ["PERCENTAGE", "TARGETNUMBER"]),
}


def extraction_impact(pages: DataFrame, stored: Mapping[str, DataFrame]) -> DataFrame:
    """Per API table and record year: how many keys the extracted records would add, change, keep or drop.

    ``stored`` holds the current tables by name; of the financing facts the latest revisions
    count.  Records without a complete key are ignored, and so are years without new records.
    """
    counted = api.counted_pages(pages)
    per_table = []
    for api_table, (table, _) in API_TABLES.items():
        key, values = RECORD_KEYS[table]
        current = latest_revision(stored[table]) if table == "financing" else stored[table]
        changes = value_set_changes(api.records(counted, api_table).dropna(subset=key), current, key, values)

        def count(change: str) -> Column:
            return F.count(F.when(F.col("change") == change, 1)).alias(f"n_{change}")

        per_table.append(changes.groupBy(F.lit(api_table).alias("table_name"), F.col("YEAR").alias("year")).agg(
            *map(count, ("added", "changed", "same", "dropped"))))
    return reduce(DataFrame.unionByName, per_table).where("n_added + n_changed + n_same > 0")


def api_financing_candidates(pages: DataFrame) -> DataFrame:
    """Financing records of the counted API pages, timed by their page's fetch time."""
    rows = api.records(api.counted_pages(pages), "MT_AD_IA2030_FINANCING", keep=["fetched_at"])
    return rows.select(*[F.col(f.name) for f in FINANCING.fields if f.name != "UPDATED_AT"],
                       F.col("page_fetched_at").alias("UPDATED_AT"))


def merge_api_batch(financing: DataFrame, pages: DataFrame) -> DataFrame:
    """Latest value per key over the stored rows and a new API batch; an API record wins a time tie.

    The result may be passed in again with the next batch: its rows keep their ``source``.
    """
    cols = [f.name for f in FINANCING.fields]
    source = F.col("source") if "source" in financing.columns else F.lit("table")
    table = financing.select(*cols, source.alias("source"))
    batch = api_financing_candidates(pages).select(*cols, F.lit("api").alias("source"))
    both = table.unionByName(batch)
    return latest_revision(both, payload=["NAMEWORKEN", "WHOREGIONC", "GAVI_INCOME_STATUS", "VALUE_TRANSFORMED",
                                          "UPDATED_AT", "source"], count_as=None,
                           extra_first=[F.col("source") != "api"])


def api_table_names() -> dict[str, str]:
    """API table name -> landed source table name."""
    return {k: v[0] for k, v in API_TABLES.items()}
