"""Revision history of the financing facts: latest values, snapshots, change log, lateness.

The source re-sends a value with a later ``UPDATED_AT`` when a country revises
it.  These jobs pick the current value per (country, year, type), rebuild the
table as of a past moment, list the history and flag late arrivals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaxpanel.functions.labels import recode
from vaxpanel.operators.revisions import FINANCING_KEY, latest_revision
from vaxpanel.operators.windows import sequence_within
from vaxpanel.plans.financing import fin_sus_comparator

FINANCING_COLUMNS = ["COUNTRY", "NAMEWORKEN", "WHOREGIONC", "GAVI_INCOME_STATUS", "YEAR", "TYPE",
                     "VALUE_TRANSFORMED", "UPDATED_AT"]
SNAPSHOT_AS_OF = dt.datetime(2022, 1, 1, 0, 0, 0)
RATIO_YEARS = list(range(2018, 2024))


def financing_latest_revision(financing: DataFrame) -> DataFrame:
    """One row per (COUNTRY, YEAR, TYPE): the latest revision and the number of versions."""
    return latest_revision(financing)


def utc_timestamp(moment: dt.datetime):
    """A timestamp literal for a wall-clock moment in UTC, whatever the session time zone."""
    return F.make_timestamp(F.lit(moment.year), F.lit(moment.month), F.lit(moment.day), F.lit(moment.hour),
                            F.lit(moment.minute), F.lit(moment.second + moment.microsecond / 1e6).cast("decimal(16,6)"),
                            F.lit("UTC"))


def financing_snapshot_as_of(financing: DataFrame, as_of: dt.datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """The latest-revision view built only from rows that had arrived by ``as_of`` (UTC)."""
    return latest_revision(financing.where(F.col("UPDATED_AT") <= utc_timestamp(as_of)))


def financing_change_log(financing: DataFrame) -> DataFrame:
    """Every distinct version of each value in arrival order, with the value it replaced."""
    rows = financing.select(*FINANCING_COLUMNS).distinct()
    order = [
        F.col("UPDATED_AT").asc(),
        F.col("VALUE_TRANSFORMED").asc_nulls_first(),
        F.col("NAMEWORKEN").desc_nulls_first(),
        F.col("WHOREGIONC").desc_nulls_first(),
        F.col("GAVI_INCOME_STATUS").desc_nulls_first(),
    ]
    seq = sequence_within(rows, FINANCING_KEY, order, "VALUE_TRANSFORMED")
    return seq.select(
        *FINANCING_KEY, "version", "UPDATED_AT", F.col("VALUE_TRANSFORMED").alias("value"), "previous_value",
    ).withColumn("changed", (F.col("version") == 1) | ~F.col("value").eqNullSafe(F.col("previous_value")))


def _year_start_utc(year_col):
    return F.make_timestamp(year_col, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0).cast("decimal(16,6)"),
                            F.lit("UTC"))


def is_late(updated_at: str = "UPDATED_AT", year: str = "YEAR"):
    """Reached the source on or after 1 January of the second year after the reporting year (UTC)."""
    return F.col(updated_at) >= _year_start_utc(F.col(year) + 2)


def financing_late_rows(financing: DataFrame) -> DataFrame:
    """Rows that arrived more than a year after their reporting year, with whole days late."""
    micros = F.unix_micros(F.col("UPDATED_AT")) - F.unix_micros(_year_start_utc(F.col("YEAR") + 1))
    return financing.where(is_late()).select(
        *FINANCING_COLUMNS, F.floor(micros / F.lit(86_400_000_000)).cast("int").alias("days_late"))


def utc_month(ts: str = "UPDATED_AT"):
    """First day of the UTC calendar month of a timestamp."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))
    return F.trunc(day, "month")


def financing_arrivals_by_month(financing: DataFrame) -> DataFrame:
    """Per UTC arrival month and type: rows, late rows, null values and zero values."""
    return financing.groupBy(utc_month().alias("month"), "TYPE").agg(*arrival_counts())


def arrival_counts():
    v = F.col("VALUE_TRANSFORMED")
    return [
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(is_late(), 1)).alias("n_late"),
        F.count(F.when(v.isNull(), 1)).alias("n_null"),
        F.count(F.when(v == 0, 1)).alias("n_zero"),
    ]


def income_group_history(financing: DataFrame) -> DataFrame:
    """Year ranges over which each country's (most frequent) income group held."""
    counts = (financing.where(F.col("GAVI_INCOME_STATUS").isNotNull())
              .groupBy("COUNTRY", "YEAR", "GAVI_INCOME_STATUS").agg(F.count(F.lit(1)).alias("n")))
    label = (counts.groupBy("COUNTRY", "YEAR")
             .agg(F.min(F.struct((-F.col("n")).alias("k"), F.col("GAVI_INCOME_STATUS").alias("label"))).alias("m"))
             .select("COUNTRY", "YEAR", F.col("m.label").alias("label")))
    w = Window.partitionBy("COUNTRY").orderBy("YEAR")
    starts = F.when(F.lag("label").over(w).eqNullSafe(F.col("label")), 0).otherwise(1)
    runs = label.withColumn("_run", F.sum(starts).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy("COUNTRY", "_run", "label").agg(
        F.min("YEAR").alias("from_year"), F.max("YEAR").alias("to_year")
    ).select(F.col("COUNTRY").alias("country_code"), recode("label").alias("gavi"),
             F.col("from_year").cast("int"), F.col("to_year").cast("int"))


def revision_counts(financing: DataFrame) -> DataFrame:
    """Per country: keys with two or more distinct values (NULL counts as a value) and rows."""
    per_key = financing.groupBy("COUNTRY", "YEAR", "TYPE").agg(
        (F.count_distinct("VALUE_TRANSFORMED")
         + F.max(F.when(F.col("VALUE_TRANSFORMED").isNull(), 1).otherwise(0))).alias("n_values"),
        F.count(F.lit(1)).alias("n"))
    return per_key.groupBy(F.col("COUNTRY").alias("country_code")).agg(
        F.count(F.when(F.col("n_values") >= 2, 1)).alias("n_revised_keys"),
        F.sum("n").alias("n_rows"))


def revision_heavy_hitters(financing: DataFrame, top: int = 10) -> DataFrame:
    """Countries whose revised-key count ranks in the top ``top`` (ties with the last included)."""
    counts = revision_counts(financing).where(F.col("n_revised_keys") > 0)
    # A distributed top-k: only ``top`` counts reach the threshold subquery.
    threshold = counts.orderBy(F.col("n_revised_keys").desc()).limit(top).agg(F.min("n_revised_keys"))
    return counts.where(F.col("n_revised_keys") >= threshold.scalar())


def year_over_year_spend_change(financing: DataFrame, vaccine: str = "TEV") -> DataFrame:
    """Change of each country's latest-revision spending against its previous reported year."""
    latest = latest_revision(financing.where(F.col("TYPE") == vaccine), count_as=None)
    rows = latest.where(F.col("VALUE_TRANSFORMED").isNotNull()).select(
        F.col("COUNTRY").alias("country_code"), F.col("YEAR").alias("year"),
        F.col("VALUE_TRANSFORMED").alias("value"))
    w = Window.partitionBy("country_code").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_value = F.lag("value").over(w)
    change = F.col("value") - prev_value
    return rows.select(
        "country_code", "year", "value", prev_year.alias("previous_year"), change.alias("change"),
        F.when(prev_value != 0, F.lit(100.0) * change / prev_value).alias("pct_change"))


def fin_sus_ratio_of_sums(financing: DataFrame, years: list[int] = RATIO_YEARS) -> DataFrame:
    """Government share per region and income group as total GEV over total TEV (latest revisions)."""
    latest = latest_revision(financing.where(F.col("TYPE").isin("TEV", "GEV") & F.col("YEAR").isin(years)),
                             count_as=None)
    tev = latest.where(F.col("TYPE") == "TEV").select(
        "COUNTRY", "YEAR", F.col("VALUE_TRANSFORMED").alias("tev"),
        recode("WHOREGIONC").alias("region"), recode("GAVI_INCOME_STATUS").alias("GAVI"))
    gev = latest.where(F.col("TYPE") == "GEV").select("COUNTRY", "YEAR", F.col("VALUE_TRANSFORMED").alias("gev"))
    pairs = tev.join(gev, ["COUNTRY", "YEAR"]).where(F.col("tev").isNotNull() & F.col("gev").isNotNull())
    levels = F.explode(F.array(F.struct(F.lit("region").alias("level"), F.col("region").alias("entity")),
                               F.struct(F.lit("gavi").alias("level"), F.col("GAVI").alias("entity")))).alias("l")
    rows = pairs.select(levels, "YEAR", "tev", "gev").select("l.level", "l.entity", "YEAR", "tev", "gev")
    return rows.where(F.col("entity").isNotNull()).groupBy("level", "entity", F.col("YEAR").alias("year")).agg(
        F.when(F.sum("tev") != 0, F.lit(100.0) * F.sum("gev") / F.sum("tev")).alias("share_pct"),
        F.count(F.lit(1)).alias("n_countries"))


def fin_sus_revision_impact(financing: DataFrame, as_of: dt.datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """How the published government-share comparator moved since ``as_of`` (UTC).

    ``value_then`` is the comparator over the rows that had arrived by
    ``as_of``, ``value_now`` over all rows; ``change`` is their difference.
    Cells present at only one moment keep NULL on the other side.
    """
    then = fin_sus_comparator(financing.where(F.col("UPDATED_AT") <= utc_timestamp(as_of)))
    now = fin_sus_comparator(financing)
    keys = ["level", "entity", "year"]
    return then.withColumnRenamed("value", "value_then").join(
        now.withColumnRenamed("value", "value_now"), keys, "full").withColumn(
        "change", F.col("value_now") - F.col("value_then"))
