"""Why the chart metrics move: corrected inputs, countries that come and go, and what lies ahead."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from types import SimpleNamespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaxpanel.functions.numeric import INF, is_finite, round_half_even
from vaxpanel.plans import macro, publish
from vaxpanel.plans import financing as fin
from vaxpanel.plans.revisions import SNAPSHOT_AS_OF, utc_timestamp
from vaxpanel.schemas import WEO_YEARS
from vaxpanel.session import stored_columns

OUTLOOK_YEAR = 2024


def risk_opportunity(financing: DataFrame, protection: DataFrame, panel: DataFrame, year: int = OUTLOOK_YEAR) -> DataFrame:
    """Each country's breadth of protection beside its government spending index in ``year``.

    One row per code, name, region and income group; a country without a value on one side stays listed.
    """
    rows = fin.protection_rows(financing, protection).where((F.col("n_group") > 1) & (F.col("year") == year))
    known = F.when(F.col("BOP").isNotNull(), F.col("_w"))
    # Sums of thousandths do not depend on the order in which rows meet.
    breadth = rows.groupBy("country").agg(
        (F.sum(known * F.rint(F.col("BOP") * 1000.0)) / F.sum(known) / 1000.0).alias("BOP"))
    outlook = macro.real_spend_index(panel).where(F.col("year") == year).select(
        "country_code", round_half_even("GGX_MinusInterestPayments_LCU_index", 3).alias("LCU"))
    return (rows.select(*fin.DIMS).distinct().join(breadth, "country").join(outlook, "country_code", "left")
            .select(*fin.DIMS, "BOP", "LCU"))


def metric_country_influence(t) -> DataFrame:
    """Every region and income-group mean of the chart metrics given again without each of its countries."""
    def influence(metric: str, rows: DataFrame, measure: str, years: list[int], weight: str | None) -> DataFrame:
        value, w = F.col(measure), (F.col(weight) if weight else F.lit(1)).cast("long")
        levels = F.explode(F.array(F.struct(F.lit("region").alias("level"), F.col("region").alias("entity")),
                                   F.struct(F.lit("gavi").alias("level"), F.col("GAVI").alias("entity")))).alias("l")
        mean = ["level", "entity", "year"]
        known = rows.where(is_finite(value) & F.col("year").isin(years) & F.col("country").isNotNull())
        per_country = (known.select(levels, "country", F.col("year").cast("int"), (value * w).alias("s"), w.alias("n"))
                       .where("l.entity IS NOT NULL").groupBy("l.level", "l.entity", "year", "country")
                       .agg(F.sum("s").alias("s"), F.sum("n").alias("n")))
        total = per_country.groupBy(*mean).agg(F.sum("s").alias("all_s"), F.sum("n").alias("all_n"))
        s, n, all_s, all_n = map(F.col, ("s", "n", "all_s", "all_n"))
        return per_country.join(total, mean).select(
            F.lit(metric).alias("metric"), *mean, "country", n.alias("n_rows"), (n / all_n).alias("weight"), (s / n).alias("country_value"),
            (all_s / all_n).alias("value"), F.when(all_n > n, (all_s - s) / (all_n - n)).alias("value_without"))

    return reduce(DataFrame.unionByName, (influence(metric, rows, measure, years, weight)
                                          for metric, (rows, measure, years, weight, _) in publish.metric_inputs(t).items()))


def missing_cell_reasons(t) -> DataFrame:
    """Why each missing country value of the chart metrics is missing: the first table on the way that lacks it.

    ``no_financing``: the country has no financing row that the metric starts from; ``no_source``: no
    such row meets a row of the metric's other table; ``no_value``: none does with values on both
    sides; ``excluded``: the values are there, but the metric leaves them out.
    """
    indicators = stored_columns(macro.fiscal_indicators(macro.macro_panel(t.weo_release), t.coverage), "indicators")
    by_code, by_name = ["country_code", "year"], ["country", "year"]

    def facts(types: list[str] | None = None) -> DataFrame:
        return fin.facts(t.financing, types).where("country IS NOT NULL").groupBy("country", *by_code).agg(
            F.max(F.col("expenditure").isNotNull()).alias("has_value"))

    def source(rows: DataFrame, value: str, keys: list[str]) -> DataFrame:
        return rows.groupBy(*keys).agg(F.max(F.col(value).isNotNull()).alias("source_value"))

    protection = t.protection.select(F.col("NAME").alias("country"), F.col("YEAR").alias("year"), "BOP")
    health = t.health_finance.where(F.col("INDCODE").isin(fin.HEALTH_INDICATORS)).select(
        F.col("COUNTRY").alias("country_code"), F.col("YEAR").alias("year"), "VALUE")
    usd = source(indicators, "GGX_MinusInterestPayments_ConstantUSD_percapita_rebased", by_code)
    valued = F.lit(True).alias("has_value")
    met = {
        "vaccine_spent": facts(["TEV"]).join(source(fin.surviving_infants(t.population), "infants", by_code), by_code, "left"),
        "fin_sus": facts(["TEV"]).join(source(fin.facts(t.financing, ["GEV"]), "expenditure", by_code), by_code, "left"),
        "gghed_gge": facts(fin.HEALTH_SHARE_TYPES).join(source(health, "VALUE", by_code), by_code, "left"),
        "bop": facts().select(*by_name, valued).distinct().join(source(protection, "BOP", by_name), by_name, "left"),
        "usd": facts().select("country_code", "country", valued).distinct().join(usd, "country_code"),
    }
    found = reduce(DataFrame.unionByName, (
        rows.groupBy(*by_name).agg(F.max(F.col("source_value").isNotNull()).alias("has_source"),
                                   F.max(F.col("has_value") & F.coalesce("source_value", F.lit(False))).alias("has_both"))
        .select(F.lit(metric).alias("metric"), "*") for metric, rows in met.items()))
    missing = publish.metric_comparators(t, indicators).where("level = 'country' AND value IS NULL").select(
        "metric", F.col("entity").alias("country"), "year")
    # Spending in dollars starts from the rows of all years, so a listed country always has some.
    reason = (F.when(F.col("has_source").isNull() & (F.col("metric") != "usd"), "no_financing")
              .when(~F.coalesce("has_source", F.lit(False)), "no_source").when(~F.col("has_both"), "no_value").otherwise("excluded"))
    return missing.join(found, ["metric", *by_name], "left").select("metric", *by_name, reason.alias("reason"))


def composition(rows: DataFrame, measure: str, years: list[int], weight: str | None = None) -> DataFrame:
    """Yearly means of regions and income groups, over all countries and over those with rows in both years."""
    value, w = F.col(measure), F.col(weight) if weight else F.lit(1)
    levels = F.explode(F.array(F.struct(F.lit("region").alias("level"), F.col("region").alias("entity")),
                               F.struct(F.lit("gavi").alias("level"), F.col("GAVI").alias("entity")))).alias("l")
    known = rows.where(is_finite(value) & F.col("year").isin(years) & F.col("country").isNotNull())
    sums = (known.select(levels, "country", "year", (value * w).alias("s"), w.alias("n"))
            .where(F.col("l.entity").isNotNull())
            .groupBy("l.level", "l.entity", "country", "year").agg(F.sum("s").alias("s"), F.sum("n").alias("n")))
    # Every country-year counts once as the current year and once as the year before the next.
    sides = F.explode(F.array(
        F.struct(F.col("year").alias("y"), F.col("s").alias("s1"), F.col("n").alias("n1"),
                 F.lit(None).cast("double").alias("s0"), F.lit(None).cast("long").alias("n0")),
        F.struct((F.col("year") + 1).alias("y"), F.lit(None).cast("double").alias("s1"),
                 F.lit(None).cast("long").alias("n1"), F.col("s").alias("s0"), F.col("n").alias("n0")))).alias("side")
    per_country = sums.select("level", "entity", "country", sides).groupBy(
        "level", "entity", "country", F.col("side.y").cast("int").alias("year")).agg(
        *[F.max(f"side.{c}").alias(c) for c in ("s1", "n1", "s0", "n0")])
    now, before = F.col("n1").isNotNull(), F.col("n0").isNotNull()

    def mean(s: str, n: str, of: Column = F.lit(True)) -> Column:
        return F.sum(F.when(of, F.col(s))) / F.sum(F.when(of, F.col(n)))

    return per_country.groupBy("level", "entity", "year").agg(
        mean("s1", "n1").alias("value"), mean("s0", "n0").alias("previous_value"),
        mean("s1", "n1", now & before).alias("steady_value"), mean("s0", "n0", now & before).alias("steady_previous_value"),
        F.count_if(now & before).alias("n_steady"), F.count_if(now & ~before).alias("n_entered"),
        F.count_if(~now & before).alias("n_left")).where("value IS NOT NULL AND previous_value IS NOT NULL")


def metric_change_composition(t) -> DataFrame:
    """:func:`composition` of the five chart metrics, so that a change of reporters is not read as a trend."""
    out = None
    for metric, (rows, measure, years, weight, _) in publish.metric_inputs(t).items():
        part = composition(rows, measure, years, weight).select(F.lit(metric).alias("metric"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def former_values(replaced: DataFrame, table: str, as_of: dt.datetime) -> DataFrame:
    """What rows of ``table`` held at ``as_of``: (entity, item, year, ``former.old_value``)."""
    later = replaced.where((F.col("table_name") == table) & (F.col("replaced_at") > utc_timestamp(as_of))
                           & F.col("year").isNotNull())
    return later.groupBy("entity", "item", "year").agg(F.min(F.struct("replaced_at", "old_value")).alias("former"))


def _restore(df: DataFrame, former: DataFrame, entity: str, item: Column, value: str) -> DataFrame:
    old = former.select(F.col("entity").alias("_entity"), F.col("item").alias("_item"), F.col("year").alias("_year"), "former")
    joined = df.join(old, (F.col(entity) == F.col("_entity")) & (item == F.col("_item")) & (F.col("YEAR") == F.col("_year")), "left")
    restored = F.when(F.col("former").isNotNull(), F.col("former.old_value")).otherwise(F.col(value))
    return joined.withColumn(value, restored).select(*df.columns)


def _restore_release(release: DataFrame, former: DataFrame) -> DataFrame:
    cells = former.groupBy(F.col("entity").alias("_entity"), F.col("item").alias("_item")).agg(
        F.map_from_entries(F.collect_list(F.struct("year", "former.old_value"))).alias("_old"))
    joined = release.join(cells, (F.col("iso") == F.col("_entity")) & (F.col("weo_subject_code") == F.col("_item")), "left")
    return joined.withColumns({
        f"y{y}": F.when(F.map_contains_key("_old", F.lit(y)), F.col("_old")[y].cast("string")).otherwise(F.col(f"y{y}"))
        for y in WEO_YEARS}).select(*release.columns)


def known_at(t, as_of: dt.datetime) -> SimpleNamespace:
    """The source tables as they stood at ``as_of`` (UTC): later financing rows left out, former values put back."""
    infants = F.when((F.col("POP_SOURCE_FK") == "UNPD2022") & (F.col("GENDER_FK") == "BOTH"), F.col("POP_TYPE_FK"))

    def former(table: str) -> DataFrame:
        return former_values(t.replaced_values, table, as_of)

    return SimpleNamespace(
        financing=t.financing.where(F.col("UPDATED_AT") <= utc_timestamp(as_of)),
        population=_restore(t.population, former("population"), "COUNTRY_FK", infants, "VALUE"),
        health_finance=_restore(t.health_finance, former("health_finance"), "COUNTRY", F.col("INDCODE"), "VALUE"),
        protection=_restore(t.protection, former("protection"), "NAME", F.lit("BOP"), "BOP"),
        weo_release=_restore_release(t.weo_release, former("weo_release")),
        coverage=t.coverage, gni_current=t.gni_current, gni_constant=t.gni_constant)


def metric_revision_impact(t, as_of: dt.datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Cells of the metrics other than the government share, as known at ``as_of`` and now.

    A cell present at only one moment is NULL on the other side.
    """
    def cells(tables, name: str) -> DataFrame:
        others = [metric for metric in publish.METRICS if metric != "fin_sus"]
        return publish.metric_comparators(publish.SharedFinancing(tables), metrics=others).withColumnRenamed("value", name)

    before, after = F.col("before"), F.col("after")
    both_infinite = (F.abs(before) == INF) & (F.abs(after) == INF)
    return cells(known_at(t, as_of), "before").join(cells(t, "after"), ["metric", "level", "entity", "year"], "full").select(
        "metric", "level", "entity", "year", "before", "after",
        F.when(~F.coalesce(both_infinite, F.lit(False)), after - before).alias("change"))
