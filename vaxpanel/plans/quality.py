"""Data-quality screens and small analytic views over the source tables.

These jobs watch the inputs of the published metrics: name and code
conflicts, missing denominators, coverage anomalies, rule violations and
approximate monitors that stay cheap on large loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaxpanel.functions.labels import LABEL_MAP
from vaxpanel.functions.names import relaxed_name_udf
from vaxpanel.functions.numeric import is_finite
from vaxpanel.operators.windows import exact_median, rank_within
from vaxpanel.plans import financing as fin
from vaxpanel.plans.macro import zero_dose

QUANTILE_ACCURACY = 10_000
SPEND_YEARS = list(range(2018, 2024))

def with_relaxed_key(df: DataFrame, name_col: str, key_col: str = "_k") -> DataFrame:
    """Attach the relaxed form of ``name_col``, normalising each distinct name once."""
    names = df.select(F.col(name_col).alias("_name")).where(F.col("_name").isNotNull()).distinct()
    keyed = names.select("_name", relaxed_name_udf("_name").alias(key_col))
    return df.join(keyed, df[name_col] == keyed["_name"], "left").drop("_name")


def protection_name_mismatches(protection: DataFrame, financing: DataFrame) -> DataFrame:
    """Protection names matching no financing name exactly, with their relaxed match if any."""
    fin_names = financing.select(F.col("NAMEWORKEN").alias("fname")).where(F.col("fname").isNotNull()).distinct()
    prot = protection.groupBy(F.col("NAME").alias("name")).agg(F.count(F.lit(1)).alias("n_rows"))
    unmatched = prot.join(fin_names, prot["name"] == fin_names["fname"], "left_anti")
    relaxed = (with_relaxed_key(fin_names, "fname").groupBy("_k").agg(F.min("fname").alias("relaxed_match")))
    return (with_relaxed_key(unmatched, "name").join(relaxed, "_k", "left")
            .select("name", "relaxed_match", "n_rows"))


def bop_comparator_relaxed_names(financing: DataFrame, protection: DataFrame) -> DataFrame:
    """BOP comparator joining names after NFC, trimming, space collapsing and case folding."""
    return fin.bop_comparator(financing, protection, name_key=lambda c: relaxed_name_udf(c))


def income_group_changes(financing: DataFrame) -> DataFrame:
    """Countries whose TEV/TERI rows carry more than one income group, with the year it first changed."""
    rows = financing.where(F.col("TYPE").isin("TEV", "TERI") & F.col("COUNTRY").isNotNull()
                           & F.col("GAVI_INCOME_STATUS").isNotNull())
    per_year = rows.groupBy("COUNTRY", "YEAR").agg(
        F.min("GAVI_INCOME_STATUS").alias("lo"), F.max("GAVI_INCOME_STATUS").alias("hi"))
    first = per_year.groupBy("COUNTRY").agg(F.min(F.struct("YEAR", "lo", "hi")).alias("f"))
    groups = rows.groupBy("COUNTRY").agg(F.sort_array(F.collect_set("GAVI_INCOME_STATUS")).alias("groups"))
    changed = (per_year.join(first, "COUNTRY")
               .where((F.col("f.lo") == F.col("f.hi")) & ((F.col("lo") != F.col("f.lo")) | (F.col("hi") != F.col("f.lo"))))
               .groupBy("COUNTRY").agg(F.min("YEAR").alias("first_year_changed")))
    return (groups.where(F.size("groups") > 1).join(changed, "COUNTRY", "left")
            .select(F.col("COUNTRY").alias("country_code"), "groups",
                    F.col("first_year_changed").cast("int")))


def missing_infant_denominators(financing: DataFrame, population: DataFrame,
                                years: list[int] = SPEND_YEARS) -> DataFrame:
    """TEV/TERI country-years without exactly one positive surviving-infant figure, with the reason."""
    keys = (financing.where(F.col("TYPE").isin("TEV", "TERI") & F.col("YEAR").isin(years))
            .select(F.col("COUNTRY").alias("country_code"), F.col("YEAR").alias("year")).distinct())
    v = F.col("infants")
    inf = fin.surviving_infants(population).groupBy("country_code", "year").agg(
        F.count(F.lit(1)).alias("n"), F.count(v).alias("n_value"),
        F.count(F.when(v > 0, 1)).alias("n_pos"), F.count(F.when(v == 0, 1)).alias("n_zero"))
    reason = (F.when(F.col("n").isNull(), "absent").when(F.col("n_value") == 0, "null")
              .when((F.col("n_zero") > 0) & (F.col("n_pos") == 0), "zero")
              .when(F.col("n_value") > 1, "duplicate"))
    return (keys.join(inf, ["country_code", "year"], "left")
            .select("country_code", F.col("year").cast("int"), reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def name_code_conflicts(financing: DataFrame) -> DataFrame:
    """Codes with several names and names with several codes."""
    pairs = financing.where(F.col("COUNTRY").isNotNull() & F.col("NAMEWORKEN").isNotNull()).select(
        "COUNTRY", "NAMEWORKEN").distinct()
    codes = (pairs.groupBy("COUNTRY").agg(F.sort_array(F.collect_list("NAMEWORKEN")).alias("others"))
             .where(F.size("others") > 1).select(F.lit("code").alias("kind"), F.col("COUNTRY").alias("value"), "others"))
    names = (pairs.groupBy("NAMEWORKEN").agg(F.sort_array(F.collect_list("COUNTRY")).alias("others"))
             .where(F.size("others") > 1).select(F.lit("name").alias("kind"), F.col("NAMEWORKEN").alias("value"),
                                                 "others"))
    return codes.unionByName(names)


def gni_panel(gni_current: DataFrame, gni_constant: DataFrame) -> DataFrame:
    """Current and constant GNI per country-year; a key with several rows in a table is a conflict."""
    def side(df, col):
        return df.groupBy("country_code", "year").agg(
            F.when(F.count(F.lit(1)) == 1, F.first(col)).alias(col), (F.count(F.lit(1)) > 1).alias(f"_c_{col}"))
    a = side(gni_current, "current_gni_usd")
    b = side(gni_constant, "constant_gni_2015_usd")
    return a.join(b, ["country_code", "year"], "full").select(
        "country_code", F.col("year").cast("int"), "current_gni_usd", "constant_gni_2015_usd",
        (F.coalesce(F.col("_c_current_gni_usd"), F.lit(False))
         | F.coalesce(F.col("_c_constant_gni_2015_usd"), F.lit(False))).alias("conflict"))


def coverage_estimate_vs_admin(coverage: DataFrame) -> DataFrame:
    """Estimated against administrative coverage per country, year and vaccine."""
    cat = F.col("COVERAGE_CATEGORY")
    out = coverage.groupBy(F.col("COUNTRY").alias("country_code"), F.col("YEAR").alias("year"),
                           F.col("VACCINECODE").alias("vaccine")).agg(
        F.avg(F.when(cat == "WUENIC", F.col("PERCENTAGE"))).alias("wuenic"),
        F.avg(F.when(cat == "ADMIN", F.col("PERCENTAGE"))).alias("admin"))
    return out.where(F.col("wuenic").isNotNull() & F.col("admin").isNotNull()).select(
        "country_code", F.col("year").cast("int"), "vaccine", "wuenic", "admin",
        (F.col("admin") - F.col("wuenic")).alias("gap"), (F.col("admin") > 100).alias("admin_over_100"))


def coverage_outliers(coverage: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Coverage values more than ``threshold`` median absolute deviations from the series median."""
    key = ["COUNTRY", "VACCINECODE", "COVERAGE_CATEGORY"]
    rows = coverage.where(F.col("PERCENTAGE").isNotNull())
    med = exact_median(rows, key, "PERCENTAGE", "med").withColumnRenamed("_n", "n")
    dev = rows.join(med, key).withColumn("_d", F.abs(F.col("PERCENTAGE") - F.col("med")))
    mad = exact_median(dev, key, "_d", "mad").drop("_n")
    out = dev.join(mad, key).where((F.col("n") >= 3) & (F.col("mad") > 0)
                                   & (F.col("_d") > F.lit(threshold) * F.col("mad")))
    return out.select(F.col("COUNTRY").alias("country_code"), F.col("YEAR").cast("int").alias("year"),
                      F.col("VACCINECODE").alias("vaccine"), F.col("COVERAGE_CATEGORY").alias("category"),
                      F.col("PERCENTAGE").alias("percentage"), F.col("med").alias("median"),
                      ((F.col("PERCENTAGE") - F.col("med")) / F.col("mad")).alias("score"))


def _most_frequent(df: DataFrame, key: str, label: str) -> DataFrame:
    counts = df.where(F.col(label).isNotNull()).groupBy(key, label).agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy(key).agg(F.min(F.struct((-F.col("_n")).alias("k"), F.col(label).alias("v"))).alias("_m")) \
        .select(key, F.col("_m.v").alias(label))


def zero_dose_by_region(coverage: DataFrame, financing: DataFrame, year: int = 2022) -> DataFrame:
    """Total zero-dose children per region and income group of the reporting countries."""
    per_code = zero_dose(coverage, year).groupBy("country_code").agg(F.avg("zerodose").alias("zerodose"))
    f = fin.facts(financing).where(F.col("year") == year)
    region = _most_frequent(f, "country_code", "region")
    gavi = _most_frequent(f, "country_code", "GAVI")
    by_region = per_code.join(region, "country_code").select(F.lit("region").alias("level"),
                                                             F.col("region").alias("entity"), "zerodose")
    by_gavi = per_code.join(gavi, "country_code").select(F.lit("gavi").alias("level"),
                                                         F.col("GAVI").alias("entity"), "zerodose")
    return by_region.unionByName(by_gavi).groupBy("level", "entity").agg(
        F.sum("zerodose").alias("total"), F.count(F.lit(1)).alias("n_countries"))


def source_rules() -> dict[str, list[tuple[str, object]]]:
    """Per table, (rule, predicate marking a violating row) in reporting order."""
    v = F.col("VALUE_TRANSFORMED")
    return {
        "financing": [
            ("null_value", v.isNull()),
            ("negative_value", F.coalesce(v < 0, F.lit(False))),
            ("unknown_type", ~F.coalesce(F.col("TYPE").isin(fin.EXPENDITURE_TYPES), F.lit(False))),
            ("unmapped_region", ~F.coalesce(F.col("WHOREGIONC").isin(list(LABEL_MAP)), F.lit(False))),
        ],
        "population": [("null_value", F.col("VALUE").isNull()),
                       ("zero_value", F.coalesce(F.col("VALUE") == 0, F.lit(False)))],
        "health_finance": [("null_value", F.col("VALUE").isNull()),
                           ("negative_value", F.coalesce(F.col("VALUE") < 0, F.lit(False)))],
        "protection": [("null_value", F.col("BOP").isNull()),
                       ("out_of_range", F.coalesce((F.col("BOP") < 0) | (F.col("BOP") > 100), F.lit(False)))],
        "coverage": [("null_value", F.col("PERCENTAGE").isNull() | F.col("TARGETNUMBER").isNull()),
                     ("over_100", F.coalesce(F.col("PERCENTAGE") > 100, F.lit(False)))],
    }


REPEATED_ROW_TABLES = ["financing"]


def repeated_copies(df: DataFrame) -> DataFrame:
    """Every copy after the first of an exactly repeated row."""
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return counted.select(*df.columns, F.explode(F.sequence(F.lit(2), F.col("_n"))).alias("_copy")).drop("_copy")


def source_validation(tables: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Violation counts per (table, rule) with table sizes, and the quarantined rows as JSON text.

    Each table is tagged with the rules its rows break in one projection, so
    the counts and the table size come from one aggregation per table.
    """
    rules = source_rules()
    summaries, quarantines = [], []
    for table, df in tables.items():
        table_rules = rules.get(table, [])
        names = [r for r, _ in table_rules]
        tags = F.filter(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in table_rules]), lambda x: x.isNotNull()) \
            if table_rules else F.array().cast("array<string>")
        tagged = df.select(F.to_json(F.struct(*df.columns)).alias("row"), tags.alias("_rules"))
        counts = tagged.agg(F.count(F.lit(1)).alias("n_total"),
                            *[F.count(F.when(F.array_contains("_rules", r), 1)).alias(r) for r in names])
        per_rule = [F.struct(F.lit(r).alias("rule"), F.col(r).alias("n_rows")) for r in names]
        rows = counts.select(F.lit(table).alias("table_name"), F.explode(F.array(*per_rule)).alias("_r"),
                             "n_total").select("table_name", "_r.rule", "_r.n_rows", "n_total")
        if table in REPEATED_ROW_TABLES:
            copies = repeated_copies(df)
            repeated = copies.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(table).alias("table_name"), F.lit("repeated_row").alias("rule"), "n_rows")
            totals = rows.select("table_name", "n_total").distinct()
            rows = rows.unionByName(repeated.join(totals, "table_name"))
            quarantines.append(copies.select(F.lit(table).alias("table_name"), F.lit("repeated_row").alias("rule"),
                                             F.to_json(F.struct(*df.columns)).alias("row")))
        summaries.append(rows)
        quarantines.append(tagged.select(F.lit(table).alias("table_name"), F.explode("_rules").alias("rule"), "row"))
    summary = summaries[0]
    for x in summaries[1:]:
        summary = summary.unionByName(x)
    quarantine = quarantines[0]
    for x in quarantines[1:]:
        quarantine = quarantine.unionByName(x)
    return summary, quarantine


# --- approximate monitors ---------------------------------------------------------------

def approx_spend_per_infant_quantiles(financing: DataFrame, population: DataFrame,
                                      years: list[int] = SPEND_YEARS) -> DataFrame:
    """Approximate quartiles of TEV per surviving infant per region and year."""
    d = fin.spend_per_infant_detail(financing, population)
    r = F.col("expenditure_per_infant")
    d = d.where((F.col("vaccine") == "TEV") & is_finite(r) & F.col("region").isNotNull() & F.col("year").isin(years))
    q = F.percentile_approx(r, [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return d.groupBy("region", "year").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "region", "year", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


def approx_distinct_reporting_countries(financing: DataFrame) -> DataFrame:
    """Distinct reporting countries per type and year, and the rows of each group.

    The country count is taken from the (type, year, country) combinations
    that carry a value; map-side partial aggregation keeps that exchange at
    the size of the combinations, not of the rows, and the count is exact.
    """
    rows = financing.groupBy("TYPE", "YEAR").agg(F.count(F.lit(1)).alias("n_rows"))
    reporting = (financing.where(F.col("VALUE_TRANSFORMED").isNotNull()).select("TYPE", "YEAR", "COUNTRY").distinct()
                 .groupBy("TYPE", "YEAR").agg(F.count(F.lit(1)).alias("n_countries")))
    return rows.join(reporting, ["TYPE", "YEAR"], "left").select(
        "TYPE", "YEAR", F.coalesce(F.col("n_countries"), F.lit(0)).alias("n_countries"), "n_rows")


def approx_bop_median_by_income(financing: DataFrame, protection: DataFrame, years: list[int] = SPEND_YEARS) -> DataFrame:
    """Approximate median BOP per income group and year, one value per name, income and year."""
    rows = fin.protection_rows(financing, protection).where(F.col("n_group") > 1)
    per = rows.where(F.col("GAVI").isNotNull()).groupBy("country", "GAVI", "year").agg(
        (F.sum(F.when(F.col("BOP").isNotNull(), F.col("_w") * F.col("BOP")))
         / F.sum(F.when(F.col("BOP").isNotNull(), F.col("_w")))).alias("v"))
    per = per.where(F.col("v").isNotNull() & F.col("year").isin(years))
    return per.groupBy("GAVI", "year").agg(F.count(F.lit(1)).alias("n"),
                                           F.percentile_approx("v", 0.5, QUANTILE_ACCURACY).alias("median"))


# --- rankings and trends over published values ---------------------------------------

def spend_rank_within_region(financing: DataFrame, population: DataFrame, gni_current: DataFrame,
                             gni_constant: DataFrame) -> DataFrame:
    """Rank of each country's per-infant spending within its region and year."""
    values = (fin.vaccine_spent_comparator(financing, population, gni_current, gni_constant)
              .where((F.col("level") == "country") & F.col("value").isNotNull())
              .select(F.col("entity").alias("country"), "year", "value"))
    regions = (fin.facts(financing, ["TEV", "TERI"]).where(F.col("country").isNotNull() & F.col("region").isNotNull())
               .select("country", "region").distinct())
    rows = values.join(regions, "country")
    ranked = rank_within(rows, ["region", "year"], "value", rank_col="rank", size_col="n_in_region")
    return ranked.select("region", "year", "country", "value", "rank", "n_in_region")


def government_share_trend(financing: DataFrame) -> DataFrame:
    """Least-squares line of each country's published government share over the years."""
    pts = (fin.fin_sus_comparator(financing).where((F.col("level") == "country") & F.col("value").isNotNull())
           .select(F.col("entity").alias("country"), (F.col("year") - F.lit(2000)).cast("double").alias("x"),
                   F.col("value").alias("y")))
    g = pts.groupBy("country").agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("mx"), F.avg("y").alias("my"),
                                   F.covar_pop("x", "y").alias("cxy"), F.var_pop("x").alias("vx"))
    slope = F.col("cxy") / F.col("vx")
    return g.where(F.col("n") >= 2).select(
        "country", F.col("n").cast("int").alias("n_points"), slope.alias("slope"),
        (F.col("my") - slope * (F.col("mx") + F.lit(2000.0))).alias("intercept"))


def macro_gap_interpolation(cells: DataFrame) -> DataFrame:
    """Straight-line fill of interior gaps of each (country, subject) series."""
    vals = cells.groupBy("country_code", "subject", "year").agg(F.avg("value").alias("value"))
    known = F.when(F.col("value").isNotNull(), F.struct(F.col("year").alias("y"), F.col("value").alias("v")))
    w = Window.partitionBy("country_code", "subject").orderBy("year")
    prev = F.last(known, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    nxt = F.first(known, ignorenulls=True).over(w.rowsBetween(0, Window.unboundedFollowing))
    s = vals.select("*", prev.alias("p"), nxt.alias("q"))
    interp = F.col("p.v") + (F.col("q.v") - F.col("p.v")) * (F.col("year") - F.col("p.y")) / (F.col("q.y") - F.col("p.y"))
    fill = F.col("value").isNull() & F.col("p").isNotNull() & F.col("q").isNotNull()
    return s.select("country_code", "subject", "year",
                    F.when(fill, interp).otherwise(F.col("value")).alias("value"), fill.alias("filled"))


def coverage_trend_breaks(coverage: DataFrame, drop_points: float = 10.0) -> DataFrame:
    """Coverage series whose yearly mean falls by more than ``drop_points`` against the previous reported year.

    Per (country, vaccine, category) and year the mean of the non-null
    percentages is taken (repeats averaged); a break is a year whose mean is
    below the previous reported year's mean by more than ``drop_points``.
    Each series holds a handful of years, so the window per series is small.
    """
    yearly = coverage.where(F.col("PERCENTAGE").isNotNull()).groupBy(
        F.col("COUNTRY").alias("country_code"), F.col("VACCINECODE").alias("vaccine"),
        F.col("COVERAGE_CATEGORY").alias("category"), F.col("YEAR").alias("year")).agg(
        F.avg("PERCENTAGE").alias("percentage"))
    w = Window.partitionBy("country_code", "vaccine", "category").orderBy("year")
    prev = yearly.select("*", F.lag("year").over(w).alias("previous_year"),
                         F.lag("percentage").over(w).alias("previous_percentage"))
    drop = F.col("previous_percentage") - F.col("percentage")
    return prev.where(drop > drop_points).select(
        "country_code", "vaccine", "category", F.col("year").cast("int"), "percentage",
        F.col("previous_year").cast("int"), "previous_percentage", drop.alias("drop"))
