"""Vaccine-financing metrics built from the financing facts.

Conventions: ``facts`` renames the financing columns to ``country_code``,
``country`` (English name), ``region``, ``GAVI`` (income group), ``year``,
``vaccine`` (expenditure type) and ``expenditure``.  Repeated and revised
rows are kept wherever the metric definition counts them; to keep hot keys
cheap, identical rows are first collapsed into one row with a weight ``_w``
and the weights multiply through joins instead of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaxpanel.functions.labels import recode_columns
from vaxpanel.functions.numeric import band, divide, round_half_even
from vaxpanel.operators import ratios
from vaxpanel.operators.comparator import comparator, comparator_from_sums, measure_sums
from vaxpanel.operators.relational import crowded_keys, join_in_cells
from vaxpanel.operators.reshape import pivot_mean
from vaxpanel.session import cut_lineage

FIN_SUS_YEARS = list(range(2018, 2024))
VACCINE_SPENT_YEARS = list(range(2018, 2024))
BOP_YEARS = list(range(2018, 2024))
GGHED_GGE_YEARS = list(range(2018, 2022))

EXPENDITURE_TYPES = ["TEV", "TERI", "GEV", "GERI", "DEV", "DERI"]
HEALTH_SHARE_TYPES = ["TERI", "TEV", "GERI", "GEV"]
HEALTH_INDICATORS = ["LP", "NGDPD", "CHE_USD", "PHC_USD", "GGHED_USD", "EXT_USD", "GGHED_GGE"]
DIMS = ["country_code", "country", "region", "GAVI"]


ROW_WEIGHT = "_row_weight"
FINANCING_ROW_COLUMNS = ["COUNTRY", "NAMEWORKEN", "WHOREGIONC", "GAVI_INCOME_STATUS", "YEAR", "TYPE",
                         "VALUE_TRANSFORMED"]


def row_weight(df: DataFrame):
    """How many source rows a row stands for: its ``_row_weight`` column, or 1."""
    return F.col(ROW_WEIGHT) if ROW_WEIGHT in df.columns else F.lit(1).cast("long")


def collapse_financing(financing: DataFrame) -> DataFrame:
    """Financing rows that agree on every column the metrics read, as one row with a weight.

    The metrics never read the update time, so repeats and revisions to the
    same value collapse; the result can stand in for the financing table in
    every metric plan and is much smaller than the raw rows.
    """
    return financing.groupBy(*FINANCING_ROW_COLUMNS).agg(F.sum(row_weight(financing)).alias(ROW_WEIGHT))


def facts(financing: DataFrame, types: list[str] | None = None, *, recoded: bool = True) -> DataFrame:
    """Financing rows with canonical column names, optionally limited to ``types``.

    The row weight (1 for raw rows) travels along as ``_row_weight``.
    """
    df = financing
    if types is not None:
        df = df.where(F.col("TYPE").isin(types))
    df = df.select(
        F.col("COUNTRY").alias("country_code"),
        F.col("NAMEWORKEN").alias("country"),
        F.col("WHOREGIONC").alias("region"),
        F.col("GAVI_INCOME_STATUS").alias("GAVI"),
        F.col("YEAR").alias("year"),
        F.col("TYPE").alias("vaccine"),
        F.col("VALUE_TRANSFORMED").alias("expenditure"),
        row_weight(financing).alias(ROW_WEIGHT),
    )
    return recode_columns(df, ["region", "GAVI"]) if recoded else df


def collapse(df: DataFrame, cols: list[str], weight: str = "_w") -> DataFrame:
    """Identical rows of ``cols`` become one row carrying their count (or summed row weights) in ``weight``."""
    return df.groupBy(*cols).agg(F.sum(row_weight(df)).alias(weight))


def numbered_copies(df: DataFrame, weight: str, at_once: int = 1 << 16) -> DataFrame:
    """Each row as many times as its ``weight`` says, told apart by a number in place of the weight."""
    last = F.col(weight) - 1
    begun = df.withColumn("_first", F.explode(F.sequence(F.lit(0).cast("long"), last, F.lit(at_once).cast("long"))))
    return begun.withColumn(weight, F.explode(F.sequence("_first", F.least(F.col("_first") + at_once - 1, last)))).drop("_first")


def entity_dimension(financing: DataFrame) -> DataFrame:
    """Distinct (code, name, region, income) tuples in published labels with their row counts."""
    return facts(financing).groupBy(*DIMS).agg(F.sum(ROW_WEIGHT).alias("n_rows"))


# --- government share of vaccine spending ----------------------------------------------

def share_pct(tev: str, gev: str) -> Column:
    """The government's share in percent of one TEV and one GEV value."""
    return round_half_even(divide(gev, tev, on_infinity="zero"), 4) * F.lit(100.0)


def share_facts(financing: DataFrame, years: list[int] | None = None) -> DataFrame:
    """Distinct TEV and GEV rows with their weight ``_w``; outside ``years`` they count, but have no value."""
    rows = facts(financing, ["TEV", "GEV"])
    if years is not None:
        rows = rows.withColumn("expenditure", F.when(F.col("year").isin(years), F.col("expenditure")))
    return collapse(rows, [*DIMS, "year", "vaccine", "expenditure"])


def share_sides(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """From :func:`share_facts`: TEV rows with weight ``_wt``, and GEV values per code and year with weight ``_wg``."""
    tev = rows.where(F.col("vaccine") == "TEV").select(*DIMS, "year", F.col("expenditure").alias("tev"), F.col("_w").alias("_wt"))
    gev = (rows.where(F.col("vaccine") == "GEV").groupBy("country_code", "year", F.col("expenditure").alias("gev"))
           .agg(F.sum("_w").alias("_wg")))
    return tev, gev


def government_share_detail(financing: DataFrame) -> DataFrame:
    """Every TEV row paired with every GEV row of its country and year, with share and band."""
    tev, gev = share_sides(cut_lineage(share_facts(financing)))
    pairs = join_in_cells(numbered_copies(tev, "_wt"), numbered_copies(gev, "_wg"), ["country_code", "year"])
    # The band refers to a finished ratio: with the division written out in each comparison, the
    # generated code is too large for the JVM to compile, and a pair takes a hundred times as long.
    return pairs.withColumn("_ratio", divide("gev", "tev", on_infinity="zero")).select(
        "country_code", "country", "region", "GAVI", F.col("year").cast("int"),
        F.col("tev").alias("expenditure_tev"), F.col("gev").alias("expenditure_gev"),
        (round_half_even("_ratio", 4) * F.lit(100.0)).alias("share_pct"),
        band("_ratio", [0.2, 0.4, 0.6, 0.8], [1, 2, 3, 4], above=5, missing=0).alias("band"))


def government_share_pairs(financing: DataFrame, years: list[int] | None = None) -> DataFrame:
    """The shares of all TEV-GEV pairs as :func:`weighted_share_pairs`.

    With ``years``, pairs of other years have no share.  They still tell which countries, regions
    and income groups have rows, which is all that a comparator over ``years`` asks of them.
    """
    return weighted_share_pairs(*share_sides(cut_lineage(share_facts(financing, years))))


def weighted_share_pairs(tev: DataFrame, gev: DataFrame) -> DataFrame:
    """Shares with weights ``_w`` that count and add up like those of all pairs of weighted TEV rows and GEV values.

    A row is one pair of distinct values with the product of their weights.  Only where a
    country-year has very many pairs, those of a TEV row are added up at once (see
    :func:`vaxpanel.operators.ratios.summed_up`), so that no pair becomes a row.
    """
    keys, columns = ["country_code", "year"], [*DIMS, "year", "_w", "share_pct"]

    def single(tev: DataFrame) -> DataFrame:
        return tev.join(gev, keys).withColumns(
            {"_w": F.col("_wt") * F.col("_wg"), "share_pct": share_pct("tev", "gev")}).select(*columns)

    crowded = crowded_keys(tev, gev, keys, ratios.ROWS_PER_BLOCK)
    if crowded.isEmpty():
        return single(tev)
    sums = ratios.summed_up(tev, gev, crowded, keys, [*DIMS, "year"])
    return single(tev.join(crowded, keys, "left_anti")).unionByName(
        sums.withColumn("share_pct", F.col("steps") / 1e4 * 100.0).select(*columns))


def fin_sus_comparator(financing: DataFrame, years: list[int] = FIN_SUS_YEARS) -> DataFrame:
    """Government-funded share of vaccine spending (%), comparator over ``years``."""
    return comparator(government_share_pairs(financing, years), "share_pct", years, weight="_w", grid=3)


def share_sums(pairs: DataFrame) -> DataFrame:
    """Per country-year and dimension tuple, the comparator's partial sums of the share over weighted pairs."""
    sums = measure_sums(pairs, "share_pct", weight="_w", grid=3)
    return sums.groupBy(*DIMS, "year").agg(F.sum("_s").alias("_s"), F.sum("_n").alias("_n"),
                                           F.sum("_r").alias("_r"))


def fin_sus_from_partial_sums(sums: DataFrame, years: list[int] = FIN_SUS_YEARS) -> DataFrame:
    return comparator_from_sums(sums, years, grid=3)


# --- vaccine spending per surviving infant -----------------------------------------------

def surviving_infants(population: DataFrame) -> DataFrame:
    """UNPD2022 / BOTH / SURVIVING_INFANT rows after 2010, repeats kept."""
    return population.where(
        (F.col("POP_SOURCE_FK") == "UNPD2022") & (F.col("GENDER_FK") == "BOTH")
        & (F.col("POP_TYPE_FK") == "SURVIVING_INFANT") & (F.col("YEAR") > 2010)
    ).select(F.col("COUNTRY_FK").alias("country_code"), F.col("YEAR").alias("year"),
             F.col("VALUE").alias("infants"))


def spend_per_infant_detail(financing: DataFrame, population: DataFrame) -> DataFrame:
    """Each TEV/TERI row joined to every infant row of its country-year, with the rounded ratio."""
    f = facts(financing, ["TEV", "TERI"])
    joined = f.join(surviving_infants(population), ["country_code", "year"], "left")
    ratio = round_half_even(divide("expenditure", "infants", on_infinity="keep"), 3)
    return joined.select("country_code", "country", "region", "GAVI", F.col("year").cast("int"), "vaccine",
                         "expenditure", "infants", ratio.alias("expenditure_per_infant"))


def _spend_ratio_rows(financing: DataFrame, population: DataFrame) -> DataFrame:
    """Collapsed TEV/TERI rows with their per-infant ratio and weight ``_w``."""
    f = collapse(facts(financing, ["TEV", "TERI"]), [*DIMS, "year", "vaccine", "expenditure"], "_wf")
    infants = collapse(surviving_infants(population), ["country_code", "year", "infants"], "_wi")
    joined = f.join(infants, ["country_code", "year"], "left")
    ratio = round_half_even(divide("expenditure", "infants", on_infinity="keep"), 3)
    return joined.select(*DIMS, "year", "vaccine", ratio.alias("ratio"),
                         (F.col("_wf") * F.coalesce(F.col("_wi"), F.lit(1))).alias("_w"))


def spend_per_infant_by_name(financing: DataFrame, population: DataFrame) -> DataFrame:
    """Per (name, year): mean TEV and TERI ratios; name-years without any ratio are dropped."""
    rows = _spend_ratio_rows(financing, population)
    return pivot_mean(rows, ["country", "year"], "vaccine", ["TERI", "TEV"], "ratio", weight="_w", grid=3)


def _gni_weights(gni_current: DataFrame | None, gni_constant: DataFrame | None) -> DataFrame | None:
    """Row multiplicity from the GNI extracts: matches in one times matches in the other."""
    parts = []
    for t in (gni_current, gni_constant):
        if t is not None:
            parts.append(t.groupBy(F.col("country_code"), F.col("year")).agg(F.count(F.lit(1)).alias("_g")))
    return parts or None


def vaccine_spent_rows(financing: DataFrame, population: DataFrame, gni_current: DataFrame | None = None,
                       gni_constant: DataFrame | None = None, *, yearly_dimension: bool = False) -> DataFrame:
    """Comparator input of the per-infant metric: (dims, year, TEV, TERI, ``_w``)."""
    by_name = spend_per_infant_by_name(financing, population)
    tuples = facts(financing, ["TEV", "TERI"]).where(F.col("country").isNotNull())
    if yearly_dimension:
        dims = tuples.select(*DIMS, "year").distinct()
        rows = by_name.join(dims, ["country", "year"], "inner")
    else:
        dims = tuples.select(*DIMS).distinct()
        rows = by_name.join(dims, ["country"], "inner")
    rows = rows.where(~F.col("TEV").eqNullSafe(0.0) & ~F.col("TERI").eqNullSafe(0.0))
    rows = rows.withColumn("_w", F.lit(1))
    if not yearly_dimension:
        for i, g in enumerate(_gni_weights(gni_current, gni_constant) or []):
            rows = (rows.join(g, ["country_code", "year"], "left")
                    .withColumn("_w", F.col("_w") * F.coalesce(F.col("_g"), F.lit(1))).drop("_g"))
    return rows


def spend_and_income(financing: DataFrame, population: DataFrame, gni_current: DataFrame,
                     gni_constant: DataFrame) -> DataFrame:
    """Spending per surviving infant of every name-year beside the national income of its country.

    One row for each label tuple that the name has had, and for each combination of income rows.
    """
    rows = vaccine_spent_rows(financing, population)
    for income in (gni_current, gni_constant):
        rows = rows.join(income, ["country_code", "year"], "left")
    return rows.select(*DIMS, F.col("year").cast("int"), "TEV", "TERI", "current_gni_usd", "constant_gni_2015_usd")


def vaccine_spent_comparator(financing: DataFrame, population: DataFrame, gni_current: DataFrame | None = None,
                             gni_constant: DataFrame | None = None,
                             years: list[int] = VACCINE_SPENT_YEARS) -> DataFrame:
    """Vaccine spending (TEV) per surviving infant, comparator over ``years``."""
    rows = vaccine_spent_rows(financing, population, gni_current, gni_constant)
    return comparator(rows, "TEV", years, weight="_w")


def vaccine_spent_comparator_yearly_dimension(financing: DataFrame, population: DataFrame,
                                              years: list[int] = VACCINE_SPENT_YEARS) -> DataFrame:
    """As the per-infant comparator, with region and income taken from the same year's rows."""
    rows = vaccine_spent_rows(financing, population, yearly_dimension=True)
    return comparator(rows, "TEV", years, weight="_w")


# --- breadth of protection ---------------------------------------------------------------

def protection_rows(financing: DataFrame, protection: DataFrame, *, name_key=None) -> DataFrame:
    """Financing rows (all types) joined by exact name and year to protection, with weights.

    Returns (dims, year, BOP, ``_w``, ``n_group``) where ``n_group`` is the
    (name, year) row count after the join.  ``name_key`` optionally maps a name
    column to the join key used on both sides.
    """
    f = collapse(facts(financing), [*DIMS, "year"], "_wf").where(F.col("country").isNotNull())
    p = collapse(protection.select(F.col("NAME").alias("name"), F.col("YEAR").alias("year"),
                                   F.col("BOP")), ["name", "year", "BOP"], "_wp")
    if name_key is None:
        joined = f.join(p.withColumnRenamed("name", "country"), ["country", "year"], "left")
    else:
        f = f.withColumn("_k", name_key(F.col("country")))
        p = p.withColumn("_k", name_key(F.col("name"))).drop("name")
        joined = f.join(p, ["_k", "year"], "left").drop("_k")
    joined = joined.withColumn("_w", F.col("_wf") * F.coalesce(F.col("_wp"), F.lit(1)))
    sizes = Window.partitionBy("country", "year")
    return joined.select(*DIMS, "year", round_half_even("BOP", 3).alias("BOP"), "_w",
                         F.sum("_w").over(sizes).alias("n_group"))


def country_year_group_sizes(financing: DataFrame, protection: DataFrame) -> DataFrame:
    rows = protection_rows(financing, protection)
    return rows.groupBy("country", "year").agg(
        F.sum("_w").cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("BOP").isNotNull(), F.col("_w"))), F.lit(0)).cast("long").alias("n_bop"),
    ).select("country", F.col("year").cast("int"), "n_rows", (F.col("n_rows") > 1).alias("kept"), "n_bop")


def bop_comparator(financing: DataFrame, protection: DataFrame, years: list[int] = BOP_YEARS, *,
                   name_key=None) -> DataFrame:
    """Mean breadth of protection weighted by financing rows, comparator over ``years``."""
    rows = protection_rows(financing, protection, name_key=name_key).where(F.col("n_group") > 1)
    return comparator(rows, "BOP", years, weight="_w", grid=3)


def bop_entity_rows(financing: DataFrame, protection: DataFrame) -> DataFrame:
    """One row per (name, region, income, year) with the mean of its BOP values."""
    rows = protection_rows(financing, protection).where(F.col("n_group") > 1)
    scaled = F.rint(F.col("BOP") * F.lit(1000.0))
    return rows.groupBy("country", "region", "GAVI", "year").agg(
        (F.sum(F.when(F.col("BOP").isNotNull(), F.col("_w") * scaled))
         / F.sum(F.when(F.col("BOP").isNotNull(), F.col("_w"))) / F.lit(1000.0)).alias("BOP"))


def bop_comparator_entity_weighted(financing: DataFrame, protection: DataFrame,
                                   years: list[int] = BOP_YEARS) -> DataFrame:
    """BOP comparator giving each name-year one vote per (region, income) it carries."""
    return comparator(bop_entity_rows(financing, protection), "BOP", years)


# --- health share of government spending -------------------------------------------------

def _health_inputs(financing: DataFrame, population: DataFrame, health_finance: DataFrame):
    fin = facts(financing, HEALTH_SHARE_TYPES).withColumn("expenditure", round_half_even("expenditure", 3))
    pop_n = surviving_infants(population).groupBy("country_code", "year").agg(F.count(F.lit(1)).alias("_np"))
    hf = health_finance.where(F.col("INDCODE").isin(HEALTH_INDICATORS)).select(
        F.col("COUNTRY").alias("country_code"), F.col("YEAR").alias("year"), F.col("INDCODE").alias("code"),
        round_half_even("VALUE", 3).alias("value"))
    return fin, pop_n, hf


def health_indicator_sums(health_finance: DataFrame) -> DataFrame:
    """Per (code, year, indicator): sum and count of non-null rounded values, and all rows."""
    hf = health_finance.where(F.col("INDCODE").isin(HEALTH_INDICATORS)).select(
        F.col("COUNTRY").alias("country_code"), F.col("YEAR").alias("year"), F.col("INDCODE").alias("code"),
        round_half_even("VALUE", 3).alias("value"))
    return hf.groupBy("country_code", "year", "code").agg(
        F.sum("value").alias("_sv"), F.count("value").alias("_cv"), F.count(F.lit(1)).alias("_rows"))


def health_share_base(financing: DataFrame, population: DataFrame, health_finance: DataFrame) -> dict:
    """Shared pieces of the health-share metric and the financing ratios.

    Financing rows fan out over the infant rows and indicator rows of their
    code and year; that fan-out is carried as weights: ``_wf`` per financing
    tuple, ``_np`` infant rows and ``_rows`` indicator rows per code-year.
    """
    fin, pop_n, _ = _health_inputs(financing, population, health_finance)
    sums = health_indicator_sums(health_finance)
    hf_rows = sums.groupBy("country_code", "year").agg(F.sum("_rows").alias("_nh"))
    fin_c = collapse(fin.where(F.col("country").isNotNull()), [*DIMS, "year", "vaccine", "expenditure"], "_wf")
    fin_c = (fin_c.join(pop_n, ["country_code", "year"], "left").join(hf_rows, ["country_code", "year"], "left")
             .withColumn("_wfan", F.col("_wf") * F.coalesce(F.col("_np"), F.lit(1)) * F.coalesce(F.col("_nh"), F.lit(1))))
    # Expenditure means per (name, year) over the fan-out; absent types become 0.
    exp = pivot_mean(fin_c, ["country", "year"], "vaccine", HEALTH_SHARE_TYPES, "expenditure", fill=0.0,
                     weight="_wfan")
    # Indicator means per (name, year) over the fan-out; absent indicators become 0.
    code_rows = (collapse(fin.where(F.col("country").isNotNull()), ["country_code", "country", "year"], "_wc")
                 .join(pop_n, ["country_code", "year"], "left")
                 .withColumn("_wc", F.col("_wc") * F.coalesce(F.col("_np"), F.lit(1))).drop("_np"))
    ind = code_rows.join(sums, ["country_code", "year"], "inner")
    aggs = []
    for c in HEALTH_INDICATORS:
        hit = F.col("code") == F.lit(c)
        aggs.append(F.coalesce(F.sum(F.when(hit, F.col("_wc") * F.col("_sv")))
                               / F.sum(F.when(hit & (F.col("_cv") > 0), F.col("_wc") * F.col("_cv"))),
                               F.lit(0.0)).alias(c))
    aggs.append(F.sum(F.col("_cv")).alias("_any"))
    indicators = ind.groupBy("country", "year").agg(*aggs).where(F.col("_any") > 0).drop("_any")
    return {"fin": fin, "expenditure": exp, "indicators": indicators, "population": pop_n}


def gghed_gge_rows(financing: DataFrame, population: DataFrame, health_finance: DataFrame) -> DataFrame:
    """Distinct (name, code, region, income, year, GGHED_GGE) of qualifying name-years."""
    base = health_share_base(financing, population, health_finance)
    qualifying = base["expenditure"].select("country", "year").join(
        base["indicators"].select("country", "year", round_half_even("GGHED_GGE", 3).alias("GGHED_GGE")),
        ["country", "year"], "inner")
    dims = base["fin"].where(F.col("country").isNotNull()).select(*DIMS, "year").distinct()
    return qualifying.join(dims, ["country", "year"], "inner").select(*DIMS, "year", "GGHED_GGE").distinct()


def gghed_gge_comparator(financing: DataFrame, population: DataFrame, health_finance: DataFrame,
                         years: list[int] = GGHED_GGE_YEARS) -> DataFrame:
    """Government health spending share of government spending, comparator over ``years``."""
    return comparator(gghed_gge_rows(financing, population, health_finance), "GGHED_GGE", years, grid=3)


def financing_ratios(financing: DataFrame, population: DataFrame, health_finance: DataFrame) -> DataFrame:
    """Nine ratios per qualifying (name, year) and expenditure kind (TERI: routine, TEV: vaccines).

    B = TEV/TERI; C = TE/infants; D = TE/LP; E = GE/TE; F = TE/NGDPD; G = TE/CHE_USD;
    H = TE/PHC_USD; I = TE/GGHED_USD; J = TE/EXT_USD.  Infinite ratios are NULL;
    values are rounded to 3 places.
    """
    base = health_share_base(financing, population, health_finance)
    exp = base["expenditure"]
    stacked = exp.select("country", "year", "TEV", "TERI", F.explode(F.array(
        F.struct(F.lit("TERI").alias("vaccine"), F.col("GERI").alias("GE"), F.col("TERI").alias("TE")),
        F.struct(F.lit("TEV").alias("vaccine"), F.col("GEV").alias("GE"), F.col("TEV").alias("TE")),
    )).alias("_s")).select("country", "year", "TEV", "TERI", "_s.*")
    infants = surviving_infants(population).select("country_code", "year", F.col("infants").alias("surviving_infant"))
    dims = (base["fin"].where(F.col("country").isNotNull()).select(*DIMS, "year").distinct()
            .join(infants, ["country_code", "year"], "left").distinct())
    rows = stacked.join(base["indicators"], ["country", "year"], "inner").join(dims, ["country", "year"], "inner")
    te = F.col("TE")
    ratios = {
        "B": divide("TEV", "TERI", "null"),
        "C": divide(te, "surviving_infant", "null"),
        "D": divide(te, "LP", "null"),
        "E": divide("GE", te, "null"),
        "F": divide(te, "NGDPD", "null"),
        "G": divide(te, "CHE_USD", "null"),
        "H": divide(te, "PHC_USD", "null"),
        "I": divide(te, "GGHED_USD", "null"),
        "J": divide(te, "EXT_USD", "null"),
    }
    return rows.select(
        *DIMS, F.col("year").cast("int"), "vaccine",
        round_half_even("GE", 3).alias("GE"), round_half_even("TE", 3).alias("TE"), "surviving_infant",
        *[round_half_even(c, 3).alias(c) for c in HEALTH_INDICATORS],
        *[round_half_even(v, 3).alias(k) for k, v in ratios.items()],
    )


# --- wide views ----------------------------------------------------------------------

def financing_wide(financing: DataFrame) -> DataFrame:
    """One row per (code, year) with a mean column per expenditure type and the row count."""
    df = financing.where(F.col("COUNTRY").isNotNull() & F.col("YEAR").isNotNull())
    aggs = []
    for t in EXPENDITURE_TYPES:
        hit = (F.col("TYPE") == F.lit(t)) & F.col("VALUE_TRANSFORMED").isNotNull()
        aggs.append(F.avg(F.when(hit, F.col("VALUE_TRANSFORMED"))).alias(t))
    aggs.append(F.count(F.lit(1)).alias("n_rows"))
    out = df.groupBy(F.col("COUNTRY").alias("country_code"), F.col("YEAR").alias("year")).agg(*aggs)
    any_value = None
    for t in EXPENDITURE_TYPES:
        any_value = F.col(t).isNotNull() if any_value is None else any_value | F.col(t).isNotNull()
    return out.where(any_value)


def health_indicators_wide(health_finance: DataFrame) -> DataFrame:
    """One row per (code, year) with the seven indicators' means; absent indicators are 0."""
    hf = health_finance.select(F.col("COUNTRY").alias("country_code"), F.col("YEAR").alias("year"),
                               F.col("INDCODE"), round_half_even("VALUE", 3).alias("value"))
    return pivot_mean(hf, ["country_code", "year"], "INDCODE", HEALTH_INDICATORS, "value", fill=0.0)


