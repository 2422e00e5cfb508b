"""Macroeconomic outlook release to a country-year panel and the fiscal indicators.

The release arrives wide and all-text: one row per country and subject, one
column per year.  ``cells_long`` melts the year columns (a narrow generator,
no shuffle), ``macro_panel`` pivots subjects back to columns (one
aggregation).  The indicators then need only per-country windows and the
ordered cross-country anchor fill of :func:`fill_from_next_key`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaxpanel.functions.cells import cell_class, parse_cell, parse_whole_number
from vaxpanel.functions.labels import recode_columns
from vaxpanel.functions.numeric import band, divide, round_half_even
from vaxpanel.operators.comparator import comparator
from vaxpanel.operators.reshape import pivot_mean, unpivot_columns
from vaxpanel.operators.windows import fill_from_next_key
from vaxpanel.schemas import MACRO_SUBJECTS, WEO_YEARS
from vaxpanel.session import stored_columns

PANEL_FIRST_YEAR = 2011
PANEL_LAST_YEAR = 2029
INDEX_BASE_YEAR = 2023
REBASE_YEAR = 2024
ZERO_DOSE_YEAR = 2022
USD_YEARS = list(range(2023, 2030))


def release_rows(weo_release: DataFrame) -> DataFrame:
    """Release rows that name a country (footer notes have no ``iso``)."""
    return weo_release.where(F.col("iso").isNotNull() & (F.col("iso") != ""))


def cells_long(weo_release: DataFrame, first_year: int = PANEL_FIRST_YEAR, last_year: int = PANEL_LAST_YEAR) -> DataFrame:
    """One parsed value per release row and year column, with the estimate flag."""
    years = [y for y in WEO_YEARS if first_year <= y <= last_year]
    rows = release_rows(weo_release).select(
        F.col("iso").alias("country_code"), F.col("weo_subject_code").alias("subject"),
        parse_whole_number("estimates_start_after").alias("cutoff"), *[f"y{y}" for y in years])
    long = unpivot_columns(rows, ["country_code", "subject", "cutoff"], {f"y{y}": y for y in years}, "year", "cell")
    return long.select(
        "country_code", "subject", F.col("year").cast("int").alias("year"),
        parse_cell("cell").alias("value"), "cutoff",
        F.coalesce(F.col("year") > F.col("cutoff"), F.lit(False)).alias("is_estimate"),
    )


def macro_panel(weo_release: DataFrame, subjects: list[str] = MACRO_SUBJECTS) -> DataFrame:
    """Country-year panel with one mean column per subject; years without any value are dropped."""
    long = cells_long(weo_release)
    return pivot_mean(long, ["country_code", "year"], "subject", subjects, "value")


def release_revisions(weo_release: DataFrame, replaced_values: DataFrame) -> DataFrame:
    """Cells of the panel years whose value differs from the edition of the release before the current one.

    ``replaced_values`` logs what cells held before; a series that the current release no longer has
    counts as withdrawn.
    """
    replaced = replaced_values.where((F.col("table_name") == "weo_release")
                                     & F.col("year").between(PANEL_FIRST_YEAR, PANEL_LAST_YEAR))
    before = replaced.groupBy(F.col("entity").alias("country_code"), F.col("item").alias("subject"), "year").agg(
        F.max_by("old_value", "replaced_at").alias("previous"))
    now = cells_long(weo_release).select("country_code", "subject", "year", F.col("value").alias("current"),
                                         "is_estimate").distinct()
    previous, current = F.col("previous"), F.col("current")
    kind = F.when(previous.isNull(), "added").when(current.isNull(), "withdrawn").otherwise("revised")
    return (before.join(now, ["country_code", "subject", "year"], "left").where(~previous.eqNullSafe(current))
            .select("country_code", "subject", "year", "previous", "current", (current - previous).alias("change"),
                    kind.alias("kind"), "is_estimate"))


def cell_quality(weo_release: DataFrame) -> DataFrame:
    """Per subject and year (1980-2029): how many cells are numbers, zero tokens, missing tokens, junk."""
    rows = release_rows(weo_release).select(F.col("weo_subject_code").alias("subject"),
                                            *[f"y{y}" for y in WEO_YEARS])
    long = unpivot_columns(rows, ["subject"], {f"y{y}": y for y in WEO_YEARS}, "year", "cell")
    cls = cell_class("cell")
    return long.groupBy("subject", F.col("year").cast("int").alias("year")).agg(
        *[F.count(F.when(cls == F.lit(k), 1)).alias(f"n_{k}") for k in ("number", "zero_token", "missing_token", "junk")])


def _spend_columns():
    p = F.col("GGX_NGDP") - (F.col("GGXONLB_NGDP") - F.col("GGXCNL_NGDP"))
    return {
        "primary_spend_pct_gdp": p,
        "real_per_head": (p / F.lit(100.0)) * F.col("NGDPRPC"),
        "nominal_per_head": (p / F.lit(100.0)) * F.col("NGDPPC"),
    }


def primary_spend(panel: DataFrame) -> DataFrame:
    """Spending net of interest: % of GDP, real and nominal per head."""
    return panel.select("country_code", "year", *[c.alias(n) for n, c in _spend_columns().items()])


def panel_measures(panel: DataFrame, base_year: int = INDEX_BASE_YEAR, rebase_year: int = REBASE_YEAR) -> DataFrame:
    """Panel rows with spend per head, exchange rate and each country's own anchors.

    One window pass partitioned by country adds the index base (real spend of
    the first row from ``base_year`` on, even when NULL) and the country's own
    ``rebase_year`` deflator and exchange rate.
    """
    spend = _spend_columns()
    fx = divide("NGDPDPC", "NGDPPC", "keep")
    w = Window.partitionBy("country_code")
    ordered = w.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    base = F.first(F.when(F.col("year") >= base_year, F.struct(spend["real_per_head"].alias("v"))),
                   ignorenulls=True).over(ordered)
    return panel.select(
        "country_code", "year", "NGDP_D", *[c.alias(n) for n, c in spend.items()], fx.alias("fx"),
        base["v"].alias("index_base"),
        F.max(F.when(F.col("year") == rebase_year, F.col("NGDP_D"))).over(w).alias("own_deflator"),
        F.max(F.when(F.col("year") == rebase_year, fx)).over(w).alias("own_fx"),
    )


def with_anchors(measures: DataFrame, fill: str = "next") -> DataFrame:
    """Add ``anchor_deflator`` and ``anchor_fx``.

    ``fill='own'`` keeps each country's own anchor year values; ``fill='next'``
    borrows a missing one from the next country in code order that has it
    (deflator and exchange rate independently).
    """
    if fill == "own":
        return measures.withColumnsRenamed({"own_deflator": "anchor_deflator", "own_fx": "anchor_fx"})
    if fill != "next":
        raise ValueError(f"unknown fill {fill!r}")
    measures = stored_columns(measures, "measures")  # read twice, for the anchors and for the rows
    per_country = measures.groupBy("country_code").agg(F.first("own_deflator").alias("own_deflator"),
                                                       F.first("own_fx").alias("own_fx"))
    filled = fill_from_next_key(per_country, "country_code", ["own_deflator", "own_fx"],
                                ["anchor_deflator", "anchor_fx"])
    return measures.drop("own_deflator", "own_fx").join(filled, "country_code", "left")


def _index(measures: DataFrame):
    return F.lit(100.0) * divide(F.col("real_per_head"), F.col("index_base"), "keep")


def real_spend_index(panel: DataFrame, base_year: int = INDEX_BASE_YEAR) -> DataFrame:
    """Real spend per head, 100 at each country's first panel row from ``base_year`` on."""
    m = panel_measures(panel, base_year)
    return m.where(F.col("year") >= base_year).select(
        "country_code", "year", _index(m).alias("GGX_MinusInterestPayments_LCU_index"))


def _rebase_columns():
    coefficient = divide("anchor_deflator", "NGDP_D", "keep")
    rebased = F.col("nominal_per_head") * coefficient
    return coefficient, rebased


def rebase_deflator(panel: DataFrame, rebase_year: int = REBASE_YEAR, fill: str = "next") -> DataFrame:
    """Nominal spend per head at ``rebase_year`` prices (deflator anchor filled as ``fill``)."""
    rows = with_anchors(panel_measures(panel, rebase_year=rebase_year), fill)
    coefficient, rebased = _rebase_columns()
    return rows.select("country_code", "year", "anchor_deflator", coefficient.alias("rebase_coefficient"),
                       rebased.alias("rebased_per_head"))


def constant_usd_per_capita(panel: DataFrame, rebase_year: int = REBASE_YEAR, fill: str = "next") -> DataFrame:
    """Primary spend per head in constant ``rebase_year`` US dollars.

    ``fill='next'`` borrows a missing anchor from the next country in code
    order (deflator and exchange rate independently); ``fill='own'`` uses only
    the country's own anchor year.
    """
    rows = with_anchors(panel_measures(panel, rebase_year=rebase_year), fill)
    _, rebased = _rebase_columns()
    return rows.select("country_code", "year",
                       (rebased * F.col("anchor_fx")).alias("GGX_MinusInterestPayments_ConstantUSD_percapita_rebased"))


def constant_usd_per_capita_in_country(panel: DataFrame, rebase_year: int = REBASE_YEAR) -> DataFrame:
    return constant_usd_per_capita(panel, rebase_year, fill="own").withColumnRenamed(
        "GGX_MinusInterestPayments_ConstantUSD_percapita_rebased", "usd_per_capita_2024")


def zero_dose(coverage: DataFrame, year: int = ZERO_DOSE_YEAR) -> DataFrame:
    """Children without a first DTP dose: ``rint((100 - coverage) / 100 * target)``."""
    rows = coverage.where((F.col("YEAR") == year) & (F.col("VACCINECODE") == "DTPCV1")
                          & (F.col("COVERAGE_CATEGORY") == "WUENIC"))
    zd = ((F.lit(100.0) - F.col("PERCENTAGE")) / F.lit(100.0)) * F.col("TARGETNUMBER")
    return rows.select(F.col("COUNTRY").alias("country_code"), F.col("YEAR").alias("year"), "TARGETNUMBER",
                       F.col("PERCENTAGE").alias("DTPCV1"), F.rint(zd).alias("zerodose"))


def fiscal_indicators(panel: DataFrame, coverage: DataFrame, *, fill: str = "next") -> DataFrame:
    """Full outer combination of the spending index, constant-dollar spend and zero-dose rows."""
    # The index covers the rows from the base year on and the dollar series all
    # rows, so their full outer combination is the panel itself.
    rows = with_anchors(panel_measures(panel), fill)
    _, rebased = _rebase_columns()
    lcu_usd = rows.select(
        "country_code", "year",
        F.when(F.col("year") >= INDEX_BASE_YEAR, _index(rows)).alias("GGX_MinusInterestPayments_LCU_index"),
        (rebased * F.col("anchor_fx")).alias("GGX_MinusInterestPayments_ConstantUSD_percapita_rebased"))
    out = lcu_usd.join(zero_dose(coverage), ["country_code", "year"], "full")
    return out.select("country_code", F.col("year").cast("int"), "GGX_MinusInterestPayments_LCU_index",
                      "GGX_MinusInterestPayments_ConstantUSD_percapita_rebased", "TARGETNUMBER", "DTPCV1", "zerodose")


# --- financing entities x indicators ---------------------------------------------------

def entity_indicator_rows(financing: DataFrame, indicators: DataFrame) -> DataFrame:
    """Distinct raw (code, name, region, income) tuples x every indicator row of the code.

    Tuples are taken before recoding, so a region written two ways counts as
    two tuples; a tuple without indicator rows keeps one row with NULL year.
    """
    tuples = financing.select(F.col("COUNTRY").alias("country_code"), F.col("NAMEWORKEN").alias("country"),
                              F.col("WHOREGIONC").alias("region"),
                              F.col("GAVI_INCOME_STATUS").alias("GAVI")).distinct()
    rows = tuples.join(indicators, "country_code", "left")
    return recode_columns(rows, ["region", "GAVI"])


def usd_comparator(financing: DataFrame, indicators: DataFrame, years: list[int] = USD_YEARS,
                   usd_col: str = "GGX_MinusInterestPayments_ConstantUSD_percapita_rebased") -> DataFrame:
    """Constant-dollar primary spending per head, comparator over ``years``."""
    rows = entity_indicator_rows(financing, indicators.select("country_code", "year", usd_col))
    rows = rows.withColumn("USD", round_half_even(usd_col, 3))
    return comparator(rows, "USD", years, grid=3)


def fiscal_band(financing: DataFrame, indicators: DataFrame) -> DataFrame:
    """Band of each entity-year's spending index rounded to 3 places (0 missing, 1, 3, 5)."""
    rows = entity_indicator_rows(financing, indicators.select("country_code", "year",
                                                              "GGX_MinusInterestPayments_LCU_index"))
    lcu = round_half_even("GGX_MinusInterestPayments_LCU_index", 3)
    return rows.select("country_code", "country", "region", "GAVI", F.col("year").cast("int"),
                       lcu.alias("LCU"), band(lcu, [95.0, 105.0], [1, 3], above=5, missing=0).alias("band"))


def fiscal_band_distribution(bands: DataFrame, years: list[int] = USD_YEARS) -> DataFrame:
    return (bands.where(F.col("year").isin(years) & F.col("region").isNotNull())
            .groupBy("region", "year", "band").agg(F.count(F.lit(1)).alias("n_rows")))
