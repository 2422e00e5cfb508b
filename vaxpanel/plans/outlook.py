"""Vaccine spending set against means: national income, changes of income group and the budget outlook."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaxpanel.functions.labels import recode
from vaxpanel.functions.numeric import is_finite
from vaxpanel.operators.comparator import LEVELS
from vaxpanel.operators.revisions import latest_revision
from vaxpanel.plans import financing as fin
from vaxpanel.plans import macro, quality
from vaxpanel.plans.revisions import income_group_history

BASE_YEAR = 2023
YEARS_AROUND_MOVE = 3


def spend_against_income(financing: DataFrame, population: DataFrame, health_finance: DataFrame, gni_current: DataFrame,
                         gni_constant: DataFrame, years: Sequence[int] = fin.VACCINE_SPENT_YEARS) -> DataFrame:
    """Each country's vaccine spending per infant beside what countries of its income spend in the same year.

    ``expected`` lies on the line that least squares fit to the logarithms of a year's spending
    and income per head; ``elasticity`` is its slope.  Years with fewer than three countries or a
    single income have none.
    """
    income = (quality.gni_panel(gni_current, gni_constant).join(fin.health_indicators_wide(health_finance), ["country_code", "year"])
              .select("country_code", "year", (F.col("current_gni_usd") / F.nullif("LP", F.lit(0.0))).alias("income")))
    spent = fin.vaccine_spent_rows(financing, population).where(F.col("year").isin(list(years)))
    points = (spent.select("country_code", "country", F.col("year").cast("int"), "TEV").distinct()
              .join(income, ["country_code", "year"])
              .where(is_finite("TEV") & is_finite("income") & (F.col("TEV") > 0) & (F.col("income") > 0)))
    x, y = F.ln("income"), F.ln("TEV")
    has_line = (F.count("*") >= 3) & (F.min("income") < F.max("income"))
    lines = points.groupBy("year").agg(F.when(has_line, F.regr_slope(y, x)).alias("elasticity"),
                                       F.when(has_line, F.regr_intercept(y, x)).alias("level"))
    return points.join(lines, "year").withColumn("expected", F.exp(F.col("level") + F.col("elasticity") * x)).select(
        "country_code", "country", "year", "TEV", "income", "expected", (F.col("TEV") / F.col("expected")).alias("ratio"), "elasticity")


def spend_per_infant_drivers(financing: DataFrame, population: DataFrame) -> DataFrame:
    """How far vaccine spending per infant moved because of the money, and how far because of the number of infants.

    Compares each country's latest TEV value with that of the year before it that has both figures.
    Each part is taken at the mean of the other figure's two values, so both add up to ``change``.
    Several infant figures of one country-year count with their mean; figures that are null,
    infinite or, for infants, not above 0 are left out.
    """
    spent = latest_revision(financing.where(F.col("TYPE") == "TEV"), count_as=None).select(
        F.col("COUNTRY").alias("country_code"), F.col("YEAR").alias("year"), F.col("VALUE_TRANSFORMED").alias("spending"))
    born = (fin.surviving_infants(population).where(is_finite("infants") & (F.col("infants") > 0))
            .groupBy("country_code", "year").agg(F.avg("infants").alias("infants")))
    in_order = Window.partitionBy("country_code").orderBy("year")
    before = {f"previous_{c}": F.lag(c).over(in_order) for c in ("year", "spending", "share")}
    steps = (spent.where(is_finite("spending")).join(born, ["country_code", "year"])
             .withColumn("share", 1.0 / F.col("infants")).withColumns(before).where("previous_year IS NOT NULL"))

    def moved(what: str, at: str):
        return (F.col(what) - F.col(f"previous_{what}")) * (F.col(at) + F.col(f"previous_{at}")) / 2.0

    return steps.select(
        "country_code", F.col("year").cast("int"), F.col("previous_year").cast("int"),
        (F.col("spending") * F.col("share")).alias("per_infant"),
        (F.col("spending") * F.col("share") - F.col("previous_spending") * F.col("previous_share")).alias("change"),
        moved("spending", "share").alias("from_spending"), moved("share", "spending").alias("from_infants"))


def _latest_spending(financing: DataFrame) -> DataFrame:
    """Per code and year the latest TEV and GEV values, with name, region and income group of the TEV row."""
    latest = latest_revision(financing.where(F.col("TYPE").isin("TEV", "GEV")))
    labels = {"country": F.col("NAMEWORKEN"), "region": recode("WHOREGIONC"), "GAVI": recode("GAVI_INCOME_STATUS")}

    def of(kind: str, column):
        return F.max(F.when(F.col("TYPE") == kind, column))

    return latest.groupBy(F.col("COUNTRY").alias("country_code"), F.col("YEAR").alias("year")).agg(
        *[of("TEV", column).alias(name) for name, column in labels.items()],
        *[of(kind, F.col("VALUE_TRANSFORMED")).alias(kind) for kind in ("TEV", "GEV")])


def spending_after_income_group_change(financing: DataFrame) -> DataFrame:
    """The government's share of vaccine spending by years before and after a country changes its income group.

    ``change_points`` compares with the year before the move, over the ``n_paired`` moves with both shares.
    """
    in_order = Window.partitionBy("country_code").orderBy("from_year")
    moves = (income_group_history(financing)
             .select("country_code", F.lag("gavi").over(in_order).alias("gavi_from"), F.col("gavi").alias("gavi_to"),
                     F.col("from_year").alias("moved"))
             .where(F.col("gavi_from") != F.col("gavi_to")))
    shares = _latest_spending(financing).select("country_code", "year", fin.share_pct("TEV", "GEV").alias("share"))
    after = (F.col("year") - F.col("moved")).cast("int")
    around = (moves.join(shares.where("share IS NOT NULL"), "country_code").withColumn("years_after", after)
              .where(F.col("years_after").between(-YEARS_AROUND_MOVE, YEARS_AROUND_MOVE)))
    before = F.max(F.when(F.col("years_after") == -1, F.col("share"))).over(Window.partitionBy("country_code", "moved"))
    change = F.col("share") - F.col("before")
    return around.withColumn("before", before).groupBy("gavi_from", "gavi_to", "years_after").agg(
        F.count("*").alias("n_moves"), F.avg("share").alias("share_pct"),
        F.count(change).alias("n_paired"), F.avg(change).alias("change_points"))


def vaccine_budget_outlook(financing: DataFrame, panel: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """How much of the vaccine bill of ``base_year`` governments would pay if it followed their spending outlook per head."""
    index = macro.real_spend_index(panel, base_year).select(
        "country_code", F.col("year").cast("int"), F.col("GGX_MinusInterestPayments_LCU_index").alias("index")).where(is_finite("index"))
    bills = (_latest_spending(financing).where((F.col("year") == base_year) & F.col("TEV").isNotNull() & F.col("GEV").isNotNull())
             .drop("year").join(index.where(F.col("year") == base_year).select("country_code"), "country_code", "left_semi"))
    entities = F.explode(F.array(*[F.struct(F.lit(level).alias("level"), F.col(c).alias("entity")) for level, c in LEVELS]))
    sums = (bills.join(index, "country_code").select(entities.alias("e"), "year", "TEV", (F.col("GEV") * F.col("index") / 100.0).alias("paid"))
            .where("e.entity IS NOT NULL").groupBy("e.level", "e.entity", "year")
            .agg(F.sum("paid").alias("gov_outlook"), F.sum("TEV").alias("total_bill"), F.count("*").alias("n_countries")))
    return sums.select("level", "entity", "year", "gov_outlook", "total_bill",
                       (100.0 * F.col("gov_outlook") / F.nullif("total_bill", F.lit(0.0))).alias("funded_pct"), "n_countries")
