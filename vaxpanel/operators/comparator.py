"""The chart comparator: a measure averaged per region, income group and country.

Input rows carry ``country``, ``region``, ``GAVI``, ``year`` and the measure
(and optionally an integer row weight that stands for repeated rows).  Output
levels:

* ``region`` / ``gavi``: one row per label and window year that has rows; the
  value is the mean of the non-null measures (NULL when there are none).
* ``country``: one row per name having rows in any year, for every window year,
  NULL where that name-year has no value.

Values are rounded to two decimals on their exact binary value.  Means of
measures that lie on a ``10**-grid`` grid are summed over integers of that unit,
so the result does not depend on the order in which partial sums meet; other
measures use a unit of 10^-9, far below the two published places.  All three
levels come from one aggregation keyed by (level, entity) with map-side partial
aggregation, so a label that holds a large share of the rows never gathers its
rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxpanel.functions.numeric import null_if_nan, round_published

FINE_GRID = 9
LEVELS: tuple[tuple[str, str], ...] = (("region", "region"), ("gavi", "GAVI"), ("country", "country"))
DENSE_LEVELS = ("country",)


def measure_sums(df: DataFrame, measure: str, *, weight: str | None = None, grid: int | None = FINE_GRID) -> DataFrame:
    """Per-row partial sums ``_s`` (scaled value), ``_n`` (non-null count), ``_r`` (rows).

    Summing these columns over any grouping and dividing gives the mean, so the
    comparator can start from rows or from stored partial sums alike.
    """
    v = F.col(measure).cast("double")
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    scaled = F.rint(v * float(10**grid)) if grid is not None else v
    return df.withColumns({
        "_s": F.when(v.isNotNull(), w * scaled),
        "_n": F.when(v.isNotNull(), w),
        "_r": w,
    })


def _cells_from_sums(df: DataFrame, years: Sequence[int], grid: int | None) -> DataFrame:
    levels = F.explode(
        F.array(*[F.struct(F.lit(level).alias("level"), F.col(c).cast("string").alias("entity"))
                  for level, c in LEVELS])
    ).alias("le")
    rows = (
        df.select(levels, F.col("year").cast("int").alias("year"), "_s", "_n", "_r")
        .select("le.level", "le.entity", "year", "_s", "_n", "_r")
        .where(F.col("entity").isNotNull())
    )
    aggs = [F.count(F.lit(1)).alias("_any")]
    for y in years:
        in_year = F.col("year") == F.lit(y)
        aggs += [
            F.sum(F.when(in_year, F.col("_r"))).alias(f"r{y}"),
            F.sum(F.when(in_year, F.col("_n"))).alias(f"n{y}"),
            F.sum(F.when(in_year, F.col("_s"))).alias(f"s{y}"),
        ]
    wide = rows.groupBy("level", "entity").agg(*aggs)
    if not years:
        return wide.select("level", "entity").withColumns(
            {"year": F.lit(None).cast("int"), "value": F.lit(None).cast("double"), "has_rows": F.lit(False)})
    per_year = F.explode(
        F.array(*[F.struct(F.lit(y).alias("year"), F.col(f"r{y}").alias("r"), F.col(f"n{y}").alias("n"),
                           F.col(f"s{y}").alias("s")) for y in years])
    ).alias("c")
    unscale = float(10**grid) if grid is not None else 1.0
    cells = wide.select("level", "entity", per_year)
    mean = F.when(F.col("c.n") > 0, F.col("c.s") / F.col("c.n") / F.lit(unscale))
    return cells.select(
        "level",
        "entity",
        F.col("c.year").alias("year"),
        round_published(null_if_nan(mean)).alias("value"),
        F.coalesce(F.col("c.r") > 0, F.lit(False)).alias("has_rows"),
    )


def _cells(df: DataFrame, measure: str, years: Sequence[int], weight: str | None, grid: int | None) -> DataFrame:
    return _cells_from_sums(measure_sums(df, measure, weight=weight, grid=grid), years, grid)


def comparator_from_sums(df: DataFrame, years: Sequence[int], *, grid: int | None = FINE_GRID) -> DataFrame:
    """Comparator rows from partial sums made by :func:`measure_sums` (summed per any finer key)."""
    cells = _cells_from_sums(df, list(years), grid)
    keep = F.col("has_rows") | F.col("level").isin(list(DENSE_LEVELS))
    return cells.where(keep & F.col("year").isNotNull()).select("level", "entity", "year", "value")


def comparator(df: DataFrame, measure: str, years: Sequence[int], *, weight: str | None = None,
               grid: int | None = FINE_GRID) -> DataFrame:
    """Comparator rows ``(level, entity, year, value)`` for the window ``years``.

    ``grid`` = n says the measure lies on a 10^-n grid; the mean is then summed
    over scaled integers, so it does not depend on summation order.
    """
    cells = _cells(df, measure, list(years), weight, grid)
    keep = F.col("has_rows") | F.col("level").isin(list(DENSE_LEVELS))
    return cells.where(keep & F.col("year").isNotNull()).select("level", "entity", "year", "value")


def comparator_series(df: DataFrame, measure: str, years: Sequence[int], *, weight: str | None = None,
                      grid: int | None = FINE_GRID) -> DataFrame:
    """One row per (level, entity) with a year-ordered ``series`` map (year as 4-digit text).

    Region and income entities whose rows all lie outside the window get an
    empty map; country entities carry every window year.
    """
    cells = _cells(df, measure, list(years), weight, grid)
    keep = F.col("has_rows") | F.col("level").isin(list(DENSE_LEVELS))
    return series_from_rows(cells.withColumn("_keep", keep), "_keep")


def series_from_rows(rows: DataFrame, keep_col: str | None = None) -> DataFrame:
    """Fold ``(level, entity, year, value)`` rows into one ordered map per (level, entity).

    With ``keep_col``, rows whose flag is false only list their entity.
    """
    entry = F.struct(F.lpad(F.col("year").cast("string"), 4, "0").alias("k"), F.col("value").alias("v"))
    if keep_col:
        entry = F.when(F.col(keep_col) & F.col("year").isNotNull(), entry)
    grouped = rows.groupBy("level", "entity").agg(F.collect_list(entry).alias("_e"))
    return grouped.select(
        "level", "entity",
        F.map_from_entries(F.array_sort(F.col("_e"))).alias("series"),
    )
