"""Long/wide reshaping with the semantics of spreadsheet pivots.

``pivot_mean`` drops rows with a missing key or value before pivoting, so an
index whose values are all missing yields no row; cells without values are
NULL (or ``fill``).  Pivot values are always explicit, so the plan is a single
hash aggregation with one conditional aggregate per value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_mean(df: DataFrame, index: Sequence[str], pivot_col: str, values: Sequence[str],
               value_col: str, *, fill: float | None = None, weight: str | None = None,
               grid: int | None = None) -> DataFrame:
    """Mean of ``value_col`` per ``index`` and pivot value, one column per value.

    ``weight`` counts each row that many times (for pre-aggregated repeats).
    ``grid`` = n says values lie on a 10^-n grid: the mean is then summed over
    scaled integers and does not depend on the order of summation.
    """
    index = list(index)
    v = F.col(value_col).cast("double")
    if grid is not None:
        v = F.rint(v * float(10**grid))
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    base = df.where(F.col(value_col).isNotNull() & F.col(pivot_col).isin(list(values)))
    for k in index:
        base = base.where(F.col(k).isNotNull())
    aggs = []
    for p in values:
        hit = F.col(pivot_col) == F.lit(p)
        mean = F.sum(F.when(hit, w * v)) / F.sum(F.when(hit, w))
        if grid is not None:
            mean = mean / F.lit(float(10**grid))
        if fill is not None:
            mean = F.coalesce(mean, F.lit(float(fill)))
        aggs.append(mean.alias(p))
    return base.groupBy(*index).agg(*aggs)


def unpivot_columns(df: DataFrame, ids: Sequence[str], columns: dict[str, object], name: str,
                    value: str) -> DataFrame:
    """Columns to ``(name, value)`` rows, keeping NULL values.

    ``columns`` maps each source column to the label written in ``name``.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(label).alias(name), F.col(c).alias(value))
                                for c, label in columns.items()])).alias("_p")
    return df.select(*ids, pairs).select(*ids, f"_p.{name}", f"_p.{value}")

