"""Latest-revision selection for reported values that the source revises over time.

Winner of a key: the greatest ``UPDATED_AT``; then the greatest value (NULL
lowest); then the smallest name, region and income label in code-point order
with NULLs last.  The winner is found with one ``min`` over an ordering struct,
an ordinary aggregate with map-side partial aggregation, so a key revised many
times never has its rows sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FINANCING_KEY = ["COUNTRY", "YEAR", "TYPE"]
FINANCING_PAYLOAD = ["NAMEWORKEN", "WHOREGIONC", "GAVI_INCOME_STATUS", "VALUE_TRANSFORMED", "UPDATED_AT"]
LABELS = ["NAMEWORKEN", "WHOREGIONC", "GAVI_INCOME_STATUS"]


def winner_order(time: str = "UPDATED_AT", value: str = "VALUE_TRANSFORMED",
                 labels: Sequence[str] = LABELS, extra_first: Sequence[Column] = ()) -> list[Column]:
    """Fields of an ordering struct whose minimum is the winning row."""
    t = F.unix_micros(F.col(time))
    fields = [F.coalesce(-t, F.lit(2**62)).alias("_t")]
    fields += [c.alias(f"_x{i}") for i, c in enumerate(extra_first)]
    fields += [F.col(value).isNull().alias("_vnull"), (-F.col(value)).alias("_v")]
    for i, c in enumerate(labels):
        fields += [F.col(c).isNull().alias(f"_l{i}null"), F.col(c).alias(f"_l{i}")]
    return fields


def latest_revision(df: DataFrame, key: Sequence[str] = FINANCING_KEY,
                    payload: Sequence[str] = FINANCING_PAYLOAD, *, count_as: str | None = "n_versions",
                    extra_first: Sequence[Column] = ()) -> DataFrame:
    """One row per ``key``: the winning row's ``payload`` (and the key's row count)."""
    key, payload = list(key), list(payload)
    order = winner_order(extra_first=extra_first)
    packed = F.struct(*order, F.struct(*[F.col(c) for c in payload]).alias("_row"))
    aggs = [F.min(packed).alias("_w")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*key).agg(*aggs)
    cols = [F.col(k) for k in key] + [F.col(f"_w._row.{c}").alias(c) for c in payload]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)
