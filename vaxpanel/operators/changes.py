"""Comparison of two editions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def value_set_changes(new: DataFrame, stored: DataFrame, key: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per ``key`` of either table with ``change``: added, dropped, same or changed.

    A key may have several rows; its distinct ``values`` (NULL being one) are compared as a
    set.  The sets are never gathered: every distinct value counts which sides hold it.
    """
    def side(df: DataFrame, is_new: bool) -> DataFrame:
        return df.select(*key, *values, F.lit(is_new).alias("_new"))

    held = side(new, True).unionByName(side(stored, False)).groupBy(*key, *values).agg(
        F.max("_new").alias("_in_new"), F.max(~F.col("_new")).alias("_in_stored"))
    sides = held.groupBy(*key).agg(F.max("_in_new").alias("_in_new"), F.max("_in_stored").alias("_in_stored"),
                                   F.min(F.col("_in_new") & F.col("_in_stored")).alias("_same"))
    change = (F.when(~F.col("_in_stored"), "added").when(~F.col("_in_new"), "dropped")
              .when(F.col("_same"), "same").otherwise("changed"))
    return sides.select(*key, change.alias("change"))
