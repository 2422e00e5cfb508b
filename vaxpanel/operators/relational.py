"""Equi-joins beyond the built-in ones: missing keys that match each other, and keys with very many pairs."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaxpanel.session import cut_lineage

#: Rows of one key are joined in cells of about this many rows from either side, or more where there are many pairs.
ROWS_PER_CELL = 256
#: One task makes about this many pairs, or fewer where that keeps all cores busy.
PAIRS_PER_TASK = 1 << 22
#: The part of the left and of the right side that a cell joins.
CELL = ["_part0", "_part1"]


def join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner", *,
            null_safe: bool = False) -> DataFrame:
    """Join on equal ``keys``; with ``null_safe`` a missing key matches a missing key.

    The key columns appear once in the result, taken from the left side (or the
    right side where the left has no row).
    """
    keys = list(keys)
    if not null_safe:
        return left.join(right, keys, how)
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(r, cond, how)
    return out.select(*[F.coalesce(left[k], r[f"_r_{k}"]).alias(k) if how in ("right", "full", "outer") else left[k]
                        for k in keys],
                      *[left[c] for c in left.columns if c not in keys],
                      *[r[c] for c in r.columns if not c.startswith("_r_")])


def join_in_cells(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` that deals the pairs of a crowded key to many tasks.

    A key with m rows on one side and n on the other makes m * n pairs, although its
    rows are few; adaptive execution only looks at the rows.  Here the pairs of every
    key are counted exactly.  Each side of a crowded key is cut into parts by a hash of
    the whole row, and each pair of parts is joined as a cell of its own, so every pair
    is made exactly once.  Rows should be distinct: equal ones share a part.

    Both sides are read twice and counted at once, so they should be stored or cheap.
    """
    keys = list(keys)
    sizes = left.groupBy(*keys).agg(F.count("*").alias("_m")).join(right.groupBy(*keys).agg(F.count("*").alias("_n")), keys)
    pairs = F.col("_m") * F.col("_n").cast("double")
    total = sizes.agg(F.sum(pairs)).first()[0] or 0
    if total <= ROWS_PER_CELL ** 2:
        return left.join(right, keys)

    cores = left.sparkSession.sparkContext.defaultParallelism
    tasks = math.ceil(max(total / PAIRS_PER_TASK, min(total / ROWS_PER_CELL ** 2, 4 * cores)))
    # A row is sent to every cell of its key that it belongs to: four large cells a task send the fewest.
    side = max(ROWS_PER_CELL, math.isqrt(int(total / tasks / 4)))
    crowded = sizes.where(pairs > ROWS_PER_CELL ** 2).select(*keys, _parts("_m", side).alias("_parts0"),
                                                             _parts("_n", side).alias("_parts1"))
    cell = [*keys, *CELL]
    return (in_cells(left, crowded, keys, 0).repartition(tasks, *cell)
            .join(in_cells(right, crowded, keys, 1).repartition(tasks, *cell), cell).drop(*CELL))


def _parts(rows: str, rows_per_part: int) -> Column:
    return F.ceil(F.col(rows) / rows_per_part)


def in_cells(side: DataFrame, parts: DataFrame, keys: Sequence[str], own: int, how: str = "left") -> DataFrame:
    """Rows of ``side`` with the cells they belong to: one part of their own, every part of the other side.

    ``parts`` tells for each crowded key into how many parts the left (``_parts0``) and the
    right side (``_parts1``) are cut; other keys have one cell, or none with ``how="inner"``.
    """
    count = [F.coalesce(F.col(f"_parts{i}"), F.lit(1)) for i in (0, 1)]
    return side.join(parts, list(keys), how).select(
        *side.columns, F.pmod(F.xxhash64(*side.columns), count[own]).alias(CELL[own]),
        F.explode(F.sequence(F.lit(0).cast("long"), count[1 - own] - 1)).alias(CELL[1 - own]))


def crowded_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_part: tuple[int, int]) -> DataFrame:
    """Stored ``keys`` whose rows make more than ``ROWS_PER_CELL`` squared pairs, with their number and :func:`in_cells` parts."""
    sizes = (left.groupBy(*keys).agg(F.count("*").alias("_m"))
             .join(right.groupBy(*keys).agg(F.count("*").alias("_n")), list(keys)))
    pairs = F.col("_m") * F.col("_n").cast("double")
    return cut_lineage(sizes.where(pairs > ROWS_PER_CELL ** 2).select(
        *keys, pairs.alias("_pairs"), *[_parts(n, size).alias(f"_parts{i}")
                                        for i, (n, size) in enumerate(zip(("_m", "_n"), rows_per_part, strict=True))]))
