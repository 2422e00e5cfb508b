"""Ordered computations over groups that may be large, without gathering a group in one task.

* ``fill_from_next_key``: the value of the next key in code-point order, filled
  inside range partitions with one carried row per partition.
* ``rank_within`` / ``sequence_within``: ranks and running row numbers with the
  previous value, over range partitions with a small per-partition carry table.
* ``exact_median``: medians from the histogram of distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaxpanel.operators.relational import join_on
from vaxpanel.session import cut_lineage


def fill_from_next_key(anchors: DataFrame, key: str, value: str | list[str], out: str | list[str]) -> DataFrame:
    """For one row per ``key``: each ``value`` of the smallest key >= this one where it is non-null.

    Keys are compared in code-point order.  They are range-partitioned, so each
    partition fills its own keys, and one row per partition carries what the
    partitions after it start with.  As in :func:`rank_within`, the partitioned
    rows are checkpointed so that both steps see the same partition numbers.
    Several value columns are filled independently in the same pass.
    Returns ``(key, *out)``.
    """
    values = [value] if isinstance(value, str) else list(value)
    outs = [out] if isinstance(out, str) else list(out)
    ranged = cut_lineage(anchors.select(key, *values).repartitionByRange(F.col(key))
                         .withColumn("_pid", F.spark_partition_id()))
    down = Window.partitionBy("_pid").orderBy(F.col(key).desc()).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select(key, "_pid", *[F.last(F.col(v), ignorenulls=True).over(down).alias(f"_local{i}")
                                         for i, v in enumerate(values)])
    firsts = ranged.groupBy("_pid").agg(*[F.min_by(v, F.when(F.col(v).isNotNull(), F.col(key))).alias(f"_first{i}")
                                          for i, v in enumerate(values)])
    after = Window.orderBy(F.col("_pid").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = firsts.select("_pid", *[F.last(f"_first{i}", ignorenulls=True).over(after).alias(f"_carry{i}")
                                    for i in range(len(values))])
    return local.join(carry, "_pid").select(key, *[F.coalesce(f"_local{i}", f"_carry{i}").alias(o)
                                                   for i, o in enumerate(outs)])


def _ranged(df: DataFrame, order: list, partitions: int | None) -> DataFrame:
    """``df`` stored in range partitions numbered ``_pid``, as many as its size calls for unless ``partitions`` says."""
    number = [] if partitions is None else [partitions]
    return cut_lineage(df.repartitionByRange(*number, *order).withColumn("_pid", F.spark_partition_id()))


def rank_within(df: DataFrame, group: list[str], order_col: str, *, rank_col: str = "rank",
                size_col: str | None = None, partitions: int | None = None) -> DataFrame:
    """``1 +`` the number of rows of the same group with a strictly greater ``order_col``.

    A group may be large (a region holding a third of the countries), so the
    rows are range-partitioned on (group, value descending) instead of
    gathered per group: each range partition ranks its own rows, and a small
    table of per-partition group counts (at most one row per partition and
    group) supplies the rows that precede it.  Equal sort keys always fall in
    the same range partition, so ties share a rank.  The range-partitioned rows
    are checkpointed to the shared checkpoint folder, so that the local ranks
    and the partition counts see the same partition numbers.
    """
    order = F.col(order_col).desc()
    ranged = _ranged(df, [*[F.col(g) for g in group], order], partitions)
    local = ranged.withColumn("_local", F.rank().over(Window.partitionBy("_pid", *group).orderBy(order)))
    counts = ranged.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", *group, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
                            F.sum("_n").over(Window.partitionBy(*group)).alias("_size"))
    out = join_on(local, offsets, ["_pid", *group], null_safe=True).withColumn(rank_col, (F.col("_local") + F.col("_offset")).cast("int"))
    if size_col:
        out = out.withColumn(size_col, F.col("_size").cast("int"))
    return out.drop("_pid", "_local", "_offset", "_size")


def exact_median(df: DataFrame, keys: list[str], value: str, out: str = "median") -> DataFrame:
    """Exact median per ``keys`` (mean of the two middle values for an even count).

    Works on the histogram of distinct values per key, so a key with many
    repeated values never has all its rows gathered and sorted in one task.
    """
    hist = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy(value)
    cum = hist.select(*keys, value, "_c", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
                      F.sum("_c").over(Window.partitionBy(*keys)).alias("_total"))
    lo = F.floor((F.col("_total") + 1) / 2)
    hi = F.floor(F.col("_total") / 2) + 1
    def covers(rank):
        return (F.col("_cum") >= rank) & (F.col("_cum") - F.col("_c") < rank)

    return cum.groupBy(*keys).agg(
        ((F.max(F.when(covers(lo), F.col(value))) + F.max(F.when(covers(hi), F.col(value)))) / 2).alias(out),
        F.first("_total").alias("_n"))


def sequence_within(df: DataFrame, key: list[str], order: list, value: str, *, partitions: int | None = None,
                    number_col: str = "version", previous_col: str = "previous_value") -> DataFrame:
    """Row number and previous ``value`` of each row within ``key`` in ``order``.

    As in :func:`rank_within`, rows are range-partitioned on (key, order) and
    checkpointed rather than gathered per key, so a key holding a large share
    of the rows is spread over many tasks; a table with one row per partition
    and key carries the row counts and last values across partition borders.
    """
    ranged = _ranged(df, [*[F.col(k) for k in key], *order], partitions)
    w = Window.partitionBy("_pid", *key).orderBy(*order)
    local = ranged.withColumn("_local", F.row_number().over(w)).withColumn("_lag", F.lag(value).over(w))
    stats = local.groupBy("_pid", *key).agg(F.count(F.lit(1)).alias("_n"),
                                           F.max_by(F.col(value), F.col("_local")).alias("_last"))
    before = Window.partitionBy(*key).orderBy("_pid")
    stats = stats.select("_pid", *key,
                         F.coalesce(F.sum("_n").over(before.rowsBetween(Window.unboundedPreceding, -1)),
                                    F.lit(0)).alias("_offset"),
                         F.lag("_last").over(before).alias("_prev_last"))
    out = join_on(local, stats, ["_pid", *key], null_safe=True)
    return out.withColumns({
        number_col: (F.col("_local") + F.col("_offset")).cast("int"),
        previous_col: F.when(F.col("_local") == 1, F.col("_prev_last")).otherwise(F.col("_lag")),
    }).drop("_pid", "_local", "_lag", "_offset", "_prev_last")
