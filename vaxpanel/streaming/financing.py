"""Streaming maintenance of the latest revisions, arrival monitor and government-share comparator.

All three read financing rows as a stream (any batch sizes, in update-time
order) and keep their result in a stored table that a restarted query
continues from its checkpoint: Spark's state store holds the running
aggregates, and the upsert sink makes every micro-batch idempotent.  Nothing
is dropped for lateness: the keys are reporting keys, not event-time windows,
so no watermark applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaxpanel.operators.revisions import FINANCING_KEY, FINANCING_PAYLOAD, winner_order
from vaxpanel.plans import financing as fin
from vaxpanel.plans import revisions as rev
from vaxpanel.schemas import FINANCING
from vaxpanel.session import cut_lineage
from vaxpanel.streaming import sinks

#: Stored facts of a year are kept apart by groups of countries, so that a batch reads few that it doesn't need.
COUNTRY_GROUPS = 16


def _run(stream: DataFrame, checkpoint: str, handler, *, output_mode: str = "update") -> None:
    query = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
             .foreachBatch(handler).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _upserts(store: str, key: list[str]):
    """A handler that appends each batch's rows to ``store``, where the newest row of a key counts."""
    return lambda df, batch_id: sinks.write_batch(df, store, batch_id, merge=lambda log: sinks.newest_rows(log, key))


def latest_revision_stream(rows: DataFrame, store: str, checkpoint: str) -> None:
    """Keep the latest revision per (COUNTRY, YEAR, TYPE) of a financing stream in ``store``."""
    packed = F.struct(*winner_order(), F.struct(*[F.col(c) for c in FINANCING_PAYLOAD]).alias("_row"))
    agg = rows.groupBy(*FINANCING_KEY).agg(F.min(packed).alias("_w"), F.count(F.lit(1)).alias("n_versions"))
    out = agg.select(*FINANCING_KEY, *[F.col(f"_w._row.{c}").alias(c) for c in FINANCING_PAYLOAD], "n_versions")
    _run(out, checkpoint, _upserts(store, FINANCING_KEY))


def read_latest_revision(spark: SparkSession, store: str) -> DataFrame:
    schema = T.StructType([*(FINANCING[c] for c in [*FINANCING_KEY, *FINANCING_PAYLOAD]), T.StructField("n_versions", T.LongType())])
    return sinks.newest_rows(sinks.read_log(spark, store, schema), FINANCING_KEY).drop("batch_id")


def arrivals_stream(rows: DataFrame, store: str, checkpoint: str) -> None:
    """Per UTC arrival month and type, running counts of rows, late rows, NULL and zero values."""
    agg = rows.groupBy(rev.utc_month().alias("month"), "TYPE").agg(*rev.arrival_counts())
    _run(agg, checkpoint, _upserts(store, ["month", "TYPE"]))


def read_arrivals(spark: SparkSession, store: str) -> DataFrame:
    log = sinks.read_log(spark, store, "month date, TYPE string, n_rows long, n_late long, n_null long, n_zero long")
    return sinks.newest_rows(log, ["month", "TYPE"]).drop("batch_id")


def _summed(columns: list[str]):
    """Merges a log by adding up ``columns`` over rows that agree in all others."""
    def merge(log: DataFrame) -> DataFrame:
        keys = [c for c in log.columns if c not in (*columns, "batch_id")]
        return log.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in columns], F.max("batch_id").alias("batch_id"))

    return merge


def fin_sus_stream(rows: DataFrame, root: str, checkpoint: str) -> None:
    """Keep the government-share comparator current as financing rows arrive.

    A batch adds the pairs that it brings: its TEV rows with all GEV rows, and the TEV rows
    before it with its GEV rows.  Partners are read from a fact log partitioned by year and
    country group, so a batch costs what its own country-years hold.  The sums of the new
    pairs are appended to those before, and the comparator is published anew from all of them.
    """
    facts_path, sums_path, out_path = f"{root}/facts", f"{root}/pair_sums", f"{root}/comparator"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = batch.where(F.col("TYPE").isin("TEV", "GEV") & F.col("COUNTRY").isNotNull() & F.col("YEAR").isNotNull())
        group = F.concat_ws("_", "year", F.pmod(F.xxhash64("country_code"), F.lit(COUNTRY_GROUPS)))
        new = cut_lineage(fin.share_facts(known).withColumn("year_group", group))
        # At most one row for each year and group of countries.
        touched = [r.year_group for r in new.select("year_group").distinct().collect()]
        if not touched:
            return  # nothing that the share is made of: the published result stays
        stored = sinks.read_log(spark, facts_path, new.schema, before=batch_id).drop("batch_id")
        old = stored.where(F.col("year_group").isin(touched)).groupBy(
            *[c for c in new.columns if c != "_w"]).agg(F.sum("_w").alias("_w"))
        new_tev, new_gev = fin.share_sides(new)
        old_tev, _ = fin.share_sides(old)
        _, all_gev = fin.share_sides(old.unionByName(new))
        pairs = fin.weighted_share_pairs(new_tev, all_gev).unionByName(fin.weighted_share_pairs(old_tev, new_gev))
        sums = fin.share_sums(pairs)
        sinks.write_batch(sums, sums_path, batch_id, merge=_summed(["_s", "_n", "_r"]))
        sinks.write_batch(new, facts_path, batch_id, partition_by=["year_group"], merge=_summed(["_w"]))
        current = fin.fin_sus_from_partial_sums(sinks.read_log(spark, sums_path, sums.schema).drop("batch_id"))
        sinks.write_batch(current, out_path, batch_id, merge=lambda log: sinks.newest_rows(log, []))

    _run(rows.select("*"), checkpoint, handle, output_mode="append")


def read_fin_sus(spark: SparkSession, root: str) -> DataFrame:
    return sinks.read_newest_batch(spark, f"{root}/comparator", "level string, entity string, year int, value double")
