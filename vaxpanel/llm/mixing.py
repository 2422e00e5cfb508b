"""Mix document sources to target weights by repeating documents.

Every source gets a weight and a share of all words; a source that would have
to repeat its documents too often stops at its cap and leaves the excess to the
others.  A document of a source with repetition rate r is taken floor(r) times,
plus once more with probability r - floor(r), drawn from a hash of its id.  Only
DataFrame expressions are used.

The draws are seeded.  Of a fixed set of seeds each source uses the one whose
taken words come nearest to its target, which evens out a few very long
documents.  The same input always gives the same mix.

Defined results: a null text or one without words has size 0 and is taken like
any other document of its source; null sources form a source of their own,
ordered last; rows with the same id are drawn alike; an empty table gives an
empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaxpanel.llm.names import unused
from vaxpanel.session import cut_lineage, new_run_dir

WORD = r"[^\x20\x09-\x0D]+"
SEEDS = 32


def word_count(text: Column) -> Column:
    """Number of words (runs without ASCII white space); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _draw(doc_id: Column, seed: Column) -> Column:
    """Uniform number in [0, 1) from an id and a seed."""
    return F.shiftrightunsigned(F.xxhash64(seed, doc_id), 11) * F.lit(2.0**-53)


def _copies(rate: Column, doc_id: Column, seed: Column) -> Column:
    whole = F.floor(rate)
    return (whole + F.when(_draw(doc_id, seed) < rate - whole, 1).otherwise(0)).cast("long")


def source_targets(sources: DataFrame, weight_cycle: Sequence[float], max_repeats: float) -> DataFrame:
    """Target words of each source: its weighted share of all words, at most
    ``max_repeats`` times its own, the excess going to the others by weight.

    ``sources`` has one row per ``source`` with its ``source_size``.  Ordered by
    cap over weight, the sources that reach their cap come first, so one running
    sum finds the common level of the rest.
    """
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weight_cycle]),
                          (position % len(weight_cycle) + 1).cast("int"))
    by_ratio = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    capped = (sources.withColumn("weight", weight)
              .withColumn("cap", F.col("source_size") * float(max_repeats))
              .withColumn("full_at", F.col("cap") / F.col("weight")))
    before = F.coalesce(F.sum("cap").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - before) / weight_left
    return (capped.withColumn("level", level)
            .withColumn("common", F.max(F.when(F.col("level") < F.col("full_at"), F.col("level"))).over(everything))
            .withColumn("target", F.when(F.col("level") >= F.col("full_at"), F.col("cap"))
                        .otherwise(F.col("common") * F.col("weight")))
            .select("source", "source_size", "target"))


def mixing_plan(docs: DataFrame, weight_cycle: Sequence[float] = (1, 2, 3), max_repeats: float = 3) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``target``, ``rate``, ``seed``.

    ``docs`` has ``doc_id``, ``source`` and ``size`` (words).
    """
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, weight_cycle, max_repeats).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    rates = targets.select(F.col("source").alias("of"), "rate")
    drawn = docs.join(rates, docs.source.eqNullSafe(rates.of))
    taken = [F.sum(_copies(F.col("rate"), F.col("doc_id"), F.lit(s)) * F.col("size")).alias(f"taken_{s}")
             for s in range(SEEDS)]
    sums = drawn.groupBy(F.col("source").alias("of")).agg(*taken)
    miss = F.array_sort(F.array(*[F.struct(F.abs(F.col(f"taken_{s}") - F.col("target")).alias("off"),
                                           F.lit(s).alias("seed")) for s in range(SEEDS)]))
    return (targets.join(sums, targets.source.eqNullSafe(sums.of))
            .select("source", "source_size", "target", "rate", miss[0].seed.alias("seed")))


def with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``, the times the mix takes each document."""
    plan = plan.withColumnRenamed("source", "of_source")
    return (docs.join(plan, docs.source.eqNullSafe(plan.of_source))
            .withColumn("copies", _copies(F.col("rate"), F.col("doc_id"), F.col("seed")))
            .drop("of_source", "rate", "seed"))


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size`` of every document, counted once and kept in the checkpoint folder."""
    return cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))


def mix(docs: DataFrame, weight_cycle: Sequence[float] = (1, 2, 3), max_repeats: float = 3) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, with the columns of ``docs``."""
    # Spark knows the size of a stored file, so a short plan is sent to the texts and they aren't shuffled by source.
    path = new_run_dir(docs.sparkSession, "mixing_plan")
    mixing_plan(document_sizes(docs), weight_cycle, max_repeats).write.parquet(path)
    plan = docs.sparkSession.read.parquet(path)
    of, rate, seed, copy = (unused(name, docs.columns) for name in ("of", "rate", "seed", "copy"))
    chosen = plan.select(F.col("source").alias(of), F.col("rate").alias(rate), F.col("seed").alias(seed))
    copies = _copies(F.col(rate), docs["doc_id"], F.col(seed)).cast("int")
    return (docs.join(chosen, docs["source"].eqNullSafe(F.col(of)))
            .withColumn(copy, F.explode(F.array_repeat(F.lit(True), copies)))
            .select(*[docs[c] for c in docs.columns]))
