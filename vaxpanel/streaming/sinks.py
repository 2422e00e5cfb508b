"""An idempotent sink for ``foreachBatch`` whose readers never list more than the latest batches.

Each micro-batch's rows are appended as ``batch_id=<n>/attempt=<id>``; nothing is
overwritten or deleted.  A batch replayed after a failure writes a second attempt, and
readers take only the newest attempt of each batch, so no batch is applied twice.

After ``BATCHES_BETWEEN_MERGES`` batches a writer that says how rows merge puts all
earlier ones together and goes on in a new folder:

    <path>/from=<n>/merged=<id>/            what all batches before n come to
    <path>/from=<n>/batch_id=<m>/attempt=<id>/

Readers use the newest folder whose merged rows are complete.  Until then the one before
it holds everything, and it stays, so a reader sees whole data at any moment.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaxpanel.storage import list_paths, new_version_id

BATCHES_BETWEEN_MERGES = 50


def _merged(spark: SparkSession, path: str, before: int | None) -> tuple[int, str | None]:
    """The first batch that no merge includes, and where the rows of those before it are."""
    done = [p.rsplit("/", 3)[-3:-1] for p in list_paths(spark, f"{path}/from=*/merged=*/_SUCCESS")]
    starts = [(int(start.removeprefix("from=")), f"{path}/{start}/{rows}") for start, rows in done]
    return max((s for s in starts if before is None or s[0] <= before), default=(0, None))


def _attempts(spark: SparkSession, folder: str, before: int | None) -> dict[int, str]:
    """The newest attempt of each batch in a folder."""
    newest: dict[int, str] = {}
    for part in list_paths(spark, f"{folder}/batch_id=*/attempt=*"):  # in the order of their ids
        batch = int(part.rsplit("/", 2)[-2].removeprefix("batch_id="))
        if before is None or batch < before:
            newest[batch] = part
    return newest


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = (),
                merge: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Append one micro-batch; ``partition_by`` adds partition columns below the batch and attempt.

    ``merge`` takes the log so far, with its ``batch_id`` column, and returns what it comes to in the same columns.
    """
    path = path.rstrip("/")
    start, _ = _merged(df.sparkSession, path, batch_id)
    if merge and batch_id - start >= BATCHES_BETWEEN_MERGES and (log := _log(df.sparkSession, path, batch_id)):
        merge(log).write.partitionBy(*partition_by).parquet(f"{path}/from={batch_id}/merged={new_version_id()}")
        start = batch_id
    (df.withColumns({"batch_id": F.lit(batch_id).cast("long"), "attempt": F.lit(new_version_id())})
     .write.mode("append").partitionBy("batch_id", "attempt", *partition_by).parquet(f"{path}/from={start}"))


def _log(spark: SparkSession, path: str, before: int | None) -> DataFrame | None:
    start, merged = _merged(spark, path, before)
    rows = spark.read.parquet(merged) if merged else None
    if parts := _attempts(spark, f"{path}/from={start}", before):
        batches = (spark.read.option("basePath", f"{path}/from={start}").parquet(*parts.values())
                   .withColumn("batch_id", F.col("batch_id").cast("long")).drop("attempt"))
        rows = rows.unionByName(batches) if rows else batches
    return rows


def read_log(spark: SparkSession, path: str, schema: T.StructType | str, before: int | None = None) -> DataFrame:
    """All rows written, merged or as they came, with their ``batch_id``; only batches ahead of ``before`` if given.

    ``schema`` is that of the rows without ``batch_id``; a log without any rows is empty.
    """
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = _log(spark, path.rstrip("/"), before)
    if rows is None:
        rows = spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())]))
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in schema], "batch_id")


def newest_rows(log: DataFrame, key: Sequence[str]) -> DataFrame:
    """The rows of the newest batch per ``key``; of the newest batch at all if there is no key."""
    newest = F.max("batch_id").over(Window.partitionBy(*key))
    return log.withColumn("_newest", newest).where(F.col("batch_id") == F.col("_newest")).drop("_newest")


def read_newest_batch(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The rows of the last batch alone, for results that every batch writes anew."""
    path = path.rstrip("/")
    start, merged = _merged(spark, path, None)
    parts = _attempts(spark, f"{path}/from={start}", None)
    newest = parts[max(parts)] if parts else merged
    return spark.read.schema(schema).parquet(newest) if newest else spark.createDataFrame([], schema)
