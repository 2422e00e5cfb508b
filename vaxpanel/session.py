"""Where jobs keep the tables they write.

Jobs write their stored tables under a shared folder that every executor can
reach.  On a cluster that is the folder named by ``spark.checkpoint.dir``;
``spark.vaxpanel.output.dir`` overrides it for the published tables.  A local session
without either setting gets a fresh temporary folder, which is only meant for
tests and single-machine runs.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[int, str] = {}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, setting one only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder when running on a cluster"
        )
    key = id(sc)
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="vaxpanel-")
        sc.setCheckpointDir(_LOCAL_ROOTS[key])
    return _LOCAL_ROOTS[key]


def output_root(spark: SparkSession) -> str:
    """Folder for stored tables: ``spark.vaxpanel.output.dir`` or ``<checkpoint>/vaxpanel``."""
    root = spark.conf.get("spark.vaxpanel.output.dir", None)
    if root:
        return root.rstrip("/")
    return f"{checkpoint_root(spark)}/vaxpanel"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder no earlier run has used, for scratch files of one job run."""
    return f"{checkpoint_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def table_path(spark: SparkSession, name: str) -> str:
    return f"{output_root(spark)}/{name}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared checkpoint folder (survives executor loss)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_columns(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, computed once and kept as Parquet files in the shared checkpoint folder.

    For large tables that are read several times: a reader loads only the columns and rows that it
    needs, where a checkpoint is always read whole.  Partitions are not kept as they were.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

