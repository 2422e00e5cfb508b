"""Parquet readers for the landed source tables with their declared schemas.

Every double column has NaN turned into NULL on read, so that comparisons,
means and null tests behave as "missing" everywhere downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaxpanel import schemas


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every double column."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` with a declared schema, NaN as NULL."""
    return nan_to_null(spark.read.schema(schema).parquet(path))


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read source table ``name`` (``<source_dir>/<name>.parquet``)."""
    return read_table(spark, f"{source_dir.rstrip('/')}/{name}.parquet", schemas.SOURCES[name])


class Sources:
    """Lazy accessors for the source tables of one folder.

    Each property is a fresh lazy DataFrame; Catalyst prunes the columns and
    pushes the filters each job applies down to the Parquet scan.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, name)

    @property
    def financing(self) -> DataFrame:
        return self.table("financing")

    @property
    def population(self) -> DataFrame:
        return self.table("population")

    @property
    def health_finance(self) -> DataFrame:
        return self.table("health_finance")

    @property
    def protection(self) -> DataFrame:
        return self.table("protection")

    @property
    def coverage(self) -> DataFrame:
        return self.table("coverage")

    @property
    def weo_release(self) -> DataFrame:
        return self.table("weo_release")

    @property
    def gni_current(self) -> DataFrame:
        return self.table("gni_current")

    @property
    def gni_constant(self) -> DataFrame:
        return self.table("gni_constant")

    @property
    def api_pages(self) -> DataFrame:
        return self.table("api_pages")

    @property
    def replaced_values(self) -> DataFrame:
        return self.table("replaced_values")
