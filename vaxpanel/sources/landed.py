"""Readers for landed per-year datasets and for the macro release's native text file."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaxpanel import schemas
from vaxpanel.sources.tables import nan_to_null, read_source
from vaxpanel.storage import read_latest_loads

FOOTERS_AT_ONCE = 16


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` by name, cast to its types; absent columns are NULL."""
    have = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = have.get(f.name.lower())
        cols.append((F.col(f"`{src}`").cast(f.dataType) if src else F.lit(None).cast(f.dataType)).alias(f.name))
    return nan_to_null(df.select(*cols))


def read_drifting(spark: SparkSession, paths: Sequence[str], schema: T.StructType) -> DataFrame:
    """Read Parquet files whose column types differ between them into one table.

    Paths with equal footer schemas are read together, so the plan has one branch for
    each distinct schema, however many years there are.  Each branch is conformed to
    ``schema`` by name (wider numeric types, missing columns as NULL) before a union by
    name, so a column stored as integers in one year and doubles in another lines up.
    """
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        found = list(pool.map(lambda path: spark.read.parquet(path).schema, paths))
    alike: dict[str, tuple[T.StructType, list[str]]] = {}
    for path, stored in zip(paths, found, strict=True):
        alike.setdefault(stored.json(), (stored, []))[1].append(path)
    return reduce(DataFrame.unionByName, (conform(spark.read.schema(stored).parquet(*group), schema)
                                          for stored, group in alike.values()))


def read_landed(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A table written by the API landing (newest load per year), in its declared source schema."""
    return conform(read_latest_loads(spark, f"{root.rstrip('/')}/{table}", "YEAR"), schemas.SOURCES[table])


def read_release_text(spark: SparkSession, path: str) -> DataFrame:
    """The macro release from tab-separated UTF-16LE text files with a header line.

    The declared all-text schema is applied by position, so the header line
    (with or without a byte-order mark) is only skipped.  Multi-line parsing
    keeps the reader on the file's own line breaks in UTF-16.
    """
    return (spark.read.schema(schemas.WEO_RELEASE)
            .option("sep", "\t").option("header", True).option("encoding", "UTF-16LE")
            .option("multiLine", True).option("enforceSchema", True)
            .csv(path))


def write_release_text(release: DataFrame, path: str) -> None:
    """Write a release table as tab-separated UTF-16LE text with a header, one file for each of its partitions."""
    (release.write
     .option("sep", "\t").option("header", True).option("encoding", "UTF-16LE")
     .csv(path))


class LandedTables:
    """Source tables as written by the API landing, plus tables read from a source folder."""

    def __init__(self, spark: SparkSession, landed_root: str, source_dir: str):
        self.spark, self.landed_root, self.source_dir = spark, landed_root, source_dir

    def _landed(self, table: str) -> DataFrame:
        return read_landed(self.spark, self.landed_root, table)

    def _source(self, table: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, table)

    financing = property(lambda self: self._landed("financing"))
    population = property(lambda self: self._landed("population"))
    health_finance = property(lambda self: self._landed("health_finance"))
    protection = property(lambda self: self._landed("protection"))
    coverage = property(lambda self: self._landed("coverage"))
    weo_release = property(lambda self: self._source("weo_release"))
    gni_current = property(lambda self: self._source("gni_current"))
    gni_constant = property(lambda self: self._source("gni_constant"))


def read_prefix(spark: SparkSession, folder: str, prefix: str, schema: T.StructType) -> DataFrame:
    """All ``<folder>/<prefix>*.parquet`` files as one table aligned by column name.

    The prefix may be partial (``REF_POPULATION`` finds ``REF_POPULATIONS_2018``).
    Their column types may differ; no match is an error.
    """
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{prefix}*.parquet")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern) or []
    paths = sorted(str(s.getPath().toString()) for s in found)
    if not paths:
        raise FileNotFoundError(f"no files matching {prefix}*.parquet in {folder}")
    return read_drifting(spark, paths, schema)


def read_income_text(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """National income from comma-separated text with a header; columns go by name, an empty field is NULL."""
    return conform(spark.read.option("header", True).csv(path), schema)


class YearFileTables:
    """Source tables held as per-year Parquet files and income text files in ``folder``.

    The macro release comes from ``source_dir``.
    """

    def __init__(self, spark: SparkSession, folder: str, source_dir: str):
        self.spark, self.folder, self.source_dir = spark, folder.rstrip("/"), source_dir

    def _years(self, table: str) -> DataFrame:
        return read_prefix(self.spark, self.folder, schemas.YEAR_FILES[table], schemas.SOURCES[table])

    def _income(self, table: str) -> DataFrame:
        return read_income_text(self.spark, f"{self.folder}/{schemas.INCOME_FILES[table]}", schemas.SOURCES[table])

    financing = property(lambda self: self._years("financing"))
    population = property(lambda self: self._years("population"))
    health_finance = property(lambda self: self._years("health_finance"))
    protection = property(lambda self: self._years("protection"))
    coverage = property(lambda self: self._years("coverage"))
    weo_release = property(lambda self: read_source(self.spark, self.source_dir, "weo_release"))
    gni_current = property(lambda self: self._income("gni_current"))
    gni_constant = property(lambda self: self._income("gni_constant"))
