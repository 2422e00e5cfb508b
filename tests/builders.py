"""Small hand-made inputs with the declared source schemas.

Country codes, names and values here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from vaxpanel import schemas

T0 = dt.datetime(2024, 6, 1, 12, 0, 0)


def _rows(schema, rows):
    names = [f.name for f in schema.fields]
    return [tuple(r.get(n) for n in names) for r in rows]


def frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    schema = schemas.SOURCES[table]
    return spark.createDataFrame(_rows(schema, rows), schema)


def fin_row(code, year, typ, value, name=None, region="AFRO", gavi="Gavi low income", updated=T0):
    return {"COUNTRY": code, "NAMEWORKEN": name if name is not None else f"Name {code}", "WHOREGIONC": region,
            "GAVI_INCOME_STATUS": gavi, "YEAR": year, "TYPE": typ, "VALUE_TRANSFORMED": value, "UPDATED_AT": updated}


def financing(spark, rows):
    return frame(spark, "financing", rows)


def infants(spark, rows):
    """rows: (code, year, value)."""
    return frame(spark, "population", [
        {"COUNTRY_FK": c, "YEAR": y, "POP_SOURCE_FK": "UNPD2022", "GENDER_FK": "BOTH",
         "POP_TYPE_FK": "SURVIVING_INFANT", "VALUE": v} for c, y, v in rows])


def weo(spark, rows):
    """rows: (iso, subject, {year: cell}, cutoff)."""
    out = []
    for iso, subject, cells, cutoff in rows:
        r = {"weo_country_code": "1", "iso": iso, "weo_subject_code": subject, "estimates_start_after": cutoff}
        for y in schemas.WEO_YEARS:
            r[f"y{y}"] = cells.get(y, "n/a")
        out.append(r)
    return frame(spark, "weo_release", out)


def panel_rows(spark, rows):
    """rows: (iso, year, {subject: value}) -> a macro panel DataFrame."""
    from pyspark.sql import types as T
    fields = [T.StructField("country_code", T.StringType()), T.StructField("year", T.IntegerType())] + [
        T.StructField(s, T.DoubleType()) for s in schemas.MACRO_SUBJECTS]
    data = [tuple([c, y] + [vals.get(s) for s in schemas.MACRO_SUBJECTS]) for c, y, vals in rows]
    return spark.createDataFrame(data, T.StructType(fields))
