"""Declared schemas of the source tables and of the derived tables.

The sources land with their system's column names (upper case for the API
tables, lower case for the macro release and income extracts).
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, TS, B = (
    T.StringType(),
    T.IntegerType(),
    T.LongType(),
    T.DoubleType(),
    T.TimestampType(),
    T.BooleanType(),
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FINANCING = _struct(
    ("COUNTRY", S),
    ("NAMEWORKEN", S),
    ("WHOREGIONC", S),
    ("GAVI_INCOME_STATUS", S),
    ("YEAR", I),
    ("TYPE", S),
    ("VALUE_TRANSFORMED", D),
    ("UPDATED_AT", TS),
)

POPULATION = _struct(
    ("COUNTRY_FK", S),
    ("YEAR", I),
    ("POP_SOURCE_FK", S),
    ("GENDER_FK", S),
    ("POP_TYPE_FK", S),
    ("VALUE", D),
)

HEALTH_FINANCE = _struct(("COUNTRY", S), ("YEAR", I), ("INDCODE", S), ("VALUE", D))

PROTECTION = _struct(("NAME", S), ("YEAR", I), ("BOP", D))

COVERAGE = _struct(
    ("COUNTRY", S),
    ("YEAR", I),
    ("VACCINECODE", S),
    ("COVERAGE_CATEGORY", S),
    ("PERCENTAGE", D),
    ("TARGETNUMBER", D),
)

WEO_YEARS = list(range(1980, 2030))
WEO_DESCRIPTIVE = [
    "weo_country_code",
    "iso",
    "weo_subject_code",
    "country_name",
    "subject_descriptor",
    "subject_notes",
    "units",
    "scale",
    "country_series_notes",
]
WEO_RELEASE = _struct(
    *[(c, S) for c in WEO_DESCRIPTIVE],
    *[(f"y{y}", S) for y in WEO_YEARS],
    ("estimates_start_after", S),
)

GNI_CURRENT = _struct(("country_code", S), ("year", I), ("current_gni_usd", D))
GNI_CONSTANT = _struct(("country_code", S), ("year", I), ("constant_gni_2015_usd", D))

REPLACED_VALUES = _struct(("table_name", S), ("entity", S), ("item", S), ("year", I), ("old_value", D), ("replaced_at", TS))

API_PAGES = _struct(
    ("request_id", L),
    ("run_id", S),
    ("table_name", S),
    ("year", I),
    ("skip", L),
    ("fetched_at", TS),
    ("status", I),
    ("body", S),
)

SOURCES: dict[str, T.StructType] = {
    "financing": FINANCING,
    "population": POPULATION,
    "health_finance": HEALTH_FINANCE,
    "protection": PROTECTION,
    "coverage": COVERAGE,
    "weo_release": WEO_RELEASE,
    "gni_current": GNI_CURRENT,
    "gni_constant": GNI_CONSTANT,
    "api_pages": API_PAGES,
    "replaced_values": REPLACED_VALUES,
}

# How the names of a table's per-year files begin, and the hand-made income files.
YEAR_FILES = {
    "financing": "MT_AD_IA2030",
    "population": "REF_POPULATION",
    "health_finance": "REF_FINANCING",
    "protection": "V_AD_COV_BOP",
    "coverage": "AD_COVERAGES",
}
INCOME_FILES = {"gni_current": "current_gni.csv", "gni_constant": "constant_gni_2015.csv"}

# Record layout of each paged API table; records also carry a nested META object.
API_META = _struct(("SOURCE", S), ("REVISION", L))
API_TABLES: dict[str, tuple[str, T.StructType]] = {
    "MT_AD_IA2030_FINANCING": ("financing", _struct(*[(f.name, f.dataType) for f in FINANCING.fields if f.name != "UPDATED_AT"])),
    "REF_POPULATIONS": ("population", POPULATION),
    "REF_FINANCING": ("health_finance", HEALTH_FINANCE),
    "V_AD_COV_BOP_LONG": ("protection", PROTECTION),
    "AD_COVERAGES": ("coverage", COVERAGE),
}

MACRO_SUBJECTS = [
    "GGX_NGDP",
    "GGXONLB_NGDP",
    "GGXCNL_NGDP",
    "NGDPRPC",
    "NGDPPC",
    "NGDPDPC",
    "NGDP_D",
    "NGDP_RPCH",
    "PCPIPCH",
]

