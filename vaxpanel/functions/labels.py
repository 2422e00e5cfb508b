"""Recoding of region codes and income-group labels to the published long labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Published label for each raw region code or income-group label (exact,
# whole-value match); values not listed pass through unchanged.
LABEL_MAP: dict[str, str] = {
    "Gavi low income": "Low Income",
    "Gavi low-middle income": "MIC (GAVI eligible)",
    "non-Gavi middle income": "MIC (GAVI ineligible)",
    "High income": "High Income",
    "AFRO": "African Region",
    "AFR": "African Region",
    "AMRO": "Americas Region",
    "AMR": "Americas Region",
    "EMRO": "Eastern Mediterranean Region",
    "EMR": "Eastern Mediterranean Region",
    "EURO": "European Region",
    "EUR": "European Region",
    "SEARO": "South-East Asian Region",
    "SEAR": "South-East Asian Region",
    "WPRO": "Western Pacific Region",
    "WPR": "Western Pacific Region",
}


def recode(c: Column | str, mapping: dict[str, str] | None = None) -> Column:
    """Whole-cell recode of a string column; other values, nulls included, pass through."""
    mapping = LABEL_MAP if mapping is None else mapping
    col = F.col(c) if isinstance(c, str) else c
    out = None
    for raw, label in mapping.items():
        out = (F.when(col == F.lit(raw), F.lit(label)) if out is None
               else out.when(col == F.lit(raw), F.lit(label)))
    return col if out is None else out.otherwise(col)


def recode_columns(df: DataFrame, cols: list[str], mapping: dict[str, str] | None = None) -> DataFrame:
    """Recode several columns in place, keeping their names and order."""
    return df.withColumns({c: recode(c, mapping) for c in cols})
