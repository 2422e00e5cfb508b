"""Parsing of the all-text cells of the macro release.

Cell rule: a missing token (or an empty / NULL cell) is missing, ``--`` is the
zero placeholder, anything else is read as a decimal number after removing
thousands commas; a cell that is not a number is junk and reads as missing.
Matching is exact and case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cells that mean "no value" in the release (exact, case-sensitive).
MISSING_TOKENS = ["n/a", "NA", "N/A", "NULL", "null", "None", "NaN", "nan", "#N/A", ""]
# Cell that stands for zero.
ZERO_TOKEN = "--"
# A decimal number with optional sign, fraction and exponent (commas removed first).
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_cell(c: Column | str) -> Column:
    """Numeric value of a release cell (double), NULL when missing or junk."""
    c = _c(c)
    digits = F.replace(c, F.lit(","), F.lit(""))
    return (
        F.when(c.isNull() | c.isin(MISSING_TOKENS), F.lit(None).cast("double"))
        .when(c == F.lit(ZERO_TOKEN), F.lit(0.0))
        .when(digits.rlike(NUMBER_PATTERN), digits.cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )


def cell_class(c: Column | str) -> Column:
    """One of ``number``, ``zero_token``, ``missing_token`` or ``junk``."""
    c = _c(c)
    digits = F.replace(c, F.lit(","), F.lit(""))
    return (
        F.when(c.isNull() | c.isin(MISSING_TOKENS), F.lit("missing_token"))
        .when(c == F.lit(ZERO_TOKEN), F.lit("zero_token"))
        .when(digits.rlike(NUMBER_PATTERN), F.lit("number"))
        .otherwise(F.lit("junk"))
    )


def parse_whole_number(c: Column | str) -> Column:
    """Integer value of a cell holding a whole number (``2022``, ``2022.0``), else NULL."""
    value = parse_cell(c)
    return F.when(value.isNotNull() & (value == F.floor(value)) & (F.abs(value) < 2**31),
                  value.cast("int"))
