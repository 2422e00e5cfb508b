"""Relaxed comparison of country names written with different case, spacing or Unicode form."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

_SPACES = re.compile(r"\s+")


def relaxed_name(name: str | None) -> str | None:
    """NFC form, trimmed, inner white space collapsed to one space, case-folded."""
    if name is None:
        return None
    return _SPACES.sub(" ", unicodedata.normalize("NFC", name).strip()).casefold()


@pandas_udf(T.StringType())
def relaxed_name_udf(names: pd.Series) -> pd.Series:
    """Vectorised :func:`relaxed_name` (Spark has no built-in Unicode normalisation)."""
    return names.map(relaxed_name, na_action="ignore")
