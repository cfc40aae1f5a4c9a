"""Normalisation of manually entered names for comparison."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf


def normalize_name(name: str) -> Column:
    """Trim spaces, apply Unicode NFC and lowercase the name. Return null if the result is empty.

    Uses a pandas UDF because Spark has no built-in Unicode normalisation.
    """

    @pandas_udf("string")
    def normalize_udf(names: pd.Series) -> pd.Series:
        return names.map(
            lambda text: unicodedata.normalize("NFC", text.strip(" ")).lower() or None,
            na_action="ignore",
        )

    return normalize_udf(name)
