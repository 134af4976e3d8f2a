"""Text normalisation for matching place names."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(text: Column | str) -> Column:
    """Decompose ``text`` (NFD), remove combining marks, lowercase it and trim spaces.

    Spark has no built-in Unicode normalisation, so this uses a pandas UDF. Apply it to distinct
    names or dimension tables, not to fact tables.
    """

    def normalize(value: str) -> str:
        if not value.isascii():
            decomposed = unicodedata.normalize("NFD", value)
            value = "".join(
                c for c in decomposed if not unicodedata.category(c).startswith("M")
            )
        return value.lower().strip(" ")

    @F.pandas_udf("string")
    def normalize_udf(values: pd.Series) -> pd.Series:
        return values.map(normalize, na_action="ignore")

    return normalize_udf(text)
