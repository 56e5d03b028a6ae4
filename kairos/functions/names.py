"""Canonical form of person names, for finding spellings of the same person."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def canonical_name_value(name: str | None) -> str | None:
    """NFC form, surrounding white space removed, Unicode lower case."""
    if name is None:
        return None
    return unicodedata.normalize("NFC", name).strip().lower()


@pandas_udf(StringType())
def canonical_name(names: pd.Series) -> pd.Series:
    """Vectorised :func:`canonical_name_value`.

    Spark has no built-in Unicode normalisation, so this runs in Python, on
    the names alone.
    """
    return names.map(canonical_name_value)


def with_canonical_names(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Replace the names in ``columns`` by their canonical form.

    Rows stay where they are: a join with the distinct spellings would bring
    all entries of a shared account, with their texts, into one task.

    Only a null name has a null canonical form. Stated so that Spark knows it, a
    later test for null reads the stored name instead of normalising every name twice.
    """
    return df.withColumns({
        c: F.when(F.col(c).isNotNull(), F.coalesce(canonical_name(F.col(c)), F.lit(""))) for c in columns
    })
