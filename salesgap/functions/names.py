"""Normalization of seller names and product codes."""

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf


def normalize_name(name: str) -> Column:
    """Normalize a name for matching: apply Unicode NFC, trim and collapse spaces, and convert to uppercase.

    Spark has no Unicode normalization, so this uses a pandas UDF. Apply it to distinct, non-null names only.
    """

    @pandas_udf("string")
    def normalize_udf(names: pd.Series) -> pd.Series:
        return names.map(
            lambda text: re.sub(
                " +", " ", unicodedata.normalize("NFC", text).strip(" ")
            ).upper()
        )

    return normalize_udf(name)


def normalize_product_code(code: str) -> str:
    """Strip surrounding spaces, a trailing ``.0`` and leading zeros so that spreadsheet-formatted codes match."""
    return rf"trim(LEADING '0' FROM regexp_replace(trim({code}), r'\.0\z', ''))"
