"""The two text steps Spark has no built-in for, as Arrow-batched Python functions.

HTML character references (over two thousand names, legacy forms without a semicolon, remapped
code points) are decoded by the standard library's ``html.unescape``; Unicode compatibility
decomposition (NFKD) by ``unicodedata``. Both run per row inside vectorised pandas UDFs on the
executors and return early for the common case, text without ``&`` or without non-ASCII.
"""

from __future__ import annotations

import html
import unicodedata

import pandas as pd
from pyspark.sql import SparkSession, functions as F, types as T

HTML_UNESCAPE = "tonal_html_unescape"
NFKD = "tonal_nfkd"


def _unescape(text: str) -> str:
    return html.unescape(text) if "&" in text else text


def _nfkd(text: str) -> str:
    return text if text.isascii() else unicodedata.normalize("NFKD", text)


@F.pandas_udf(T.StringType())
def html_unescape(s: pd.Series) -> pd.Series:
    return s.map(_unescape, na_action="ignore")


@F.pandas_udf(T.StringType())
def nfkd(s: pd.Series) -> pd.Series:
    return s.map(_nfkd, na_action="ignore")


def register_helpers(spark: SparkSession) -> None:
    """Make the helpers callable by name from SQL text in this session."""
    spark.udf.register(HTML_UNESCAPE, html_unescape)
    spark.udf.register(NFKD, nfkd)
