"""Text folding for matching names typed in several ways."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def _nfc(texts: pd.Series) -> pd.Series:
    return texts.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def nfc_text(c) -> Column:
    """Unicode NFC form of a text column, so composed and decomposed accents compare equal.

    Spark has no built-in normalization, so this is an Arrow-batched helper;
    callers apply it to distinct texts after an aggregate, not to every row.
    """
    return _nfc(F.col(c) if isinstance(c, str) else c)


def folded_text(c) -> Column:
    """Text folded for matching: trimmed, inner white space collapsed to one space, lower case."""
    t = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(F.regexp_replace(t, r"\s+", " ")))
