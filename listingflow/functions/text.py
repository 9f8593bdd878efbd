"""Text normalisation for matching city names and street addresses."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def caseless_key(text: str | None) -> str | None:
    """NFC form, outer white space removed, inner runs collapsed to one space,
    then full Unicode case folding. Two spellings that differ only in case,
    spacing or Unicode composition get the same key."""
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFC", text).split()).casefold()


@F.pandas_udf(T.StringType())
def caseless_key_udf(texts: pd.Series) -> pd.Series:
    """Arrow-batched `caseless_key`, worked out once for each spelling of a
    batch; Spark has no built-in NFC or case fold."""
    keys = {text: caseless_key(text) for text in texts.dropna().unique()}
    return texts.map(keys.get, na_action="ignore")
